"""Quality, language and licence models: held-out accuracy on the corpus tables, and odd rows."""

from pyspark.sql import functions as F

from layerwise.llm import language, licenses, quality, queries
from layerwise.llm.words import SLAB_BYTES
from tests.conftest import data_folder

# Made-up texts: missing, blank, without a letter, and far longer than one slab.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "123 !?"), (5, "the house and the garden " * 30_000), (5, "the house and the garden"), (6, "\x00\x7f"), (7, "é")]


def odd_table(spark):
    return spark.createDataFrame([(i, t, "x", "x") for i, t in ODD], "doc_id long, text string, score string, notices string")


def test_quality_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    scored = queries.document_quality(spark, folder)
    labels = queries.table(spark, folder, "labels").filter("quality IS NOT NULL")
    judged = scored.filter("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert len(judged) > 1000
    assert sum(r.quality == r.predicted for r in judged) / len(judged) > 0.97
    bad = [r.predicted for r in judged if r.quality == 0]
    assert bad.count(0) / len(bad) > 0.85


def test_quality_of_odd_rows(spark):
    docs = odd_table(spark)
    labels = spark.createDataFrame([(5, 1), (4, 0), (1, None), (2, 7)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit_quality(docs, known)
        scores = [r.s for r in docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_language_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    found = queries.document_languages(spark, folder).filter("held_out").join(queries.table(spark, folder, "documents"), "doc_id")
    rows = found.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98


def test_ngrams_of_a_text_counted_in_parts(monkeypatch):
    text = "Été, Straße 12 und 漢字かな... a b"
    whole = [x.tolist() for x in language.ngram_counts(text)]
    for part in range(1, len(text)):
        monkeypatch.setattr(language, "_PART", part)
        assert [x.tolist() for x in language.ngram_counts(text)] == whole


def test_language_of_odd_rows(spark):
    learnt = [("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "fr"), ("text", None), ("42", "xx")]
    profiles = language.fit_profiles(spark.createDataFrame(learnt, "text string, lang string"))
    rows = odd_table(spark).select("doc_id", language.predict_language(F.col("text"), profiles).alias("p")).collect()
    assert {r.doc_id: r.p.lang for r in rows} == {1: "und", 2: "und", 3: "und", 4: "und", 5: "en", 6: "und", 7: rows[-1].p.lang}
    assert all(0 <= r.p.score <= 1 for r in rows)
    assert language.fit_profiles(spark.createDataFrame([], "text string, lang string")).predict("a") == ("und", 0.0)


def test_licence_notices_are_found_and_named(spark):
    model = licenses.train_licences(["An ordinary paragraph about the weather and the general public.", ""])
    texts = {
        1: "First line.\n\nReleased under the MIT License.\nLast line.",
        2: "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2",
        3: "He showed his license to the general public.",
        4: "Intro\n" * 60_000 + "Licensed under CC BY-NC 3.0.",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, notices string")
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.scan_licences(docs, model).collect()}
    assert got == {1: [(2, "mit")], 2: [(0, "gpl")], 3: [], 4: [(60_000, "cc-by-nc")], 5: [], 6: []}
    assert licenses.fit_licences(docs.limit(0)).families[0] == licenses.UNKNOWN


LICENCE_LINES = {
    "All rights reserved.": "proprietary",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
}


def test_every_licence_line_of_the_documents_is_found(spark):
    docs = queries.table(spark, data_folder("sf0.01"), "documents").select("doc_id", "text")
    texts = {r.doc_id: (r.text or "").split("\n") for r in docs.collect()}
    wanted = {(i, n, LICENCE_LINES[line]) for i, lines in texts.items() for n, line in enumerate(lines) if line in LICENCE_LINES}
    assert {family for _, _, family in wanted} == set(LICENCE_LINES.values())
    found = licenses.scan_licences(docs, licenses.fit_licences(docs)).collect()
    assert {(r.doc_id, n.paragraph, n.family) for r in found for n in r.notices} == wanted


WRAPPED = {
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or""",
    "agpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or""",
    "lgpl": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either""",
    "mpl": """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this""",
}


def test_notices_wrapped_over_lines_are_found_once(spark):
    model = licenses.train_licences(["An ordinary paragraph about the weather and the general public.", ""])
    texts = [(f"The first line\nof the text.\n{notice}\nThe end.", [(2, family)]) for family, notice in WRAPPED.items()]
    # The slab of a long text ends within the notice.
    lines = SLAB_BYTES // 6 - 15
    texts.append(("Intro\n" * lines + WRAPPED["gpl"] + "\nThe end." * 9, [(lines, "gpl")]))
    texts.append(("Released under the MIT License.\nAll rights reserved.\nLicensed\nunder CC\nBY-NC 4.0.", [(0, "mit"), (1, "proprietary"), (2, "cc-by-nc")]))
    # Neither a line without words nor the end of a text is part of a notice.
    texts += [("Licensed under\n *\nthe MIT License", []), ("Licensed under", []), ("the MIT License", [])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in licenses.scan_licences(docs, model).collect()}
    assert got == {i: wanted for i, (_, wanted) in enumerate(texts)}
