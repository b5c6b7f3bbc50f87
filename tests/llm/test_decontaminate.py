import re

import pytest
from pyspark.sql import functions as F

from layerwise.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = " ".join(f"term{i}" for i in range(30))
ITEMS = [(1, PASSAGE), (2, "Short Item"), (3, None), (4, "..."), (5, PASSAGE), (6, "x " + " ".join(f"term{i}" for i in range(5, 20)))]
# Made-up documents that hold, brush or miss the passages.
DOCS = [
    (1, "Intro. " + PASSAGE.upper() + "! End."), (2, None), (3, ""), (4, "a short, ITEM here"), (5, " ".join(f"term{i}" for i in range(12))),
    (6, " ".join(f"w{i}" for i in range(3000)) + " " + PASSAGE), (7, PASSAGE + " " + PASSAGE), (7, "é ü clean 文"), (8, "short"),
]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(text):
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        theirs = words(passage)
        n = min(13, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                items.add(item)
    return len(own), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(own)


def tables(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("most", [0, 200_000])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "MAX_SET", most)
    got = decontaminate.find_passages(*tables(spark), "doc_id").collect()
    assert sorted((r.doc.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got) == sorted((i, *brute_force(t)) for i, t in DOCS)


def test_documents_go_or_lose_the_passage(spark):
    docs, items = tables(spark)
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted((i, t or "") for i, t in DOCS if not brute_force(t)[3])
    cut = {(r.doc_id, r.text) for r in decontaminate.cut_passages(docs, items).collect()}
    assert {(1, "Intro. End."), (2, None), (4, "a here"), (7, ""), (8, "short")} <= cut


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert decontaminate.find_passages(docs.limit(0), items, "doc_id").count() == 0
    assert not any(r.contaminated for r in decontaminate.find_passages(docs, items.limit(0), "doc_id").collect())


def test_document_whose_only_hit_shares_just_the_hash_is_clean(spark, monkeypatch):
    windows = decontaminate.benchmark_windows

    def colliding(benchmark):
        """Windows with the hashes of the benchmark but other words."""
        return windows(benchmark).withColumn("window", F.lit("other words"))

    monkeypatch.setattr(decontaminate, "benchmark_windows", colliding)
    docs = spark.createDataFrame([(1, "a short item here"), (2, "nothing")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "short item")], "item_id long, text string")
    found = decontaminate.find_passages(docs, benchmark, "doc_id").select("doc.doc_id", "n_words", "n_hit", "items", "contaminated")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 4, 0, [], False), (2, 1, 0, [], False)]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 2


def test_extra_column_with_a_dotted_name(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (2, "three", "y")], "doc_id long, text string, `a.b` string")
    items = spark.createDataFrame([("i", "One, two")], "item_id string, text string")
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, "three", "y")]
    assert decontaminate.cut_passages(docs, items).columns == docs.columns
