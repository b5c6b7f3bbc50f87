import re
from collections import Counter

import pytest

from layerwise.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, taken string"


def documents(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i * 7 % 150)), f"s{i % 3}", 0, "") for i in range(60)]
    rows += [(100, "only\tone\nsource", None, None, ""), (101, None, "s1", None, ""), (102, " \n", "s9", None, ""), (5, rows[5][1], "s2", 0, "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_share_what_others_cannot_give():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.target_sizes([0, 0], [5, 2]) == [0, 0]
    assert mixing.target_sizes([], []) == []


def test_shards_draw_each_slot_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 50)
    slots = [9000, 0, 1234, 1]
    draws = mixing.draw_shards(spark, slots, 3).collect()
    for source, n in enumerate(slots):
        spans = sorted((d.first, d.first + d.n) for d in draws if d.number == source)
        assert [i for a, b in spans for i in range(a, b)] == list(range(n))
    sizes = Counter()
    for d in draws:
        sizes[d.shard] += d.n
    assert max(sizes.values()) <= 51 and len(sizes) > mixing.GROUP_SHARDS


def test_shards_hold_blocks_of_the_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 20)
    docs = documents(spark)
    found = mixing.mix_shards(docs, (5, 2, 1), block_words=16).collect()
    taken, short = Counter(), Counter()
    for r in found:
        taken.update(WORD.findall(r.text))
        short[r.source, r.text] += len(WORD.findall(r.text)) != 16
    assert len({r.source for r in found}) == 4 and len({r.shard for r in found}) > 5
    assert len([key for key, n in short.items() if n]) <= 4  # the last block of each source
    words = Counter()
    for r in mixing.mix(docs, (5, 2, 1), block_words=16).collect():
        words.update(WORD.findall(r.text))
    assert taken == words
    # Another seed draws other shards.
    other = mixing.mix_shards(docs, (5, 2, 1), block_words=16, seed=2).collect()
    assert {(r.shard, r.text) for r in found} != {(r.shard, r.text) for r in other}


def test_reruns_agree_however_the_table_is_split(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_CHUNK_ROWS", 100)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(0, id % 40), x -> concat(id, '_', x)), ' ') AS text", "concat('s', id % 3) AS source"
    )
    reports = [sorted(map(tuple, mixing.mix_report(docs.repartition(n), (5, 2, 1)).collect())) for n in (3, 7)]
    assert reports[0] == reports[1]
    assert all(size == i % 40 + 1 for i, size, *_ in reports[0])
    assert {r[2] for r in reports[0]} == {sum(i % 40 + 1 for i in range(s, 3000, 3)) for s in range(3)}


def test_report_and_texts_agree(spark):
    docs = documents(spark)
    report = mixing.mix_report(docs, (5, 2, 1), block_words=16).collect()
    assert len(report) == docs.count()
    taken, targets = {}, {}
    for r in report:
        assert r.taken <= 3 * r["size"]
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert sum(taken.values()) == pytest.approx(sum(r["size"] for r in report), rel=0.02)
    assert all(abs(words - target) <= 16 for target, words in taken.items())
    mixed = mixing.mix(docs, (5, 2, 1), block_words=16)
    assert mixed.columns == docs.columns
    words = {}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        found = WORD.findall(r.text)
        assert set(found) <= set(WORD.findall(texts[r.doc_id])) and r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(found)
    expected = {}
    for r in report:
        expected[r.doc_id] = expected.get(r.doc_id, 0) + r.taken
    assert words == {i: n for i, n in expected.items() if n}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_report(docs, (5, 2, 1)).count() == 0
    assert mixing.mix(docs, (5, 2, 1)).count() == 0
    assert mixing.mix_shards(docs, (5, 2, 1)).count() == 0
