import math
import random

from pyspark.sql import functions as F

from layerwise.llm import topk

SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(found)


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_GROUP", 7)
    monkeypatch.setattr(topk, "DATA_BLOCK", 60)
    rng = random.Random(1)
    # Quarters are exact in both float widths, and many vectors repeat.
    rows = [(i, [rng.randint(-4, 4) / 4 for _ in range(3)]) for i in range(200)] + [(i, [0.5, 0.5, 0.5]) for i in range(200, 260)]
    rows += [(300, None), (310, [1.0, None]), (320, [float("nan")]), (330, [float("inf"), 1.0]), (340, []), (350, [2.0, -3.0])]
    data = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in topk.top_k(data, F.col("vec_id") % 10 == 0, 5).collect())
    assert got == brute_force(rows, 5)


def test_few_or_no_vectors(spark):
    pair = spark.createDataFrame([(0, [1.0], ""), (1, [0.5], "")], SCHEMA)
    assert [tuple(r) for r in topk.top_k(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert topk.top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_missing_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "DATA_BLOCK", 3)
    rows = [(None, [9.0]), (0, [1.0]), (0, [-1.0]), (0, [8.0]), (1, [2.0]), (1, [2.0]), (2, [-3.0]), (3, [0.0])]
    data = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in topk.top_k(data, F.col("vec_id") == 0, 2).collect())
    up = 256 * 256
    assert got == sorted([(0, 1, 1, 2 * up), (0, 2, 1, 2 * up), (0, 1, 2, 3 * up), (0, 2, 3, 0), (0, 1, 1, 16 * up), (0, 2, 1, 16 * up)])
