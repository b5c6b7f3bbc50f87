import hashlib
import math
import random

import pytest

from layerwise.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hand(rows, k, rounds, width):
    """Plain k-means over Python integers that measures every distance anew."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
        return [min((away(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


def test_equals_plain_k_means(spark):
    rng = random.Random(7)
    # Quarters tie often, and the last rows repeat a vector and an id.
    rows = [(i, [rng.randint(-6, 6) / 4 for _ in range(3)]) for i in range(400)] + [(400 + i, [0.5, 0.5, -0.5]) for i in range(100)]
    rows += [(7, [0.5, 0.5, -0.5]), (900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 3), (903, [float("inf"), 1.0, 1.0]), (904, []), (905, [1.0] * 4)]
    data = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    for rounds in (0, 1, 5):
        assigned, clusters = cluster_vectors(data, k=9, rounds=rounds, width=3)
        expected, centroids = by_hand(rows, 9, rounds, 3)
        assert sorted(tuple(r) for r in assigned.collect()) == expected
        found = sorted(clusters.collect())
        assert [r.centroid for r in found] == centroids
        for r in found:
            inside = [d for _, c, d in expected if c == r.cluster]
            assert (r.members, r.inertia) == (len(inside), sum(inside))


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    assert {r.distance for r in cluster_vectors(few, k=5, width=2)[0].collect()} == {0}
    assigned, clusters = cluster_vectors(few.limit(0), k=5, width=2)
    assert (assigned.count(), clusters.count()) == (0, 0)


def test_refuses_components_that_would_overflow(spark):
    with pytest.raises(Exception, match="component exceeds"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0], "")], SCHEMA), k=1, width=2)
