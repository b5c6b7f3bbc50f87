"""Exact k-means on integer vectors with an incrementally kept distance matrix.

Next to every vector lies a row of inner products with all centroids, exact integers.
When centroids move, only the components that changed are multiplied again and
added to the stored products; the squared distance |v|² - 2 v·c + |c|² and with it the
nearest centroid follow from them. Each round is written to the shared folder before
the next one starts, so a lost executor repeats part of one round; the round before
is then deleted.

Vectors that are NULL, hold NULL, NaN or infinity, or have another number of
components take no part. Ties go to the centroid with the smaller number. Rows that
repeat an id or a vector count one by one. With fewer vectors than ``k`` each starts
a centroid, and an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.config import run_folder, write_once

SCALE = 256
# Scaled components up to this size keep every product and distance within 64 bits.
LARGEST = 1 << 27

_STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def quantised(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and the components scaled and rounded down, of every usable ``embedding``."""
    x = F.col("embedding")
    usable = (F.size(x) == width) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = F.transform(x, lambda v: F.floor(SCALE * v.cast("double")))
    fits = F.forall("vector", lambda v: F.abs(v) <= LARGEST)
    found = vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    too_large = F.raise_error(F.lit(f"a vector component exceeds {LARGEST // SCALE}")).cast("array<int>")
    return found.select("vec_id", F.when(fits, F.col("vector").cast("array<int>")).otherwise(too_large).alias("vector"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _reassigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state once the centroids have moved from ``before`` to ``after``."""
    moved = after - before
    changed = [np.flatnonzero(row) for row in moved]
    sizes = (after**2).sum(1)
    k, width = after.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = _rows(batch.column("vector"), width), _rows(batch.column("products"), k).copy()
            for c, parts in enumerate(changed):
                if len(parts):
                    products[:, c] += vectors[:, parts] @ moved[c, parts]
            distances = (vectors**2).sum(1)[:, None] - 2 * products + sizes
            nearest = distances.argmin(1)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("vector"), _lists(products), pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(nearest)), nearest]),
            ], ["vec_id", "vector", "products", "cluster", "distance"])

    return state.select("vec_id", "vector", "products").mapInArrow(run, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the rounded-down mean of its vectors; one without vectors stays."""
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors, clusters = _rows(batch.column("vector"), width), batch.column("cluster").to_numpy()
            order = np.argsort(clusters, kind="stable")
            found, starts = np.unique(clusters[order], return_index=True)
            sums[found] += np.add.reduceat(vectors[order], starts)
            members += np.bincount(clusters, minlength=len(members))
        seen = np.flatnonzero(members)
        if len(seen):
            columns = [pa.array(seen.astype(np.int32)), pa.array(members[seen]), _lists(sums[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "sums"])

    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, members long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("members"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    after = centroids.copy()
    for cluster, members, *sums in totals.collect():  # one row per centroid
        after[cluster] = [total // members for total in sums]
    return after


def _delete(df: DataFrame, folder: str) -> None:
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    The centroids start as the vectors whose seeded id hashes are smallest and move
    ``rounds`` times, after which all vectors are assigned once more. Returns the
    vectors (``vec_id``, ``cluster``, squared ``distance``) and the clusters
    (``cluster``, ``centroid``, ``members``, ``inertia``).
    """
    spark = vectors.sparkSession
    points = write_once(quantised(vectors, width), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = [row.vector for row in points.orderBy(drawn, "vector").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(-1, width)
    state = points.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(first)))
    if first:
        run = run_folder(spark, "clusters")
        before = np.zeros_like(centroids)
        for number in range(rounds + 1):
            folder = f"{run}/round-{number}"
            _reassigned(state, before, centroids).write.parquet(folder)
            state = spark.read.schema(_STATE).parquet(folder)
            if number:
                _delete(state, f"{run}/round-{number - 1}")
            before, centroids = centroids, _means(state, centroids) if number < rounds else centroids
            if (before == centroids).all():
                break  # nothing would change any more
    else:
        state = spark.createDataFrame([], _STATE)
    known = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    sums = state.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("distance").alias("inertia"))
    clusters = known.join(sums, "cluster", "left").na.fill(0, ["members", "inertia"])
    return state.select("vec_id", "cluster", "distance"), clusters
