"""Exact top-k search by inner product as a Voronoi join of queries and data.

1. A few data vectors serve as pivots; every vector belongs to its nearest pivot.
2. Each cell is summarised by the distances of its innermost vectors to the pivot.
   They guarantee every query a least k-th score before any vector is compared.
3. For a query ``q`` and a vector ``x`` at distance ``d`` from its pivot ``p``, the
   score is at most ``q.p + |q| d``. Per group of queries and cell this gives the
   least ``d`` a vector needs to matter; only those vectors are sent to the group.
4. Each group is solved in blocks of data, and the blocks' best are ranked.

Scores are integer inner products of the components scaled and rounded down, with
shorter vectors padded with zeros. Equal scores rank by the smaller ``vec_id``. A
vector is never its own neighbour. NULL vectors and those holding NULL, NaN or
infinity take no part, nor do rows without a ``vec_id``, which no result could name;
a query without any candidate returns no row. Where rows repeat a ``vec_id``, each
query row gets a ranking of its own, in which no row with its id appears, and every
other row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwise.config import write_once

SCALE = 256
PIVOTS = 64
QUERY_GROUP = 2048  # queries solved together
DATA_BLOCK = 50_000  # vectors they meet in one task


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Packed vectors as rows, padded to one width."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        x = np.frombuffer(row, np.int64)
        out[i, : len(x)] = x
    return out


def scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Integer inner products, in floating point where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ data.T.astype(np.float64)).astype(np.int64)
    return queries @ data.T


def best(found: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best columns of one row: higher scores first, then smaller ids."""
    if len(found) > k:
        least = np.partition(found, len(found) - k)[len(found) - k]
        at = np.flatnonzero(found >= least)
    else:
        at = np.arange(len(found))
    return at[np.lexsort((ids[at], -found[at]))][:k]


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the packed integer ``vector`` of every usable row."""
    x = F.col("embedding")
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))

    @F.pandas_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        return pd.Series([np.floor(SCALE * np.asarray(r, np.float64)).astype(np.int64).tobytes() for r in rows])

    return vectors.filter(usable & F.col("vec_id").isNotNull()).select("vec_id", pack(x.cast("array<double>")).alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors for each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    packed = write_once(quantised(vectors).withColumn("row", F.monotonically_increasing_id()), "vectors")
    width = (packed.agg(F.max(F.length("vector"))).first()[0] or 0) // 8
    pivots = _matrix(pd.Series([r.vector for r in packed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], dtype=object), width)
    centre = pivots.astype(np.float64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"], width).astype(np.float64)
            away = np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * x @ centre.T + (centre**2).sum(1), 0))
            cell = away.argmin(1)
            # The stored distance is never too small, whatever the rounding.
            yield batch.assign(cell=cell.astype(np.int32), away=away[np.arange(len(x)), cell] * (1 + 1e-9) + 1e-3)

    cells = write_once(packed.mapInPandas(assign, "vec_id long, vector binary, row long, cell int, away double"), "cells")
    inner = Window.partitionBy("cell").orderBy("away", "vec_id")
    # k + 1 vectors a cell: one of them may be the query itself.
    summary = cells.select("cell", "away", "vec_id").withColumn("place", F.row_number().over(inner)).filter(F.col("place") <= k + 1).collect()
    summary = list({r.vec_id: r for r in summary}.values())
    near_cell = np.array([r.cell for r in summary], np.int64)
    near_away = np.array([r.away for r in summary])

    queries = cells.filter(is_query).select("row", "vec_id", "vector", "cell")
    groups = -(-queries.count() // QUERY_GROUP) or 1
    # Queries of neighbouring cells share a group, and a large cell is dealt to several.
    ordered = queries.withColumn("part", F.floor((F.col("cell") + F.pmod(F.xxhash64("vec_id"), F.lit(1000)) / 1000) * groups / max(1, len(pivots))).cast("int"))
    queries = write_once(ordered, "queries")

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = _matrix(batch["vector"], width).astype(np.float64)
            size = np.maximum(np.linalg.norm(q, axis=1), 1e-9)[:, None]
            middle = q @ centre.T
            sure = np.sort(middle[:, near_cell] - size * near_away, axis=1)
            least = sure[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)
            needed = pd.DataFrame((least[:, None] - middle) / size - 1e-3).groupby(batch["part"].to_numpy()).min()
            yield needed.melt(ignore_index=False, var_name="cell", value_name="needed").reset_index(names="part").astype({"part": "int32", "cell": "int32"})

    bounds = queries.select("vector", "part").mapInPandas(bound, "part int, cell int, needed double")
    needed = write_once(bounds.groupBy("part", "cell").agg(F.min("needed").alias("needed")), "bounds")
    # Each group's data is dealt to as many blocks as it fills, and its queries go to those alone.
    matter = lambda columns: cells.select("cell", "away", *columns).join(needed, "cell").filter("away >= needed")
    blocks = write_once(matter([]).groupBy("part").agg(F.ceil(F.count(F.lit(1)) / DATA_BLOCK).cast("int").alias("blocks")), "blocks")
    sent = matter(["row", "vec_id", "vector"]).join(blocks, "part").select(
        "part", F.pmod(F.xxhash64("row"), "blocks").cast("int").alias("block"), "vec_id", "vector"
    )
    asked = queries.join(blocks, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "row", "vec_id", "vector")

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int, int]] = []
        ids, data = x["vec_id"].to_numpy(np.int64), _matrix(x["vector"], width)
        own = x["vec_id"].value_counts()
        for at in range(0, len(q), 256):
            part = q.iloc[at : at + 256]
            for row, query, found in zip(part["row"], part["vec_id"], scores(_matrix(part["vector"], width), data)):
                kept = best(found, ids, k + own.get(query, 0))
                out += [(row, query, ids[i], found[i]) for i in kept if ids[i] != query]
        return pd.DataFrame(out, columns=["row", "query_id", "vec_id", "score"], dtype="int64")

    found = asked.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInPandas(solve, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
