"""Cleansing before a strict load: set aside rows that would fail it, keep one row per key.

Each input row is judged once and the first rule that applies wins: a value
that does not parse ('bad_cast'), a missing key ('null_key'), or a repeated key
('duplicate'), where one row per key is kept by a preference order. The kept
row per key comes from a ``max`` over a struct of the preference columns, an
aggregation that combines partially before the shuffle, so a key repeated on a
third of all rows is not sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.config import write_once


@dataclass(frozen=True)
class CleanseResult:
    accepted: DataFrame
    rejected: DataFrame


def best_row(df: DataFrame, keys: list[str], preference: list[Column], columns: list[str]) -> DataFrame:
    """One row per key: ``columns`` of the row whose ``preference`` values are greatest, NULL lowest.

    Rows that tie on every preference must agree on ``columns``. NULL keys form one group.
    """
    rank = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)], F.struct(*columns).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(rank).alias("_best"))
    return best.select(*keys, "_best._row.*")


# Hashes of repeated rows that are sent to every task; with more, all rows are grouped.
SENT_HASHES = 10_000_000


def _hashed(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns with a hash of each row; NULL hashes unlike any text."""
    cells = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return df.select(*columns, F.xxhash64(*cells).alias("_hash"))


def _repeated_hashes(hashes: DataFrame) -> DataFrame:
    """The hashes that occur more than once, written out."""
    return write_once(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"), "repeated-rows")


def unseen_rows(df: DataFrame, seen: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of ``df`` that are not among those of ``seen``. NULL equals NULL.

    Only hashes are moved to find rows that may come again; just those rows are then
    compared by all their columns.
    """
    rows, old = _hashed(df, columns), _hashed(seen, columns)
    again = _repeated_hashes(rows.select("_hash").unionByName(old.select("_hash")))
    if again.count() <= SENT_HASHES:
        again = F.broadcast(again)
    once = rows.join(again, "_hash", "left_anti")
    repeated = rows.join(again, "_hash", "left_semi").distinct().alias("new")
    known = old.join(again, "_hash", "left_semi").alias("old")
    same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("_hash", *columns)))
    return once.unionByName(repeated.join(known, same, "left_anti")).select(*columns)


def count_copies(df: DataFrame, columns: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """The rows that occur once, and the other distinct rows with their number of ``copies``. NULL equals NULL.

    Hashes are counted first, so that only rows whose hash comes again are grouped by all
    their columns. Where those are too many, all rows are grouped, and the first part is None.
    """
    rows = _hashed(df, columns)
    again = _repeated_hashes(rows)
    copies = F.count(F.lit(1)).alias("copies")
    if again.count() > SENT_HASHES:
        return None, df.groupBy(*columns).agg(copies)
    once = rows.join(F.broadcast(again), "_hash", "left_anti").select(*columns)
    return once, rows.join(F.broadcast(again), "_hash", "left_semi").groupBy(*columns).agg(copies)


def cleanse(
    df: DataFrame,
    key: Column,
    bad_cast: Column,
    preference: list[Column],
    columns: list[str],
) -> CleanseResult:
    """Split ``df`` into accepted rows and rejected rows with a reason.

    ``key`` is the typed key, ``bad_cast`` true for rows with an unparseable
    value, and ``preference`` the columns (most significant first) whose
    greatest value marks the kept row among rows sharing a key; NULL ranks
    lowest. The input must be a deterministic scan: each row gets an id that
    both the aggregation and the join-back recompute identically.
    """
    rows = df.select(
        *[F.col(c) for c in columns],
        key.alias("_key"),
        bad_cast.alias("_bad"),
        F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)], F.monotonically_increasing_id().alias("_uid")).alias("_rank"),
    )
    keyed = rows.filter(~F.col("_bad") & F.col("_key").isNotNull())
    winners = keyed.groupBy("_key").agg(F.max("_rank").alias("_best"))
    judged = keyed.join(winners, "_key", "left").select(
        *columns, F.when(F.col("_rank") != F.col("_best"), F.lit("duplicate")).alias("reason")
    )
    early = rows.filter(F.col("_bad") | F.col("_key").isNull()).select(
        *columns, F.when(F.col("_bad"), F.lit("bad_cast")).otherwise(F.lit("null_key")).alias("reason")
    )
    accepted = judged.filter(F.col("reason").isNull()).select(*columns)
    rejected = early.unionByName(judged.filter(F.col("reason").isNotNull()))
    return CleanseResult(accepted=accepted, rejected=rejected)
