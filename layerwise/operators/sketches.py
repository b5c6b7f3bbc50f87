"""Bounded-memory frequency sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values the sketch tracks. Its estimates stay within 3.5/16384 (about 0.02%) of all rows of the truth.
TRACKED_VALUES = 10_000
# Share of all rows by which an estimate may fall short of ``share`` and still be reported.
ERROR_MARGIN = 0.0005


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with estimated counts, from one pass.

    The margin is wider than the sketch's error, so no value at or above ``share`` is missed.
    NULL takes no part but counts towards all rows.
    """
    floor = share - ERROR_MARGIN
    found = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / floor) + 1}, {TRACKED_VALUES})").alias("_top"),
    )
    return found.select("_n", F.explode("_top").alias("_v")).filter(
        F.col("_v.item").isNotNull() & (F.col("_v.count") >= F.col("_n") * floor)
    ).select(F.col("_v.item").alias(column), F.col("_v.count").alias("line_count"))
