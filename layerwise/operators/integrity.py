"""Primary-key checks that Spark tables do not enforce themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A load found NULL or repeated values in its primary key."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per key value that is NULL or held by more than one row.

    ``row_count`` is the number of rows with that value; NULL counts as one value.
    The aggregation is partial per partition, so only one row per distinct key
    and partition crosses the shuffle.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def require_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """Evaluate every column of ``df`` once and fail on a NULL or repeated key.

    Every column is folded into a hash so that no strict cast is pruned away
    unchecked; a cast that fails raises from inside this job. Returns ``df``
    unchanged so callers can chain it.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    checked = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), F.max(row_hash).alias("_h"))
    bad = checked.filter(F.col(key).isNull() | (F.col("row_count") > 1) | F.col("_h").isNull())
    sample = bad.select(key, "row_count").limit(5).collect()
    if sample:
        shown = ", ".join(f"{r[0]!r} x{r[1]}" for r in sample)
        raise KeyViolation(f"{what}: primary key {key} is NULL or repeated ({shown})")
    return df
