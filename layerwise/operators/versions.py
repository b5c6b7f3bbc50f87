"""Version validity for rows that share a business key, and the as-of join to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Start date assumed for a version whose start date is missing.
OPEN_START = "1900-01-01"


def with_validity(df: DataFrame, key: str, start: str, tiebreak: str) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``is_current`` to each version.

    Versions of a key are ordered by start date (missing read as 1900-01-01) and
    then ``tiebreak``. A version is valid from its start until the next one
    starts; the first has an open start and the last, the current one, an open
    end. The window is partitioned by the business key, so the work spreads
    over all keys and each task holds the versions of one key at a time.
    """
    effective = F.coalesce(F.col(start), F.lit(OPEN_START).cast("date"))
    w = Window.partitionBy(key).orderBy(effective, F.col(tiebreak))
    first = F.row_number().over(w) == 1
    nxt = F.lead(effective).over(w)
    return df.select(
        "*",
        F.when(first, F.lit(None).cast("date")).otherwise(effective).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def valid_on(event_date: Column, valid_from: Column, valid_to: Column, is_current: Column) -> Column:
    """Join condition: the version valid on ``event_date``; the current one if it is NULL."""
    in_range = (valid_from.isNull() | (valid_from <= event_date)) & (valid_to.isNull() | (event_date < valid_to))
    return F.when(event_date.isNull(), is_current).otherwise(in_range)
