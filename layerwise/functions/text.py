"""Text cleanup that keeps to exactly what the loads promise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay.

    Spark's ``trim`` removes only the space character, which is the rule here.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def empty_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL. A lone space is not empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))
