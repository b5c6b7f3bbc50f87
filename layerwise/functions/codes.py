"""Code standardisation for gender, marital status and the maintenance flag.

Codes are compared lower-cased but untrimmed, so a padded code such as ``' M'``
falls through to the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes (lower-cased) and the standard value each one becomes.
GENDER_CODES = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}
# Marital status codes (lower-cased); the full words are not codes.
MARITAL_STATUS_CODES = {"m": "Married", "s": "Single"}
# Standard value for every code not listed above, NULL included.
UNKNOWN = "Unknown"
# Maintenance flag codes (lower-cased) read as true and as false; all else is NULL.
FLAG_TRUE_CODES = ("y", "yes", "true", "1")
FLAG_FALSE_CODES = ("n", "no", "false", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c: Column | str, mapping: dict[str, str], default: str | None) -> Column:
    """Map lower-cased codes to standard values with a searched CASE."""
    lowered = F.lower(_col(c))
    targets: dict[str, list[str]] = {}
    for code, value in mapping.items():
        targets.setdefault(value, []).append(code)
    expr = None
    for value, codes in targets.items():
        cond = lowered.isin(codes)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def standardize_gender(c: Column | str) -> Column:
    return map_codes(c, GENDER_CODES, UNKNOWN)


def standardize_marital_status(c: Column | str) -> Column:
    return map_codes(c, MARITAL_STATUS_CODES, UNKNOWN)


def parse_flag(c: Column | str) -> Column:
    """Three-valued flag: true, false, or NULL for anything unrecognised."""
    lowered = F.lower(_col(c))
    return (
        F.when(lowered.isin(list(FLAG_TRUE_CODES)), F.lit(True))
        .when(lowered.isin(list(FLAG_FALSE_CODES)), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
