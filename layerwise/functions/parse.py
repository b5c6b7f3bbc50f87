"""Parsing text into typed values.

Every parser returns NULL for text it cannot read; ``strict`` turns such a NULL
into a task failure for loads that must reject bad input. Guards see to it that
only the documented spellings are accepted, whatever the cast itself would
tolerate. Numbers and plain ISO dates, which fill nearly every cell, are guarded by
their first and last characters: regular expressions took longer than the casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings, tried after trimming spaces: ISO date with an optional
# time of day, eight digits, year/month/day and month/day/year with slashes.
ISO_DATE_TEXT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
)
COMPACT_DATE_TEXT = r"\A[0-9]{8}\z"
YMD_SLASH_DATE_TEXT = r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
MDY_SLASH_DATE_TEXT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ends_in_digit(text: Column) -> Column:
    return F.substring(text, -1, 1).between("0", "9")


def _starts_as_number(text: Column) -> Column:
    """Whether text starts with a sign, a point or a digit, and not with a blank that casts skip."""
    return text.between("+", ":")


def parse_int(c: Column | str) -> Column:
    """32-bit integer with surrounding spaces and a sign; NULL for other text and out-of-range values."""
    t = F.trim(_col(c))
    return F.when(_starts_as_number(t) & _ends_in_digit(t), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal rounded half away from zero to ``scale``; NULL on bad text or overflow.

    Spaces around it, a sign, a point and an exponent are accepted.
    """
    t = F.trim(_col(c))
    ends_well = _ends_in_digit(t) | t.endswith(".")
    # The cast also reads the digits of other scripts, which take several bytes each.
    one_byte_each = F.octet_length(t) == F.length(t)
    return F.when(_starts_as_number(t) & ends_well & one_byte_each, t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c: Column | str) -> Column:
    """Calendar date from one of the accepted spellings; impossible dates give NULL."""
    t = F.trim(_col(c))
    plain = (F.length(t) == 10) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-") & _ends_in_digit(t)
    return (
        F.when(plain, t.try_cast("date"))
        .when(t.rlike(ISO_DATE_TEXT), F.substring(t, 1, 10).try_cast("date"))
        .when(t.rlike(COMPACT_DATE_TEXT), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(YMD_SLASH_DATE_TEXT), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(MDY_SLASH_DATE_TEXT), F.try_to_date(t, "M/d/yyyy"))
    )


def strict(parsed: Column, raw: Column | str, what: str) -> Column:
    """Fail the task when non-NULL ``raw`` text did not parse."""
    raw = _col(raw)
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))),
    ).otherwise(parsed)
