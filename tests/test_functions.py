import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerwise.functions import (
    empty_to_null,
    normalize_customer_id,
    normalize_product_key,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    standardize_gender,
    standardize_marital_status,
    strict,
    trim_spaces,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_int_accepts_spaces_sign_and_zeros_only(spark):
    values = ["7", " 7 ", "+7", "-7", "007", "7.0", "", " ", "\t7", "2147483647", "2147483648", "7a", None, "7\n"]
    got = [r[0] for r in one_column(spark, values).select(parse_int("v")).collect()]
    assert got == [7, 7, 7, -7, 7, None, None, None, None, 2147483647, None, None, None, None]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    values = ["12.345", "-12.345", "12.3449", "5", "1e2", "9999999999.995", "1,000", " ", "", None, ".5"]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("v")).collect()]
    assert got == [Decimal("12.35"), Decimal("-12.35"), Decimal("12.34"), Decimal("5.00"), Decimal("100.00"),
                   None, None, None, None, None, Decimal("0.50")]


def test_numbers_refuse_what_only_the_cast_accepts(spark):
    # Made up for the test: blanks and digits that the cast would read as part of a number.
    values = ["\x7f7", "7\x7f", "1\u06611", "\u0661", "7\t", "5.", "5e", "-", ".", ":"]
    got = [tuple(r) for r in one_column(spark, values).select(parse_int("v"), parse_decimal("v")).collect()]
    assert got == [(None, Decimal("5.00") if v == "5." else None) for v in values]


def test_numbers_are_parsed_without_regular_expressions(spark):
    typed = one_column(spark, ["7"]).select(parse_int("v"), parse_decimal("v"))
    assert "RLIKE" not in typed._jdf.queryExecution().analyzed().toString()


def test_dates_refuse_what_only_the_cast_accepts(spark):
    values = ["2024-01-1T", "2024-01-1\t", "+202-01-01", "2024-1-015", "12024-1-01", "0000-00-00", "2024-01- 1"]
    assert all(r[0] is None for r in one_column(spark, values).select(parse_date("v")).collect())


def test_parse_date_forms(spark):
    values = ["2024-01-05", " 2024-01-05 ", "2024-01-05 10:30:00", "2024-01-05T10:30", "20240229", "20230229",
              "2024/3/7", "3/7/2024", "12/31/2024", "2024-02-30", "2024", "2024-01", "2024-01-05 junk",
              "0", "2019010", "31/02/1990", "not a date", "", None, "\t2024-01-05"]
    got = [r[0] for r in one_column(spark, values).select(parse_date("v")).collect()]
    d = dt.date
    assert got == [d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 2, 29), None,
                   d(2024, 3, 7), d(2024, 3, 7), d(2024, 12, 31), None, None, None, None,
                   None, None, None, None, None, None, None]


def test_strict_raises_on_unparsed_text(spark):
    df = one_column(spark, ["1", "x"])
    with pytest.raises(Exception, match="cannot parse id"):
        df.select(strict(parse_int("v"), F.col("v"), "id")).collect()
    assert df.filter(F.col("v") == "1").select(strict(parse_int("v"), F.col("v"), "id")).first()[0] == 1


def test_code_mappings_ignore_case_but_not_padding(spark):
    genders = ["M", "m", "Male", "FEMALE", "female", "f", " M", "", "x", "U", "n/a", None]
    got = [r[0] for r in one_column(spark, genders).select(standardize_gender("v")).collect()]
    assert got == ["Male", "Male", "Male", "Female", "Female", "Female"] + ["Unknown"] * 6
    marital = ["M", "s", "Married", "Single", " M", "S ", "", "D", None]
    got = [r[0] for r in one_column(spark, marital).select(standardize_marital_status("v")).collect()]
    assert got == ["Married", "Single"] + ["Unknown"] * 7
    flags = ["Y", "yes", "TRUE", "1", "n", "No", "false", "0", " yes", "t", "", "maybe", "?", None]
    got = [r[0] for r in one_column(spark, flags).select(parse_flag("v")).collect()]
    assert got == [True] * 4 + [False] * 4 + [None] * 6


def test_trim_keeps_tabs_and_empty_to_null_keeps_space(spark):
    got = one_column(spark, ["  a  ", "\tb ", " ", "", None]).select(trim_spaces("v"), empty_to_null("v")).collect()
    assert [tuple(r) for r in got] == [("a", "  a  "), ("\tb", "\tb "), ("", " "), ("", None), (None, None)]


def test_key_normalisation(spark):
    df = one_column(spark, [" az-0012 ", "AZ-12", "12 ", "LC-5", None])
    got = df.select(normalize_customer_id("v", "AZ-"), normalize_customer_id("v"), normalize_product_key("v")).collect()
    assert [tuple(r) for r in got] == [
        ("0012", "AZ-0012", "AZ-0012"), ("12", "AZ-12", "AZ-12"), ("12", "12", "12"), ("LC-5", "LC-5", "LC-5"),
        (None, None, None),
    ]
