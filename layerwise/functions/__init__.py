"""Column expressions: text cleanup, code mappings, parsing and key normalisation."""

from layerwise.functions.codes import (
    FLAG_FALSE_CODES,
    FLAG_TRUE_CODES,
    parse_flag,
    standardize_gender,
    standardize_marital_status,
)
from layerwise.functions.keys import normalize_customer_id, normalize_product_key
from layerwise.functions.parse import (
    parse_date,
    parse_decimal,
    parse_int,
    strict,
)
from layerwise.functions.text import empty_to_null, trim_spaces

__all__ = [
    "FLAG_FALSE_CODES",
    "FLAG_TRUE_CODES",
    "empty_to_null",
    "normalize_customer_id",
    "normalize_product_key",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_int",
    "standardize_gender",
    "standardize_marital_status",
    "strict",
    "trim_spaces",
]
