"""Scalar column functions: null tokens, money, numbers, dates, ages, ratios."""

from shopfloor.functions.dates import (
    AGE_BANDS,
    DATE_FORMATS,
    age_band,
    age_years,
    parse_date,
    try_parse_date,
)
from shopfloor.functions.text import (
    NULL_TOKENS,
    coerce_numeric,
    line_profit,
    normalize_nulls,
    null_if_token,
    parse_money,
    safe_ratio,
    to_key,
    zero_if_null,
)

__all__ = [
    "AGE_BANDS",
    "DATE_FORMATS",
    "NULL_TOKENS",
    "age_band",
    "age_years",
    "coerce_numeric",
    "line_profit",
    "normalize_nulls",
    "null_if_token",
    "parse_date",
    "parse_money",
    "safe_ratio",
    "to_key",
    "try_parse_date",
    "zero_if_null",
]
