"""Column functions for raw text: null tokens, money and numeric coercion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text fields that the raw retail extracts use to mean "no value".
# A field equal to one of these, exactly (case-sensitive, untrimmed), is null.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens``; the text itself otherwise."""
    return F.when(~col.isin(list(tokens)), col)


def normalize_nulls(
    df: DataFrame, cols: Iterable[str] | None = None, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Apply the null-token rule to the given columns, or to every text column."""
    tokens = list(tokens)
    if cols is None:
        targets = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    else:
        targets = set(cols)
    return df.select(
        *[
            null_if_token(F.col(c), tokens).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_money(col: Column, precision: int = 12, scale: int = 2) -> Column:
    """`$1,299.50 ` -> 1299.50 as an exact decimal.

    Every `$` and `,` is removed, then surrounding white space. Extra decimals round
    half up. Text that is not a number after that fails the job (ANSI cast).
    """
    cleaned = strip_space(F.translate(col, "$,", ""))
    return cleaned.cast(f"decimal({precision},{scale})")


def require(col: Column, message: str) -> Column:
    """The value itself, or a job failure with ``message`` when it is null."""
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def to_key(col: Column, name: str, strict: bool = True) -> Column:
    """Integer key as a 64-bit integer; a null fails the job when ``strict``."""
    as_long = col.cast("long")
    return require(as_long, f"null value in integer column {name}") if strict else as_long


def coerce_numeric(col: Column) -> Column:
    """A decimal number written as text, truncated toward zero; null otherwise.

    `02134` gives 2134, `12.7` gives 12, `1e3` gives 1000, while `12D`, `7F`
    (which a bare double cast would accept), `K1A 0B1` and numbers beyond 64 bits give null.
    """
    text = strip_space(col)
    digits = F.regexp_extract(text, r"^[+-]?[0-9]*", 0)
    # Decimals keep every digit of a long number; only an exponent needs the full text.
    plain = F.when(digits.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
    scaled = text.try_cast("decimal(38,10)").try_cast("long")
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), F.when(text.rlike("[eE]"), scaled).otherwise(plain))


def zero_if_null(col: Column) -> Column:
    """Zero for an empty aggregate."""
    return F.coalesce(col, F.lit(0))


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``num * scale / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))


def line_profit(quantity: Column, price: Column, cost: Column) -> Column:
    """Gross profit of an order line in exact decimals: quantity x (price - cost)."""
    return quantity.cast("decimal(20,0)") * (price - cost)


def text_longer_than(col: Column, max_len: int) -> Column:
    """True when the text has more than ``max_len`` characters (not bytes)."""
    return F.char_length(col) > F.lit(max_len)
