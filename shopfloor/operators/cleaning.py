"""Cleaning of the raw retail tables: modes, fills, parsing, drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import parse_date
from shopfloor.functions.text import coerce_numeric, parse_money, require, to_key
from shopfloor.sources.readers import RetailTables


def value_mode(df: DataFrame, col: str) -> DataFrame:
    """One row ``(mode, occurrences)``: the most frequent non-null value of ``col``.

    Ties go to the smallest value (binary order for text). Values are counted with a
    distributed group-by, so the column may have any number of distinct values; only
    the final pick reduces to one row. No row at all when the column is all null.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct(F.col(col).alias("v"), F.col("n")), F.struct((-F.col("n")).alias("neg_n"), F.col(col)))
    return counts.agg(best.alias("best")).select(
        F.col("best.v").alias("mode"), F.col("best.n").alias("occurrences")
    ).where(F.col("mode").isNotNull())


def fill_with_mode(df: DataFrame, col: str, what: str | None = None) -> DataFrame:
    """Replace nulls of ``col`` by its most frequent value, as it stands before parsing.

    The mode is a scalar subquery, so it is computed once, only when the column is
    used, and the table keeps its partitioning. A column without any value fails the
    job as soon as a null has to be filled.
    """
    mode = value_mode(df, col).select("mode").scalar()
    message = f"cannot fill {what or col}: the column has no value"
    filled = F.when(F.col(col).isNull(), require(mode, message)).otherwise(F.col(col))
    return df.withColumn(col, filled)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return df.dropna(how="any")


def keep_numeric(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` text is a decimal number, replaced by it truncated to an integer."""
    return df.withColumn(col, coerce_numeric(F.col(col))).where(F.col(col).isNotNull())


def _parsed(col: str, name: str) -> Column:
    return parse_date(F.col(col), name).alias(col)


def clean_order_lines(raw: DataFrame, fill_delivery: bool = True) -> DataFrame:
    """Fill missing delivery dates with the most frequent one, then parse both dates.

    The fill works on the raw text, so `1/2/2020` and `2020-01-02` count apart. No row
    is dropped or merged. Without ``fill_delivery`` a missing delivery date stays null
    (a stream cannot know the mode of the whole table).
    """
    lines = fill_with_mode(raw, "delivery_date", "order_lines.delivery_date") if fill_delivery else raw
    return lines.select(
        F.col("order_number").cast("long").alias("order_number"),
        F.col("line_item").cast("int").alias("line_item"),
        _parsed("order_date", "order_lines.order_date"),
        _parsed("delivery_date", "order_lines.delivery_date"),
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("store_key").cast("long").alias("store_key"),
        F.col("product_key").cast("long").alias("product_key"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("currency_code").cast("string").alias("currency_code"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Drop products without cost, then without price; money text to exact decimals."""
    kept = drop_missing(drop_missing(raw, ["unit_cost_usd"]), ["unit_price_usd"])
    return kept.select(
        to_key(F.col("product_key"), "products.product_key").alias("product_key"),
        "product_name",
        "brand",
        "color",
        parse_money(F.col("unit_cost_usd")).alias("unit_cost_usd"),
        parse_money(F.col("unit_price_usd")).alias("unit_price_usd"),
        to_key(F.col("subcategory_key"), "products.subcategory_key").alias("subcategory_key"),
        "subcategory",
        to_key(F.col("category_key"), "products.category_key").alias("category_key"),
        "category",
    )


def clean_customers(raw: DataFrame, numeric_zip: bool = True) -> DataFrame:
    """Fill missing state codes with the most frequent, parse birthdays, keep numeric zips.

    The fill happens before any row is dropped. Repeated and conflicting rows of a key
    are all kept. With ``numeric_zip=False`` non-numeric zip codes are kept as null
    instead of dropping the customer.
    """
    filled = fill_with_mode(raw, "state_code", "customers.state_code")
    cleaned = filled.select(
        to_key(F.col("customer_key"), "customers.customer_key").alias("customer_key"),
        "gender",
        "name",
        "city",
        "state_code",
        "state",
        coerce_numeric(F.col("zip_code")).alias("zip_code"),
        "country",
        "continent",
        _parsed("birthday", "customers.birthday"),
    )
    return cleaned.where(F.col("zip_code").isNotNull()) if numeric_zip else cleaned


def clean_stores(raw: DataFrame) -> DataFrame:
    """Parse opening dates, then drop every store with a missing field (store 0 too)."""
    parsed = raw.select(
        F.col("store_key").cast("long").alias("store_key"),
        "country",
        "state",
        F.col("square_meters").cast("double").alias("square_meters"),
        _parsed("open_date", "stores.open_date"),
    )
    return drop_incomplete(parsed)


def clean_exchange_rates(raw: DataFrame, scale: int = 4) -> DataFrame:
    """Parse rate dates and keep rates as exact decimals; no row is dropped."""
    return raw.select(
        _parsed("rate_date", "exchange_rates.rate_date"),
        "currency",
        F.col("exchange").cast(f"decimal(12,{scale})").alias("exchange"),
    )


def clean_tables(raw: RetailTables) -> RetailTables:
    """All five tables cleaned; each stays a lazy plan over its raw source."""
    return RetailTables(
        order_lines=clean_order_lines(raw.order_lines),
        products=clean_products(raw.products),
        stores=clean_stores(raw.stores),
        customers=clean_customers(raw.customers),
        exchange_rates=clean_exchange_rates(raw.exchange_rates),
    )
