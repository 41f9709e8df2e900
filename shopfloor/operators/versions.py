"""Order lines that were sent more than once: which version counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("order_number", "line_item")
# Compared in turn where different versions of a line arrived at the same instant.
TIE_ORDER = ("order_date", "delivery_date", "customer_key", "store_key", "product_key", "quantity", "currency_code")


def version_order(columns: tuple[str, ...] = TIE_ORDER) -> Column:
    """A struct that is smallest for the version that counts.

    The latest arrival comes first (an unknown one last), then the smallest values of
    ``columns``, nulls first and text in binary order.
    """
    return F.struct(F.col("received_at").isNull().alias("unknown"), (-F.unix_micros("received_at")).alias("age"), *columns)


def latest_order_lines(lines: DataFrame) -> DataFrame:
    """One row per order number and line item: the version received last, whole.

    Every column but the key and the arrival takes part in the order, so the result doesn't
    depend on the order of the rows, and equal copies merge. The choice is a minimum, found
    before the shuffle for copies that lie together, so a line sent very often is no burden.
    """
    best = F.min(version_order()).alias("v")
    return lines.groupBy(*LINE_KEY).agg(best).select(
        *LINE_KEY, *(F.col(f"v.{c}").alias(c) for c in TIE_ORDER), F.timestamp_micros(-F.col("v.age")).alias("received_at")
    )
