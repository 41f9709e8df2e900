"""How customers come back: retention by first month, and customers active in any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import safe_ratio
from shopfloor.plans.catalog import TableCatalog
from shopfloor.session import materialize

DAILY_CUSTOMERS = "daily_customers"
# 2^14 counters per summary: a standard error of 0.8 %, so 5 % is six of them away.
SKETCH_SIZE = 14


def customer_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later one.

    Each customer becomes the set of months with an order, however many lines they have;
    the smallest is their cohort. ``months_since`` counts calendar months, and the
    percentage is of all customers of the cohort.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = lines.select("customer_key", month.alias("month")).groupBy("customer_key").agg(F.collect_set("month").alias("months"))
    counts = (
        active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohort = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"), "active_customers",
        safe_ratio(F.col("active_customers"), cohort, 100.0).alias("percentage_of_cohort"),
    )


def store_daily_customers(lines: DataFrame, catalog: TableCatalog, write_key: str | None = None, table: str = DAILY_CUSTOMERS) -> None:
    """Store one summary of the different customers per order day; later batches are added.

    A summary is a HyperLogLog sketch of bounded size. Sketches of a day from several
    batches merge like those of several days, so late lines need no rewriting.
    """
    daily = lines.where("order_date is not null").groupBy("order_date").agg(F.hll_sketch_agg("customer_key", SKETCH_SIZE).alias("customers"))
    catalog.write(daily, table, mode="append", write_key=write_key)


def customers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row ``(active_customers)``: about how many different customers bought from ``first`` to ``last``."""
    merged = daily.where(F.col("order_date").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("customers").alias("c"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("c"), F.lit(0)).alias("active_customers"))


def active_customers(daily: DataFrame, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """About how many different customers bought in the last ``days`` days, for every order day.

    ``daily`` holds stored summaries; order lines are not read. Merging a customer twice
    changes nothing, so any period is two overlapping spans whose length is a power of two.
    Spans are doubled step by step, and a year takes eight steps instead of 365 merges per
    day. All tables here have a row per calendar day.
    """
    by_day = daily.groupBy("order_date").agg(F.hll_union_agg("customers").alias("span"))
    ends = by_day.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")).where("low is not null")
    calendar = ends.select(F.explode(F.sequence("low", "high")).alias("order_date"))
    spans = materialize(calendar.join(by_day, "order_date", "left").withColumn("ordered", F.col("span").isNotNull()), "customer-spans")

    def merged(spans: DataFrame, days: int) -> DataFrame:
        """Each span joined with the one that ended ``days`` days before."""
        earlier = spans.select(F.date_add("order_date", days).alias("order_date"), F.col("span").alias("before"))
        both = F.when(F.col("span").isNotNull() & F.col("before").isNotNull(), F.hll_union("span", "before"))
        return spans.join(earlier, "order_date", "left").withColumn("span", F.coalesce(both, "span", "before")).drop("before")

    width, told = 1, []
    for days in sorted(periods):
        while 2 * width <= days:
            spans, width = materialize(merged(spans, width), "customer-spans"), 2 * width
        told.append(merged(spans, days - width).where("ordered").select(
            "order_date", F.lit(days).alias("days"), F.hll_sketch_estimate("span").alias("active_customers")
        ))
    out = told[0]
    for part in told[1:]:
        out = out.unionByName(part)
    return out
