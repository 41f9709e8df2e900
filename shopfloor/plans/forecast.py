"""Forecasts of what will be sold and how often customers will order."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

MONTHS = 12


def demand_forecast(lines: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units per product category and month of the year from ``cutoff``, with those then sold.

    The model multiplies four parts, all from lines before the cutoff: the level of the last
    twelve months, yearly growth, the calendar month's usual share of a year's level, and the
    category's share of all units. Levels, growth and seasons are medians over all categories
    together, so a closed month or a bulk order bends none of them.

    One row per category with a line before the cutoff (a null category is one) and month.
    ``cutoff`` is the first of a month. Everything after the first total is as small as
    categories times months.
    """
    if cutoff.day != 1:
        raise ValueError("the forecast starts on the first day of a month")
    first = F.lit(cutoff)
    ahead = (F.year("order_date") - cutoff.year) * 12 + F.month("order_date") - cutoff.month
    monthly = materialize(
        lines.join(products.select("product_key", "category"), "product_key")
        .groupBy("category", ahead.alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")).where(F.col("month") < MONTHS),
        "monthly-units",
    )
    past = monthly.where("month < 0")

    # Years are counted from the cutoff (the last one is -1), months within them from 0.
    totals = past.groupBy(F.floor(F.col("month") / MONTHS).alias("year"), F.pmod("month", F.lit(MONTHS)).alias("place")).agg(F.sum("units").alias("units"))
    levels = totals.groupBy("year").agg(F.median("units").alias("level")).where("level > 0")
    season = totals.join(levels, "year").groupBy("place").agg(F.median(F.col("units") / F.col("level")).alias("season"))
    earlier = levels.select(F.col("year").alias("year0"), F.col("level").alias("level0"))
    slope = (F.log("level") - F.log("level0")) / (F.col("year") - F.col("year0"))
    growth = levels.join(earlier, F.col("year0") < F.col("year")).agg(F.exp(F.coalesce(F.median(slope), F.lit(0.0))).alias("growth"))
    level = levels.where("year = -1").agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("level"))

    shares = past.groupBy("category").agg(F.sum("units").alias("units"))
    share = F.coalesce(F.try_divide(F.col("units"), shares.agg(F.sum("units").alias("n")).select("n").scalar()), F.lit(0.0))
    months = F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1)))
    expected = F.col("share") * level.scalar() * growth.scalar() * F.coalesce("season", F.lit(1.0))
    forecast = (
        shares.select("category", share.alias("share"), months.alias("place")).join(season, "place", "left")
        .select("category", F.col("place").alias("month"), F.greatest(expected, F.lit(0.0)).alias("forecast_units"), F.lit(0).cast("long").alias("units"))
    )
    sold = monthly.where("month >= 0").select("category", "month", F.lit(None).cast("double").alias("forecast_units"), "units")
    return (
        forecast.unionByName(sold).groupBy("category", "month")
        .agg(F.max("forecast_units").alias("forecast_units"), F.sum("units").cast("long").alias("actual_units"))
        .where("forecast_units is not null")
        .select("category", F.add_months(first, F.col("month").cast("int")).alias("month_start"), "forecast_units", "actual_units")
    )


def customer_order_forecast(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Orders of each customer in the year from ``cutoff``, as forecast and as then placed.

    The forecast is a weighted sum of the customer's orders in the last twelve months, their
    orders in all the time before, and a constant. The weights are those that would have
    forecast the last twelve months best (least squares), from what was known a year before
    the cutoff; without such history the forecast repeats the last twelve months. Lines from
    the cutoff on change no forecast.

    One row per customer with a line before the cutoff. An order counts once a year, however
    many lines it has. ``cutoff`` is the first of a month.
    """
    if cutoff.day != 1:
        raise ValueError("the forecast starts on the first day of a month")
    ahead = (F.year("order_date") - cutoff.year) * 12 + F.month("order_date") - cutoff.month
    orders = lines.select("customer_key", "order_number", F.floor(ahead / MONTHS).alias("year")).where("year <= 0").distinct()
    count = lambda chosen: F.count(F.when(chosen, F.col("order_number")))
    year = F.col("year")
    counts = materialize(
        orders.groupBy("customer_key").agg(
            F.min("year").alias("first"), count(year == 0).alias("next"), count(year == -1).alias("last"),
            count(year == -2).alias("second"), count(year < -1).alias("before"), count(year < -2).alias("long_before"),
        ).where("first < 0"),
        "customer-years",
    )
    # The sums of the least-squares equations are all that leaves the executors.
    terms = {"second": F.col("second"), "long_before": F.col("long_before"), "one": F.lit(1)}
    total = lambda a, b: F.coalesce(F.sum((a * b).cast("double")), F.lit(0.0))
    sums = counts.where("first < -1").agg(*(total(a, b) for a in terms.values() for b in (*terms.values(), F.col("last")))).first()
    equations = np.array(sums).reshape(len(terms), -1)
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)[0] if equations.any() else np.array([1.0, 0.0, 0.0])
    last, before, constant = map(float, weights)
    forecast = F.greatest(F.col("last") * last + F.col("before") * before + constant, F.lit(0.0))
    return counts.select("customer_key", forecast.alias("forecast_orders"), F.col("next").alias("actual_orders"))
