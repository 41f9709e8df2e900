"""Baskets, retention, active customers and forecasts against plain Python on made-up lines."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.plans import customers, forecast

DAY = dt.date(2020, 1, 1)


def test_retention_starts_whole_and_counts_calendar_months(spark):
    rows = [(1, dt.date(2020, 1, 31)), (1, dt.date(2020, 2, 1)), (1, dt.date(2020, 2, 1)), (2, dt.date(2020, 1, 1)), (3, dt.date(2019, 12, 31)), (3, dt.date(2021, 1, 1))]
    found = customers.customer_retention(spark.createDataFrame(rows, "customer_key long, order_date date"))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2019, 12, 1), 0, 1, 100.0), (dt.date(2019, 12, 1), 13, 1, 100.0), (dt.date(2020, 1, 1), 0, 2, 100.0), (dt.date(2020, 1, 1), 1, 1, 50.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_last_year(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines, products = jobs.clean_order_lines(spark, data_dir), jobs.clean_products(spark, data_dir)
    year = lambda n: lines.where(F.year("order_date") == n).join(products, "product_key").groupBy("category", F.month("order_date").alias("m")).agg(F.sum("quantity").alias("n")).collect()
    last = {(r.category, r.m): r.n or 0 for r in year(2020)}
    found = forecast.demand_forecast(lines, products, jobs.FORECAST_FROM).collect()
    assert {(r.category, r.month_start.month): r.actual_units for r in found if r.actual_units} == {(r.category, r.m): r.n for r in year(2021) if r.n}
    plain = sum(abs(last.get((r.category, r.month_start.month), 0) - r.actual_units) for r in found)
    assert sum(abs(r.forecast_units - r.actual_units) for r in found) <= 0.8 * plain
    changed = lines.withColumn("quantity", F.when(F.col("order_date") < F.lit(jobs.FORECAST_FROM), F.col("quantity")).otherwise(1000))
    again = forecast.demand_forecast(changed, products, jobs.FORECAST_FROM).collect()
    assert {(r.category, r.month_start): r.forecast_units for r in again} == {(r.category, r.month_start): r.forecast_units for r in found}


def test_forecast_from_little_history(spark):
    products = spark.createDataFrame([(1, "a"), (2, None)], "product_key long, category string")
    lines = spark.createDataFrame([(1, dt.date(2019, 12, 5), 4), (2, dt.date(2019, 12, 6), None), (2, dt.date(2020, 2, 1), 3)], "product_key long, order_date date, quantity int")
    found = forecast.demand_forecast(lines, products, DAY).collect()
    assert len(found) == 24 and all(r.forecast_units >= 0 for r in found)
    assert [r.actual_units for r in found if r.actual_units] == [3]
    assert forecast.demand_forecast(lines.where("false"), products, DAY).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_customer_forecast_beats_repeating_last_year(spark, data_root, folder):
    lines = jobs.clean_order_lines(spark, os.path.join(data_root, folder))
    placed = {(r.customer_key, r.y): r.n for r in lines.groupBy("customer_key", F.year("order_date").alias("y")).agg(F.count_distinct("order_number").alias("n")).collect()}
    found = {r.customer_key: r for r in forecast.customer_order_forecast(lines, jobs.FORECAST_FROM).collect()}
    assert {k: r.actual_orders for k, r in found.items()} == {k: placed.get((k, 2021), 0) for k, y in placed if y < 2021}
    plain = sum((placed.get((k, 2020), 0) - r.actual_orders) ** 2 for k, r in found.items())
    assert sum((r.forecast_orders - r.actual_orders) ** 2 for r in found.values()) <= 0.75 * plain
    known = forecast.customer_order_forecast(lines.where(F.col("order_date") < F.lit(jobs.FORECAST_FROM)), jobs.FORECAST_FROM).collect()
    assert {r.customer_key: r.forecast_orders for r in known} == {k: r.forecast_orders for k, r in found.items()}


def test_customer_forecast_without_earlier_years_repeats_the_last(spark):
    rows = [(1, 10, dt.date(2019, 12, 5)), (1, 10, dt.date(2019, 12, 5)), (1, 11, dt.date(2019, 12, 6)), (2, 12, dt.date(2020, 2, 1))]
    lines = spark.createDataFrame(rows, "customer_key long, order_number long, order_date date")
    assert [tuple(r) for r in forecast.customer_order_forecast(lines, dt.date(2020, 1, 1)).collect()] == [(1, 2.0, 0)]
    assert forecast.customer_order_forecast(lines.where("false"), dt.date(2020, 1, 1)).count() == 0
