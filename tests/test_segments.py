"""Customer segments and recommendations against plain Python on made-up lines, and on the tables."""

import datetime as dt
import os
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.plans import segments

LINES = "customer_key long, order_number long, order_date date, product_key long, quantity int"
PRODUCTS = "product_key long, unit_price_usd decimal(12,2)"
DAY = dt.date(2020, 1, 1)


def scaled_measures(rows):
    logs = np.log1p(np.maximum(np.array([[r.days_since_order, r.orders, float(r.revenue_usd)] for r in rows]), 0))
    spread = logs.std(axis=0, ddof=1)
    return (logs - logs.mean(axis=0)) / np.where(spread > 0, spread, 1)


def squared_distances(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def least_found(points, k, starts=60):
    """The best of many k-means runs from random customers."""
    rng, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(k)])
        best = min(best, squared_distances(points, groups))
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segments_are_close_to_the_best_split(spark, data_root, folder):
    rows = jobs.customer_segments(spark, os.path.join(data_root, folder)).collect()
    points, groups = scaled_measures(rows), np.array([r.segment for r in rows])
    assert set(groups) == {1, 2, 3, 4, 5} and len({r.customer_key for r in rows}) == len(rows)
    assert squared_distances(points, groups) <= 1.05 * least_found(points, 5)
    revenue = [np.mean([float(r.revenue_usd) for r in rows if r.segment == g]) for g in range(1, 6)]
    assert revenue == sorted(revenue, reverse=True)


def test_segments_of_few_customers_equal_the_best_of_all_splits(spark):
    rng = random.Random(4)
    rows = [(c, o, DAY - dt.timedelta(days=rng.randint(0, 900)), rng.choice([1, 2, 9]), rng.randint(-1, 9)) for c in range(8) for o in range(rng.randint(1, 6))]
    rows += [(8, *r[1:]) for r in rows if r[0] == 7]  # a customer with equal measures
    products = spark.createDataFrame([(1, 10), (2, 300)], "product_key long, price int").select("product_key", F.col("price").cast("decimal(12,2)").alias("unit_price_usd"))
    found = sorted(segments.customer_segments(spark.createDataFrame(rows, LINES), products, 3).collect())
    latest = max(r[2] for r in rows)
    for r in found:
        own = [x for x in rows if x[0] == r.customer_key]
        revenue = sum({1: 10, 2: 300}.get(x[3], 0) * x[4] for x in own)
        assert (r.days_since_order, r.orders, r.revenue_usd) == ((latest - max(x[2] for x in own)).days, len({x[1] for x in own}), revenue)
    points = scaled_measures(found)
    best = min(squared_distances(points, np.array(groups)) for groups in product(range(3), repeat=len(found)))
    assert squared_distances(points, np.array([r.segment for r in found])) <= 1.05 * best
    assert found[7].segment == found[8].segment


def test_segments_of_one_and_no_customer(spark):
    products = spark.createDataFrame([], PRODUCTS)
    one = spark.createDataFrame([(1, 1, DAY, 5, None)], LINES)
    assert [tuple(r) for r in segments.customer_segments(one, products).collect()] == [(1, 0, 1, 0, 1)]
    assert segments.customer_segments(one.where("false"), products).count() == 0
