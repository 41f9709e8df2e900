"""Customers grouped by how recently, how often and for how much they buy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

MEASURES = ("days_since_order", "orders", "revenue_usd")
# Customers are summed up in cells of this fraction of a standard deviation.
CELLS_PER_DEVIATION = 16
# One start can end in a poor split; the best of many seldom does.
STARTS = 30


def customer_measures(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Days since the last order, number of orders and revenue of every customer with a line.

    Days count up to the latest order of all. Lines of unknown products are orders too, but
    bring no revenue.
    """
    revenue = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price_usd")
    totals = lines.join(products.select("product_key", "unit_price_usd"), "product_key", "left").groupBy("customer_key").agg(
        F.max("order_date").alias("last"), F.count_distinct("order_number").alias("orders"), F.sum(revenue).alias("revenue"),
    )
    latest = lines.agg(F.max("order_date").alias("latest")).select("latest").scalar()
    return totals.select(
        "customer_key", F.date_diff(latest, "last").alias("days_since_order"), "orders",
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"),
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """Up to ``k`` centres with the least weighted squared distance to their points, over all starts."""
    rng, least, best = np.random.default_rng(0), np.inf, points[:1]
    for _ in range(starts):
        # Each further starting centre is drawn by its distance to those before it.
        centres, far = points[:0], weights
        while len(centres) < k and far.any():
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
            far = weights * _squared_distances(points, centres).min(axis=1)
        cost, before = far.sum(), np.inf
        while cost < before * (1 - 1e-6):
            nearest = _squared_distances(points, centres).argmin(axis=1)
            for i in np.unique(nearest):
                centres[i] = np.average(points[nearest == i], axis=0, weights=weights[nearest == i])
            cost, before = (weights * _squared_distances(points, centres).min(axis=1)).sum(), cost
        if cost < least:
            least, best = cost, centres
    return best


def customer_segments(lines: DataFrame, products: DataFrame, n_segments: int = 5) -> DataFrame:
    """Every customer with their measures and segment, numbered from 1 by falling average revenue.

    The measures are compared as logarithms, in standard deviations, so that no single one
    decides. K-means looks for the split with the least squared distances. It works on a
    summary, the number and mean of all customers in small cells, whose size depends on the
    range of the measures and not on the number of customers.

    Customers with equal measures share a segment. There are fewer segments than asked for
    where customers differ too little. A missing measure counts as average.
    """
    customers = materialize(customer_measures(lines, products), "customer-measures")
    logs = {m: F.log1p(F.when(F.col(m) < 0, 0.0).otherwise(F.col(m).cast("double"))) for m in MEASURES}
    spread = customers.agg(*(f(x).alias(f"{f.__name__} {m}") for m, x in logs.items() for f in (F.avg, F.stddev_samp))).first()
    scaled = [
        F.coalesce((x - spread[f"avg {m}"]) / (spread[f"stddev_samp {m}"] or 1.0), F.lit(0.0)) for m, x in logs.items()
    ]
    cells = customers.groupBy(*(F.floor(x * CELLS_PER_DEVIATION).alias(f"cell {m}") for m, x in zip(MEASURES, scaled))).agg(
        *(F.avg(x) for x in scaled), F.count(F.lit(1))
    )
    summary = np.array(sorted(map(tuple, cells.collect())), dtype=float).reshape(-1, 2 * len(MEASURES) + 1)
    if not len(summary):
        return customers.withColumn("segment", F.lit(None).cast("int"))
    centres = best_centres(summary[:, len(MEASURES):-1], summary[:, -1], n_segments)

    distance = lambda centre: sum((x - float(c)) * (x - float(c)) for x, c in zip(scaled, centre))
    nearest = F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("centre")) for i, c in enumerate(centres))))
    grouped = customers.withColumn("centre", nearest["centre"])
    revenue = grouped.groupBy("centre").agg(F.avg(F.col("revenue_usd").cast("double")).alias("revenue"))
    order = [r.centre for r in revenue.orderBy(F.desc("revenue"), "centre").collect()]
    segment = F.array_position(F.array(*map(F.lit, order)), F.col("centre"))
    return grouped.select("customer_key", *MEASURES, segment.cast("int").alias("segment"))
