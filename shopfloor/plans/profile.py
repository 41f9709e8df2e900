"""Profile of the wide sales table: box plots, trimming, scaling, shape, frequencies.

The wide table (order lines left-joined to products, stores, customers and every
exchange rate of the order day) repeats each line once per matching customer row and
once per rate of its day, so it is several times larger than the order lines. None of
the profile statistics needs the customer or rate columns, only how often each line is
repeated. So the profile works on a *sales cube*: order lines grouped by product and
quantity, weighted by the number of wide rows they stand for, with the floor area
kept as per-group sums. Every statistic over the cube equals the same statistic over
the wide rows, and the cube's size is bounded by products x distinct quantities,
whatever the data volume.

Trimming standardizes unit cost, then unit price, then quantity, each step on the
survivors of the previous one. Each step's mean and standard deviation are computed
on the cube and kept as plain numbers, so the same z-scores can be applied row by row
to the wide table itself (``trimmed_wide_sales``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import profiling, scaling
from shopfloor.operators.joins import wide_sales
from shopfloor.session import materialize
from shopfloor.sources.readers import RetailTables

BOX_COLUMNS: tuple[str, ...] = ("quantity", "unit_price_usd", "unit_cost_usd")
TRIM_ORDER: tuple[str, ...] = ("unit_cost_usd", "unit_price_usd", "quantity")
FREQUENCY_LIMITS: dict[str, int] = {"product_name": 30, "brand": 40, "category": 40}
TRIM_LIMIT = scaling.Z_LIMIT

_CUBE_PRODUCT_COLUMNS = ("product_name", "brand", "category", "unit_cost_usd", "unit_price_usd")


def line_weights(tables: RetailTables) -> DataFrame:
    """Order lines with ``weight``: how many wide rows each line becomes.

    weight = max(1, customer rows of its key) x max(1, rate rows of its order day).
    Only keys with two or more customer rows need a lookup, which keeps that side
    small; it grows with the customers, so it is counted before being broadcast, and
    past the bound adaptive execution splits hot buyers.
    Days are few and come from the fixed-size rate table.
    """
    repeated_customers = (
        tables.customers.groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("customer_rows"))
        .where(F.col("customer_rows") > 1)
    )
    rates_per_day = tables.exchange_rates.groupBy("rate_date").agg(F.count(F.lit(1)).alias("rate_rows"))
    lines = tables.order_lines.select("customer_key", "order_date", "product_key", "store_key", "quantity")
    with_customers = lines.join(repeated_customers, "customer_key", "left")
    day_side = rates_per_day
    with_days = with_customers.join(
        day_side, with_customers["order_date"].eqNullSafe(day_side["rate_date"]), "left"
    )
    weight = F.coalesce(F.col("customer_rows"), F.lit(1)) * F.coalesce(F.col("rate_rows"), F.lit(1))
    return with_days.select("product_key", "store_key", "quantity", weight.cast("long").alias("weight"))


def store_area_summary(stores: DataFrame) -> DataFrame:
    """Per store key: its rows and the count, sum, sum of squares, min and max of their floor area."""
    area = F.nanvl(F.col("square_meters").cast("double"), F.lit(None).cast("double"))
    return stores.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("store_rows"),
        F.count(area).alias("area_rows"),
        F.sum(area).alias("area_total"),
        F.sum(area * area).alias("area_squares"),
        F.min(area).alias("area_lo"),
        F.max(area).alias("area_hi"),
    )


def sales_cube(tables: RetailTables) -> DataFrame:
    """Weighted wide rows: one row per product and quantity seen in the order lines.

    ``weight`` is the number of wide rows the group stands for. Floor area varies
    within a group (its lines come from many stores), so the group carries the
    sufficient statistics of the area over its wide rows instead: ``area_weight``
    (rows with an area), ``area_sum``, ``area_sq``, ``area_min`` and ``area_max``.
    Products are left-joined after grouping, so unknown product keys keep their
    rows with null attributes. The cube has at most products x distinct quantities
    rows, whatever the number of order lines.
    """
    lines = line_weights(tables)
    per_store = lines.join(store_area_summary(tables.stores), "store_key", "left")
    w = F.col("weight")
    grouped = per_store.groupBy("product_key", "quantity").agg(
        F.sum(w * F.coalesce(F.col("store_rows"), F.lit(1))).alias("weight"),
        F.sum(w * F.coalesce(F.col("area_rows"), F.lit(0))).alias("area_weight"),
        F.sum(w * F.col("area_total")).alias("area_sum"),
        F.sum(w * F.col("area_squares")).alias("area_sq"),
        F.min("area_lo").alias("area_min"),
        F.max("area_hi").alias("area_max"),
    )
    products = tables.products.select("product_key", *_CUBE_PRODUCT_COLUMNS)
    cube = grouped.join(products, "product_key", "left")
    return cube.select(
        "product_key",
        F.col("quantity").cast("double").alias("quantity"),
        "product_name",
        "brand",
        "category",
        F.col("unit_cost_usd").cast("double").alias("unit_cost_usd"),
        F.col("unit_price_usd").cast("double").alias("unit_price_usd"),
        F.col("weight").cast("long").alias("weight"),
        F.col("area_weight").cast("long").alias("area_weight"),
        "area_sum",
        "area_sq",
        "area_min",
        "area_max",
    )


def area_stats(cube: DataFrame) -> DataFrame:
    """Column statistics of the floor area over the wide rows, from the cube's area sums."""
    n = F.sum("area_weight")
    s1, s2 = F.sum("area_sum"), F.sum("area_sq")
    nd = n.cast("double")
    var = (s2 - s1 * s1 / nd) / (nd - 1)
    return cube.agg(
        F.lit("square_meters").alias("column_name"),
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.when(n > 0, s1 / nd).alias("mean"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
        F.min("area_min").alias("min"),
        F.max("area_max").alias("max"),
    )


def correlation_from_cube(cube: DataFrame, value_cols=("unit_cost_usd", "unit_price_usd", "quantity"),
                          area: str = "square_meters") -> DataFrame:
    """Pairwise Pearson correlations (col_a, col_b, n, r) from the cube's sums.

    Each value column is constant within a cube row, so its cross sums with the floor
    area follow from the row's area sums. Every pair uses exactly the wide rows where
    both columns are present. ``r`` is null when n < 2 or a column is constant there.
    """
    w, aw = F.col("weight"), F.col("area_weight")
    sums: dict[tuple[str, str], list[Column]] = {}
    cols = [*value_cols, area]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == area:
                terms = [aw, F.col("area_sum"), F.col("area_sum"), F.col("area_sq"), F.col("area_sq"), F.col("area_sq")]
            elif b == area:
                x = F.col(a)
                m = x.isNotNull()
                terms = [F.when(m, aw), aw * x, F.when(m, F.col("area_sum")), aw * x * x,
                         F.when(m, F.col("area_sq")), x * F.col("area_sum")]
            else:
                x, y = F.col(a), F.col(b)
                m = x.isNotNull() & y.isNotNull()
                terms = [F.when(m, w), F.when(m, w * x), F.when(m, w * y), F.when(m, w * x * x),
                         F.when(m, w * y * y), F.when(m, w * x * y)]
            sums[(a, b)] = terms
    aggs = []
    for k, (pair, terms) in enumerate(sums.items()):
        for j, term in enumerate(terms):
            aggs.append(F.sum(term.cast("double")).alias(f"s{k}_{j}"))
    totals = cube.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(sums):
        n, sa, sb, saa, sbb, sab = [F.col(f"s{k}_{j}") for j in range(6)]
        var_a, var_b = saa - sa * sa / n, sbb - sb * sb / n
        cov = sab - sa * sb / n
        flat = (var_a <= F.abs(saa) * 1e-12) | (var_b <= F.abs(sbb) * 1e-12)
        r = F.when((n >= 2) & ~flat, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
        cell = F.struct(F.coalesce(n, F.lit(0.0)).cast("long").alias("n"), r.alias("r"))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), cell.alias("c")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), cell.alias("c")))
    return totals.select(F.explode(F.array(*rows)).alias("p")).select(
        F.col("p.col_a").alias("col_a"), F.col("p.col_b").alias("col_b"),
        F.col("p.c.n").alias("n"), F.col("p.c.r").cast("double").alias("r"),
    )


@dataclass(frozen=True)
class TrimStep:
    step: int
    column_name: str
    mean: float | None
    stddev: float | None
    rows_before: int
    rows_after: int


class WideProfile:
    """Profile of the wide sales table, computed on its weighted cube.

    The cube is written once as a table in the shared checkpoint folder and reused by
    every statistic. ``steps`` and the trimmed frames follow the sequential trimming rule.
    """

    def __init__(self, tables: RetailTables, cube: DataFrame | None = None):
        self.tables = tables
        self.cube = cube if cube is not None else materialize(sales_cube(tables), "sales-cube")

    # -------------------------------------------------------------- untrimmed

    def _long(self, df: DataFrame, cols, keys=()) -> DataFrame:
        return profiling.to_long(df, cols, F.col("weight"), keys)

    def column_stats(self) -> DataFrame:
        values = profiling.column_stats(self._long(self.cube, BOX_COLUMNS), ["column_name"])
        return values.unionByName(area_stats(self.cube))

    def box_summary(self) -> DataFrame:
        return profiling.box_summary(self._long(self.cube, BOX_COLUMNS), ["column_name"])

    def outlier_rows(self) -> DataFrame:
        return profiling.box_outliers(self._long(self.cube, BOX_COLUMNS), ["column_name"])

    def approx_box_summary(self) -> DataFrame:
        long = self._long(self.cube, BOX_COLUMNS)
        q = profiling.rank_quartiles(long, ["column_name"])
        return profiling.box_summary(long, ["column_name"], quartile_frame=q)

    def _category_prices(self) -> DataFrame:
        known = self.cube.where(F.col("category").isNotNull())
        return self._long(known, ["unit_price_usd"], ["category"]).drop("column_name")

    def category_price_box_summary(self) -> DataFrame:
        return profiling.box_summary(self._category_prices(), ["category"])

    def category_price_shape(self) -> DataFrame:
        return profiling.shape_stats(self._category_prices(), ["category"])

    def approx_category_price_quartiles(self) -> DataFrame:
        return profiling.rank_quartiles(self._category_prices(), ["category"])

    # -------------------------------------------------------------- trimming

    @cached_property
    def _trim(self) -> tuple[list[TrimStep], list[DataFrame]]:
        final, scales, survivors = scaling.trim_outliers(self.cube, TRIM_ORDER, TRIM_LIMIT, weight="weight")
        # Rows after a step are the rows before the next; only the last needs a count.
        after = [s.rows for s in scales[1:]] + [_total_weight(final)]
        steps = [
            TrimStep(i, s.column_name, s.mean, s.stddev, s.rows, rows_after)
            for i, (s, rows_after) in enumerate(zip(scales, after), start=1)
        ]
        return steps, survivors

    @property
    def steps(self) -> list[TrimStep]:
        return self._trim[0]

    @property
    def trimmed(self) -> DataFrame:
        """The cube after the three steps, the trimmed columns holding z-scores."""
        return self._trim[1][-1]

    def trim_outliers(self) -> DataFrame:
        spark = self.cube.sparkSession
        rows = [(s.step, s.column_name, s.mean, s.stddev, s.rows_before, s.rows_after) for s in self.steps]
        return spark.createDataFrame(
            rows, "step int, column_name string, mean double, stddev double, rows_before bigint, rows_after bigint"
        )

    def trimmed_box_summary(self) -> DataFrame:
        parts = []
        for s, df in zip(self.steps, self._trim[1]):
            box = profiling.box_summary(self._long(df, [s.column_name]), ["column_name"])
            parts.append(box.select(F.lit(s.step).cast("int").alias("step"), "*"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    @cached_property
    def scaled(self) -> DataFrame:
        """The trimmed cube with unit_price_usd min-max scaled to [0, 1]."""
        return scaling.minmax_scale(self.trimmed, "unit_price_usd")

    def price_profile(self) -> DataFrame:
        shape = profiling.shape_stats(self._long(self.scaled, ["unit_price_usd"]))
        return shape.select("n", "skewness")

    def log_price_histogram(self) -> DataFrame:
        positive = scaling.log_transform(self.scaled.where(F.col("unit_price_usd") > 0), "unit_price_usd", "log_price")
        return profiling.histogram(self._long(positive, ["log_price"])).select("bin", "lower", "upper", "rows")

    def cost_profile(self, pivot: float = 3.0) -> DataFrame:
        shape = profiling.shape_stats(self._long(self.trimmed, ["unit_cost_usd"]))
        return shape.select(
            "n", "kurtosis", profiling.kurtosis_label(F.col("kurtosis"), pivot).alias("shape")
        )

    def cost_histogram(self) -> DataFrame:
        return profiling.histogram(self._long(self.trimmed, ["unit_cost_usd"])).select(
            "bin", "lower", "upper", "rows"
        )

    def value_counts(self) -> DataFrame:
        long = profiling.text_to_long(self.trimmed, list(FREQUENCY_LIMITS), F.col("weight"))
        return profiling.value_counts(long, ["column_name"])

    def top_values(self) -> DataFrame:
        return profiling.top_values(self.value_counts(), FREQUENCY_LIMITS)

    def correlation_matrix(self) -> DataFrame:
        return correlation_from_cube(self.scaled)

    # -------------------------------------------------------------- row level

    def trimmed_wide_sales(self, wide: DataFrame | None = None) -> DataFrame:
        """The wide rows that survive the three steps, the three columns as z-scores.

        The step statistics are plain numbers, so each row's three z-scores depend on
        that row alone and the three filters apply in one pass.
        """
        wide = wide if wide is not None else wide_sales(self.tables)
        cols = list(wide.columns)
        keep = F.lit(True)
        out = wide
        for s in self.steps:
            z = scaling.zscore(F.col(s.column_name), s.mean, s.stddev)
            out = out.withColumn(s.column_name, z)
            keep = keep & scaling.inside(F.col(s.column_name), TRIM_LIMIT)
        return out.where(keep).select(*cols)


def _total_weight(df: DataFrame) -> int:
    return int(df.agg(F.sum("weight").alias("w")).first()["w"] or 0)
