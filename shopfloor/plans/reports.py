"""Sales, profit, store and customer reports over the cleaned tables.

"Sales" means units sold (sum of quantity), never money. Every report that joins a
dimension first totals the order lines per join key, so the shuffle carries one row
per key and partition instead of every line, and the join then touches one row per
key. Which side of a join is broadcast is left to the planner's size estimates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import age_band, age_years
from shopfloor.functions.text import line_profit, safe_ratio, zero_if_null
from shopfloor.session import materialize

PROFIT_TYPE = "decimal(38,2)"


def _units() -> Column:
    return F.sum("quantity").alias("units")


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def units_per_key(lines: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., units, lines)``: quantity summed (nulls skipped) and lines counted per key."""
    return lines.groupBy(*keys).agg(_units(), _lines())


def product_totals(lines: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    """Per product and extra keys: units, lines and gross profit, over known products only.

    Profit is exact: the units of a product times its unit margin equal the sum of
    the line profits, since price and cost are fixed per product.
    """
    per_product = units_per_key(lines, "product_key", *keys)
    joined = per_product.join(products, "product_key", "inner")
    return joined.withColumn("profit", line_profit(F.col("units"), F.col("unit_price_usd"), F.col("unit_cost_usd")))


def add_share(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = ``col`` x 100 / the column's total, via a one-row broadcast total."""
    total = df.agg(F.sum(col).alias("_grand_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        out, safe_ratio(F.col(col), F.col("_grand_total"), 100.0)
    ).drop("_grand_total")


def _ordered(df: DataFrame, ordered: bool, *cols) -> DataFrame:
    """``df`` sorted by ``cols`` for presentation, or as it is when stored (tables keep no order)."""
    return df.orderBy(*cols) if ordered else df


def _bigint(col: str, alias: str | None = None) -> Column:
    return F.col(col).cast("long").alias(alias or col)


def store_totals(lines: DataFrame, stores: DataFrame, how: str = "inner") -> DataFrame:
    """Cleaned stores with their units and lines; ``how='left'`` keeps stores without sales."""
    per_store = units_per_key(lines, "store_key")
    if how == "left":
        return stores.join(per_store, "store_key", "left")
    return per_store.join(stores, "store_key", how)


# ---------------------------------------------------------------- stored reports


def sales_percentage(lines: DataFrame, stores: DataFrame, ordered: bool = True) -> DataFrame:
    """Units per known store and its percentage of all units sold through known stores."""
    totals = store_totals(lines, stores).select(
        "store_key", "state", _bigint("units", "total_sales")
    )
    shares = add_share(totals, "total_sales", "percentage_of_total_sales")
    return _ordered(shares, ordered, F.desc_nulls_last("total_sales"), "store_key")


def customer_gender(customers: DataFrame) -> DataFrame:
    """Customer rows per gender value, exactly as written (null is its own group)."""
    return customers.groupBy("gender").agg(F.count(F.lit(1)).alias("number_of_customers"))


def currency_sales(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Units per currency code over every order line, without conversion."""
    totals = lines.groupBy("currency_code").agg(F.sum("quantity").cast("long").alias("total_sales"))
    return _ordered(totals, ordered, F.desc_nulls_last("total_sales"), "currency_code")


def _by_name(df: DataFrame, collation: str | None, *aggs: Column) -> DataFrame:
    """Group by product name, as exact text or under ``collation`` (e.g. ``UNICODE_CI_AI``
    to merge names differing only in case or accents; the smallest variant is shown)."""
    if collation is None:
        return df.groupBy("product_name").agg(*aggs)
    return (
        df.groupBy(F.collate(F.col("product_name"), collation).alias("_name"))
        .agg(F.min("product_name").alias("product_name"), *aggs)
        .drop("_name")
    )


def total_quantity_sold(
    lines: DataFrame, products: DataFrame, ordered: bool = True, collation: str | None = None
) -> DataFrame:
    """Units per product name over known products; products sharing a name merge."""
    totals = _by_name(
        product_totals(lines, products), collation, F.sum("units").cast("long").alias("total_quantity_sold")
    )
    return _ordered(totals, ordered, F.desc_nulls_last("total_quantity_sold"), "product_name")


def category_total_sales(lines: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Units per product category over known products."""
    totals = (
        product_totals(lines, products)
        .groupBy("category")
        .agg(F.sum("units").cast("long").alias("total_sales"))
    )
    return _ordered(totals, ordered, F.desc_nulls_last("total_sales"), "category")


def total_profit(
    lines: DataFrame, products: DataFrame, ordered: bool = True, collation: str | None = None
) -> DataFrame:
    """Gross profit in US dollars per product name over known products."""
    totals = _by_name(
        product_totals(lines, products), collation, F.sum("profit").cast(PROFIT_TYPE).alias("total_profit")
    )
    return _ordered(totals, ordered, F.desc_nulls_last("total_profit"), "product_name")


def country_state_total_sales(lines: DataFrame, stores: DataFrame, ordered: bool = True) -> DataFrame:
    """Units per store country and state over known stores."""
    totals = (
        store_totals(lines, stores)
        .groupBy("country", "state")
        .agg(F.sum("units").cast("long").alias("total_sales"))
    )
    return _ordered(totals, ordered, F.desc_nulls_last("total_sales"), "country", "state")


def sales_per_sqm(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every cleaned store with its units and units per square metre (null for area 0)."""
    totals = store_totals(lines, stores, how="left")
    total_sales = zero_if_null(F.col("units")).cast("long")
    return totals.select(
        "store_key",
        "country",
        "state",
        "square_meters",
        total_sales.alias("total_sales"),
        safe_ratio(total_sales, F.col("square_meters")).alias("sales_per_sqm"),
    )


def store_location_sales(lines: DataFrame, stores: DataFrame, ordered: bool = True) -> DataFrame:
    """Per store country and state: units, mean units of selling stores, store count."""
    totals = store_totals(lines, stores, how="left").groupBy("country", "state").agg(
        zero_if_null(F.sum("units")).cast("long").alias("total_sales"),
        zero_if_null(F.avg("units")).cast("double").alias("average_sales_per_store"),
        F.count(F.lit(1)).alias("number_of_stores"),
    )
    return _ordered(
        totals, ordered, F.desc("total_sales"), F.desc("average_sales_per_store"), "country", "state"
    )


def with_age(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customers with ``age`` (completed years on ``as_of``) and its ``age_range``."""
    return customers.withColumn("age", age_years(F.col("birthday"), as_of)).withColumn(
        "age_range", age_band(F.col("age"))
    )


def age_distribution(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer rows per age in completed years on ``as_of`` (null age is its own row)."""
    return (
        with_age(customers, as_of)
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("number_of_customers"))
        .orderBy(F.asc_nulls_first("age"))
    )


def age_group(customers: DataFrame, as_of: dt.date | str | None = None, ordered: bool = True) -> DataFrame:
    """Customer rows per ten-year age band on ``as_of``; empty bands are absent."""
    counts = with_age(customers, as_of).groupBy("age_range").agg(F.count(F.lit(1)).alias("number_of_customers"))
    return _ordered(counts, ordered, "age_range")


# ---------------------------------------------------------------- further reports


def profit_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and gross profit per product category over known products."""
    return (
        product_totals(lines, products)
        .groupBy("category")
        .agg(
            F.sum("units").cast("long").alias("total_units"),
            F.sum("profit").cast(PROFIT_TYPE).alias("total_profit"),
        )
        .orderBy(F.desc_nulls_last("total_profit"), "category")
    )


def brand_units_and_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and gross profit per brand (null brand is its own group) over known products."""
    return (
        product_totals(lines, products)
        .groupBy("brand")
        .agg(
            F.sum("units").cast("long").alias("total_units"),
            F.sum("profit").cast(PROFIT_TYPE).alias("total_profit"),
        )
        .orderBy(F.desc_nulls_last("total_profit"), "brand")
    )


def category_share_of_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category and the category's percentage of all units of known products."""
    return add_share(category_total_sales(lines, products), "total_sales", "percentage_of_units").orderBy(
        F.desc_nulls_last("total_sales"), "category"
    )


def subcategory_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category and subcategory over known products."""
    return (
        product_totals(lines, products)
        .groupBy("category_key", "category", "subcategory_key", "subcategory")
        .agg(F.sum("units").cast("long").alias("total_sales"))
        .orderBy("category_key", "subcategory_key", "category", "subcategory")
    )


def yearly_category_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per order year and product category over known products."""
    dated = lines.withColumn("order_year", F.year("order_date"))
    return (
        product_totals(dated, products, "order_year")
        .groupBy("order_year", "category")
        .agg(F.sum("units").cast("long").alias("total_sales"))
        .orderBy("order_year", "category")
    )


def monthly_units(lines: DataFrame) -> DataFrame:
    """Lines and units per calendar month of order date, over every order line."""
    return (
        lines.groupBy(
            F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
        )
        .agg(_lines(), F.sum("quantity").cast("long").alias("total_sales"))
        .orderBy("order_year", "order_month")
    )


def profit_by_store_location(
    lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Units and gross profit per store country and state over known products and stores."""
    per_pair = product_totals(lines, products, "store_key")
    return (
        per_pair.join(stores, "store_key", "inner")
        .groupBy("country", "state")
        .agg(
            F.sum("units").cast("long").alias("total_units"),
            F.sum("profit").cast(PROFIT_TYPE).alias("total_profit"),
        )
        .orderBy(F.desc_nulls_last("total_profit"), "country", "state")
    )


def customer_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and gross profit per buying customer key over known products.

    Customers are not joined: unknown keys keep their rows and repeated customer rows
    multiply nothing. Each line is priced by a map-side join to the fixed-size product
    table, then one aggregation per customer key runs with partial sums before its
    shuffle (a customer with many lines is combined within each task first).
    """
    priced = lines.select("customer_key", "product_key", "quantity").join(
        products.select("product_key", "unit_price_usd", "unit_cost_usd"), "product_key", "inner"
    )
    profit = line_profit(F.col("quantity"), F.col("unit_price_usd"), F.col("unit_cost_usd"))
    return priced.groupBy("customer_key").agg(
        _lines(),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum(profit).cast(PROFIT_TYPE).alias("total_profit"),
    )


def top_customers_by_profit(lines: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer keys with the most gross profit, ties by key ascending.

    The limit runs as a distributed top-k (each partition keeps its best ``k``); the
    rank is numbered over those ``k`` rows only.
    """
    top = (
        customer_totals(lines, products)
        .where(F.col("total_profit").isNotNull())
        .orderBy(F.desc("total_profit"), "customer_key")
        .limit(k)
    )
    order = Window.orderBy(F.desc("total_profit"), "customer_key")
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_key",
        "total_profit",
        "total_units",
    )


def top_stores_per_country(lines: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """Per store country, the ``k`` stores with the most units per square metre."""
    order = Window.partitionBy("country").orderBy(F.desc("sales_per_sqm"), "store_key")
    ranked = (
        sales_per_sqm(lines, stores)
        .where(F.col("sales_per_sqm").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
    )
    return ranked.select("country", "rank", "store_key", "sales_per_sqm", "total_sales").orderBy(
        "country", "rank"
    )


def _customer_units(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer row: its key's units and lines (a repeated customer row repeats them)."""
    per_key = units_per_key(lines, "customer_key")
    return per_key.join(customers, "customer_key", "inner")


def units_by_customer_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Units and joined rows per customer continent and country over known customers."""
    return (
        _customer_units(lines, customers)
        .groupBy("continent", "country")
        .agg(
            F.sum("units").cast("long").alias("total_sales"),
            F.sum("lines").cast("long").alias("lines"),
        )
        .orderBy(F.desc_nulls_last("total_sales"), "continent", "country")
    )


def units_by_age_band(
    lines: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Units and joined rows per buyer age band on ``as_of`` over known customers."""
    return (
        _customer_units(lines, with_age(customers, as_of))
        .groupBy("age_range")
        .agg(
            F.sum("units").cast("long").alias("total_sales"),
            F.sum("lines").cast("long").alias("lines"),
        )
        .orderBy("age_range")
    )


def age_band_by_gender(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer rows per age band and gender value on ``as_of``."""
    return (
        with_age(customers, as_of)
        .groupBy("age_range", "gender")
        .agg(F.count(F.lit(1)).alias("number_of_customers"))
        .orderBy("age_range", "gender")
    )


def customer_age_by_country(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer rows per customer country and age band on ``as_of``."""
    return (
        with_age(customers, as_of)
        .groupBy("country", "age_range")
        .agg(F.count(F.lit(1)).alias("number_of_customers"))
        .orderBy("country", "age_range")
    )


def local_currency_revenue(
    lines: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Revenue per currency code and order year, in US dollars and in the local currency.

    A line's rate is the mean of the rate rows of its own day and currency (exact
    text), so repeated rate rows do not multiply it. Products and day rates are small
    fixed-size tables joined to each line on the map side; the only shuffle carries
    partial sums per currency and year. Revenues stay exact decimals until the final
    conversion of the local sum to double.
    """
    day_rates = rates.groupBy("rate_date", "currency").agg(F.avg("exchange").alias("rate"))
    priced = lines.select("product_key", "order_date", "currency_code", "quantity").join(
        products.select("product_key", "unit_price_usd"), "product_key", "inner"
    )
    with_rate = priced.join(
        day_rates,
        (priced["order_date"] == day_rates["rate_date"]) & (priced["currency_code"] == day_rates["currency"]),
        "left",
    )
    revenue_usd = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price_usd")
    return (
        with_rate.withColumn("revenue_usd", revenue_usd)
        .groupBy("currency_code", F.year("order_date").alias("order_year"))
        .agg(
            _lines(),
            F.sum("revenue_usd").cast(PROFIT_TYPE).alias("revenue_usd"),
            F.sum(F.col("revenue_usd") * F.col("rate")).cast("double").alias("revenue_local"),
            F.count_if(F.col("rate").isNull()).alias("lines_without_rate"),
        )
        .orderBy("currency_code", "order_year")
    )


def delivery_lead_days(parsed_lines: DataFrame) -> DataFrame:
    """Lines per number of days from order to delivery, over lines with a real delivery date.

    ``parsed_lines`` are order lines with parsed dates and no delivery-date fill.
    """
    return (
        parsed_lines.where(F.col("delivery_date").isNotNull())
        .groupBy(F.datediff("delivery_date", "order_date").cast("int").alias("lead_days"))
        .agg(_lines())
        .orderBy("lead_days")
    )


def orphan_order_lines(
    lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per dimension and key: order lines whose key matches no cleaned dimension row.

    One scan of the lines totals them per product key, per store key and per
    customer key at once (grouping sets, with partial sums before the shuffle). The
    totals are written to the shared checkpoint folder first, so the anti-join that
    removes the keys each dimension knows runs on one row per key, never on the
    lines themselves. A null key matches nothing and is reported as an orphan.
    """
    keys = ("product_key", "store_key", "customer_key")
    dims = (("product", products), ("store", stores), ("customer", customers))

    def set_id(i: int) -> int:
        # grouping_id sets a bit for every key aggregated away; the first key is the high bit.
        return sum(1 << (len(keys) - 1 - j) for j in range(len(keys)) if j != i)

    per_key = materialize(
        lines.groupingSets([[k] for k in keys], *keys)
        .agg(_units(), _lines(), F.grouping_id().alias("_set"))
        .select("_set", F.coalesce(*keys).alias("key"), "units", "lines"),
        "key-totals",
    )
    known = None
    for i, (_, dim) in enumerate(dims):
        part = dim.select(F.lit(set_id(i)).alias("_set"), F.col(keys[i]).alias("key")).distinct()
        known = part if known is None else known.unionByName(part)
    orphans = per_key.join(known, ["_set", "key"], "left_anti")
    dimension = F.when(F.col("_set") == set_id(0), "product").when(F.col("_set") == set_id(1), "store").otherwise(
        "customer"
    )
    return orphans.select(
        dimension.alias("dimension"),
        F.col("key").cast("long").alias("key"),
        F.col("lines").cast("long").alias("lines"),
        F.col("units").cast("long").alias("units"),
    ).orderBy("dimension", "key")


def report_reconciliation(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str | None = None,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Checks that reports agree where they must: (check_name, left_value, right_value, agrees).

    Store reports must total the same units, product reports the same units, and
    customer reports the same customer rows; the store shares must add up to 100.
    Each report is reduced to one sum; a null sum counts as 0.
    """
    def total(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col).cast("double"), F.lit(0.0)).alias("v"))

    pct = sales_percentage(lines, stores)
    pairs = [
        ("store_units", total(pct, "total_sales"), total(country_state_total_sales(lines, stores), "total_sales")),
        ("store_units_sqm", total(pct, "total_sales"), total(sales_per_sqm(lines, stores), "total_sales")),
        ("store_units_location", total(pct, "total_sales"), total(store_location_sales(lines, stores), "total_sales")),
        ("product_units", total(total_quantity_sold(lines, products), "total_quantity_sold"),
         total(category_total_sales(lines, products), "total_sales")),
        ("customer_count", total(customer_gender(customers), "number_of_customers"),
         total(age_group(customers, as_of), "number_of_customers")),
        ("age_count", total(age_distribution(customers, as_of), "number_of_customers"),
         total(age_group(customers, as_of), "number_of_customers")),
    ]
    parts = [
        left.crossJoin(right.withColumnRenamed("v", "r")).select(
            F.lit(name).alias("check_name"), F.col("v").alias("left_value"), F.col("r").alias("right_value")
        )
        for name, left, right in pairs
    ]
    parts.append(
        total(pct, "percentage_of_total_sales").select(
            F.lit("percent_total").alias("check_name"), F.col("v").alias("left_value"),
            F.lit(100.0).alias("right_value"),
        )
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    diff = F.abs(F.col("left_value") - F.col("right_value"))
    agrees = F.when(F.col("check_name") == "percent_total", diff <= F.lit(tolerance)).otherwise(diff == 0)
    return out.withColumn("agrees", agrees)


def late_arrivals(parsed_lines: DataFrame) -> DataFrame:
    """Lines per whole days between the order date and the line's arrival (received_at, UTC day).

    Sizes the lateness a stream must allow before closing a day. ``parsed_lines`` are
    order lines with parsed dates.
    """
    # From the instant itself, so the session time zone has no say.
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return (
        parsed_lines.groupBy(F.datediff(arrival_day, F.col("order_date")).cast("int").alias("days_late"))
        .agg(_lines(), F.sum("quantity").cast("long").alias("units"))
        .orderBy("days_late")
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """Order lines sent more than once: per (order_number, line_item) with two or more rows,
    the rows, the distinct arrival times among them and the first and last arrival.

    Identical resends share one arrival time; later resends add arrival times.
    """
    return (
        lines.groupBy("order_number", "line_item")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


def rate_coverage(lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Order days without an exchange rate, per currency and year, and what they leave unconverted.

    Lines are totalled per currency and day first; only those totals meet the rates. A line
    of an unknown product counts but adds no revenue. A null currency never has a rate.
    """
    revenue = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price_usd")
    days = (
        lines.select("product_key", "order_date", "currency_code", "quantity")
        .join(products.select("product_key", "unit_price_usd"), "product_key", "left")
        .groupBy("currency_code", "order_date").agg(_lines(), F.sum(revenue).alias("revenue"))
    )
    rated = rates.where(F.col("exchange").isNotNull()).select("rate_date", "currency", F.lit(True).alias("rated")).distinct()
    covered = days.join(rated, (days["order_date"] == rated["rate_date"]) & (days["currency_code"] == rated["currency"]), "left")
    missing = F.col("rated").isNull()
    return (
        covered.groupBy("currency_code", F.year("order_date").alias("order_year"))
        .agg(
            F.count("order_date").alias("order_days"),
            F.count_if(missing).alias("days_without_rate"),
            zero_if_null(F.sum(F.when(missing, F.col("lines")))).cast("long").alias("lines_without_rate"),
            F.coalesce(F.sum(F.when(missing, F.col("revenue"))), F.lit(0)).cast(PROFIT_TYPE).alias("revenue_usd_without_rate"),
        )
        .orderBy("currency_code", "order_year")
    )


def _customer_countries(customers: DataFrame) -> DataFrame:
    """Each customer key once per country its rows name."""
    return customers.select("customer_key", F.col("country").alias("customer_country")).distinct()


def delivery_lead_by_country(parsed_lines: DataFrame, customers: DataFrame, online_store: int = 0) -> DataFrame:
    """Quartiles of the days from order to delivery of online orders, per customer country.

    ``parsed_lines`` are order lines with parsed dates and no delivery-date fill. Lines are
    counted per country and number of days, so each country's quartiles see few rows.
    """
    online = parsed_lines.where((F.col("store_key") == online_store) & F.col("delivery_date").isNotNull())
    lead = online.select("customer_key", F.datediff("delivery_date", "order_date").alias("lead_days"))
    per_day = lead.join(_customer_countries(customers), "customer_key").groupBy("customer_country", "lead_days").agg(_lines())
    quartiles = F.percentile("lead_days", [0.25, 0.5, 0.75], F.col("lines"))
    return (
        per_day.groupBy("customer_country").agg(F.sum("lines").alias("lines"), quartiles.alias("q"))
        .select("customer_country", "lines", *(F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))))
        .orderBy("customer_country")
    )


def store_opening_cohorts(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, units and gross profit per country and opening year, stores without sales included."""
    sold = product_totals(lines, products, "store_key").groupBy("store_key").agg(
        F.sum("units").alias("units"), F.sum("profit").alias("profit")
    )
    return (
        stores.join(sold, "store_key", "left")
        .groupBy("country", F.year("open_date").alias("open_year"))
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_units"),
            F.coalesce(F.sum("profit"), F.lit(0)).cast(PROFIT_TYPE).alias("total_profit"),
        )
        .orderBy("country", "open_year")
    )


def repeat_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who ordered on two or more days, with their share of customers and units, per country.

    A line sent again makes no repeat customer, as only different order dates count.
    """
    per_customer = lines.groupBy("customer_key").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), (F.min("order_date") < F.max("order_date")).alias("repeats")
    )
    return (
        per_customer.join(_customer_countries(customers), "customer_key")
        .groupBy("customer_country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("repeats").alias("repeat_customers"),
            F.sum("units").cast("long").alias("total_units"),
            F.coalesce(F.sum(F.when(F.col("repeats"), F.col("units"))), F.lit(0)).cast("long").alias("repeat_units"),
        )
        .select(
            "customer_country", "customers", "repeat_customers",
            safe_ratio(F.col("repeat_customers"), F.col("customers"), 100.0).alias("percentage_of_customers"),
            "total_units", "repeat_units",
            safe_ratio(F.col("repeat_units"), F.col("total_units"), 100.0).alias("percentage_of_units"),
        )
        .orderBy("customer_country")
    )


def daily_last_rates(rates: DataFrame) -> DataFrame:
    """``(currency, day, rate_date, exchange)``: on each day the latest rate known by then.

    Days run from a currency's first rate to the last day with any rate. Rates repeated
    for a day are averaged; those without a date or value don't count.
    """
    known = (
        rates.where("rate_date is not null and exchange is not null and currency is not null")
        .groupBy("currency", "rate_date").agg(F.avg(F.col("exchange").cast("double")).alias("exchange"))
    )
    last = known.agg(F.max("rate_date").alias("last")).select("last").scalar()
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), last)
    return known.withColumn("until", until).select("currency", F.explode(F.sequence("rate_date", "until")).alias("day"), "rate_date", "exchange")


def revenue_at_last_rate(lines: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line's revenue in US dollars and in its currency, at the last rate known on its day.

    The rates, a small table, are first spread over the days that they hold for. Lines then
    find theirs by an ordinary equal join, without sorting lines by day or comparing ranges.
    A day after the last rate of all takes that day's. A line whose currency has no rate yet
    stays, with nulls. Lines of unknown products are left out.
    """
    priced = lines.select("order_number", "line_item", "order_date", "currency_code", "product_key", "quantity").join(
        products.select("product_key", "unit_price_usd"), "product_key"
    )
    revenue = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price_usd")).cast(PROFIT_TYPE)
    last = rates.where("exchange is not null and currency is not null").agg(F.max("rate_date").alias("last")).select("last").scalar()
    # A null order date has no rate; the smaller of two dates would skip the null.
    day = F.when(F.col("order_date").isNotNull(), F.least("order_date", last))
    held = daily_last_rates(rates)
    asked = priced.select("*", revenue.alias("revenue_usd"), day.alias("asked"))
    return asked.join(held, (asked["currency_code"] == held["currency"]) & (asked["asked"] == held["day"]), "left").select(
        "order_number", "line_item", "order_date", "currency_code", "revenue_usd", "rate_date", "exchange",
        (F.col("revenue_usd").cast("double") * F.col("exchange")).alias("revenue_local"),
    )
