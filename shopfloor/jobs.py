"""Entry points: each job reads the raw retail tables of a folder and returns its result.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per raw
table (``order_lines.parquet``, ``products.parquet``, ``stores.parquet``,
``customers.parquet``, ``exchange_rates.parquet``). Jobs stay lazy: they return a
DataFrame and leave the action to the caller. Jobs that store tables or run streams
write below the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import cleaning, joins, versions
from shopfloor.plans import baskets, customers, forecast, recommend, reports, segments
from shopfloor.sources.readers import RetailTables, read_raw_table, read_raw_tables

# Day the age reports are computed for unless a caller passes another. Pinning it
# keeps stored age reports reproducible from one run to the next.
REPORT_AS_OF = dt.date(2024, 1, 1)
# First day of the year that forecasts cover unless a caller passes another.
FORECAST_FROM = dt.date(2021, 1, 1)


def cleaned(spark: SparkSession, data_dir: str) -> RetailTables:
    """The five cleaned tables of a folder of raw extracts, as lazy plans."""
    return cleaning.clean_tables(read_raw_tables(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(read_raw_table(spark, data_dir, "order_lines"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(read_raw_table(spark, data_dir, "products"))


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stores(read_raw_table(spark, data_dir, "stores"))


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(read_raw_table(spark, data_dir, "customers"))


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_exchange_rates(read_raw_table(spark, data_dir, "exchange_rates"))


# ---------------------------------------------------------------- cleaning


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _products(spark, data_dir)


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stores(spark, data_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _customers(spark, data_dir)


def clean_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent raw delivery date of order lines and state code of customers."""
    from shopfloor.operators.profiling import raw_column_modes

    return raw_column_modes(
        read_raw_table(spark, data_dir, "order_lines"), read_raw_table(spark, data_dir, "customers")
    )


# ---------------------------------------------------------------- wide table


def wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.wide_sales(cleaned(spark, data_dir))


def wide_sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.wide_sales(cleaned(spark, data_dir), match_currency=True)


# ---------------------------------------------------------------- stored reports


def sales_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_percentage(_lines(spark, data_dir), _stores(spark, data_dir))


def customer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_gender(_customers(spark, data_dir))


def currency_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.currency_sales(_lines(spark, data_dir))


def total_quantity_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_quantity_sold(_lines(spark, data_dir), _products(spark, data_dir))


def category_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_total_sales(_lines(spark, data_dir), _products(spark, data_dir))


def total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_profit(_lines(spark, data_dir), _products(spark, data_dir))


def country_state_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_state_total_sales(_lines(spark, data_dir), _stores(spark, data_dir))


def sales_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_per_sqm(_lines(spark, data_dir), _stores(spark, data_dir))


def store_location_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_location_sales(_lines(spark, data_dir), _stores(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.age_distribution(_customers(spark, data_dir), as_of)


def age_group(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.age_group(_customers(spark, data_dir), as_of)


# ---------------------------------------------------------------- further reports


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_by_category(_lines(spark, data_dir), _products(spark, data_dir))


def profit_by_store_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_by_store_location(
        _lines(spark, data_dir), _products(spark, data_dir), _stores(spark, data_dir)
    )


def category_share_of_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share_of_units(_lines(spark, data_dir), _products(spark, data_dir))


def brand_units_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_units_and_profit(_lines(spark, data_dir), _products(spark, data_dir))


def subcategory_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subcategory_units(_lines(spark, data_dir), _products(spark, data_dir))


def yearly_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_category_units(_lines(spark, data_dir), _products(spark, data_dir))


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_units(_lines(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_totals(_lines(spark, data_dir), _products(spark, data_dir))


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_profit(_lines(spark, data_dir), _products(spark, data_dir))


def top_stores_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_stores_per_country(_lines(spark, data_dir), _stores(spark, data_dir))


def units_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_customer_country(_lines(spark, data_dir), _customers(spark, data_dir))


def units_by_age_band(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.units_by_age_band(_lines(spark, data_dir), _customers(spark, data_dir), as_of)


def age_band_by_gender(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.age_band_by_gender(_customers(spark, data_dir), as_of)


def customer_age_by_country(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.customer_age_by_country(_customers(spark, data_dir), as_of)


def local_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.local_currency_revenue(
        _lines(spark, data_dir), _products(spark, data_dir), _rates(spark, data_dir)
    )


def delivery_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_table(spark, data_dir, "order_lines")
    return reports.delivery_lead_days(cleaning.clean_order_lines(raw, fill_delivery=False))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_order_lines(
        _lines(spark, data_dir),
        _products(spark, data_dir),
        _stores(spark, data_dir),
        _customers(spark, data_dir),
    )


# ---------------------------------------------------------------- wide-table profile


def wide_profile(spark: SparkSession, data_dir: str):
    """The profile of the wide sales table, its weighted cube written once for reuse."""
    from shopfloor.plans.profile import WideProfile

    return WideProfile(cleaned(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).column_stats()


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).box_summary()


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).outlier_rows()


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).approx_box_summary()


def category_price_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).category_price_box_summary()


def category_price_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).category_price_shape()


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).approx_category_price_quartiles()


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).trim_outliers()


def trimmed_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).trimmed_box_summary()


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).price_profile()


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).log_price_histogram()


def cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).cost_profile()


def cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).cost_histogram()


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).top_values()


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).value_counts()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).correlation_matrix()


def trimmed_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_profile(spark, data_dir).trimmed_wide_sales()


# ---------------------------------------------------------------- stored tables


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopfloor.plans.publish import constraint_violations as check

    return check(cleaned(spark, data_dir))


def publish_tables(spark: SparkSession, data_dir: str, mode: str = "error") -> DataFrame:
    """Validate and store the cleaned tables in a new catalog below the checkpoint folder."""
    from shopfloor.plans.catalog import TableCatalog
    from shopfloor.plans.publish import publish_tables as publish
    from shopfloor.session import new_work_dir

    catalog = TableCatalog(spark, new_work_dir(spark, "catalog"))
    return publish(cleaned(spark, data_dir), catalog, mode=mode, on_violation="hold")


def publish_reports(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Store the ten reports in a new catalog below the checkpoint folder."""
    from shopfloor.plans.catalog import TableCatalog
    from shopfloor.plans.publish import publish_reports as publish
    from shopfloor.session import new_work_dir

    catalog = TableCatalog(spark, new_work_dir(spark, "catalog"))
    return publish(cleaned(spark, data_dir), catalog, mode="ignore", as_of=as_of)


def report_reconciliation(spark: SparkSession, data_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.report_reconciliation(
        _lines(spark, data_dir), _products(spark, data_dir), _stores(spark, data_dir),
        _customers(spark, data_dir), as_of,
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_table(spark, data_dir, "order_lines")
    return reports.late_arrivals(cleaning.clean_order_lines(raw, fill_delivery=False))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resent_lines(read_raw_table(spark, data_dir, "order_lines"))


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_coverage(_lines(spark, data_dir), _products(spark, data_dir), _rates(spark, data_dir))


def delivery_lead_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_table(spark, data_dir, "order_lines")
    return reports.delivery_lead_by_country(cleaning.clean_order_lines(raw, fill_delivery=False), _customers(spark, data_dir))


def store_opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_opening_cohorts(_lines(spark, data_dir), _products(spark, data_dir), _stores(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_customers(_lines(spark, data_dir), _customers(spark, data_dir))


# ---------------------------------------------------------------- versions, baskets, customers, forecasts


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_order_lines(_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_lines(spark, data_dir), _products(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention(_lines(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per order day in a new catalog, then count customers from the summaries."""
    from shopfloor.plans.catalog import TableCatalog
    from shopfloor.session import new_work_dir

    catalog = TableCatalog(spark, new_work_dir(spark, "catalog"))
    customers.store_daily_customers(_lines(spark, data_dir), catalog)
    return customers.active_customers(catalog.read(customers.DAILY_CUSTOMERS))


def demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_FROM) -> DataFrame:
    return forecast.demand_forecast(_lines(spark, data_dir), _products(spark, data_dir), cutoff)


def customer_order_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_FROM) -> DataFrame:
    return forecast.customer_order_forecast(_lines(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(_lines(spark, data_dir), _products(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_recommendations(_lines(spark, data_dir), _products(spark, data_dir))


def revenue_at_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_last_rate(_lines(spark, data_dir), _products(spark, data_dir), _rates(spark, data_dir))
