"""Joins of order lines to the dimension tables, and the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.readers import RetailTables

# No join carries a hint: the planner broadcasts a side whose size estimate is under
# spark.sql.autoBroadcastJoinThreshold, and sort-merges otherwise, where adaptive
# execution splits skewed keys such as very frequent buyers.

# Column names of the wide table that would otherwise clash.
STORE_RENAMES = {"country": "store_country", "state": "store_state"}
CUSTOMER_RENAMES = {"country": "customer_country", "state": "customer_state"}
RATE_RENAMES = {"currency": "rate_currency"}


def renamed(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def with_products(lines: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Order lines joined to products on product_key (a small fixed-size table)."""
    return lines.join(products, "product_key", how)


def with_stores(lines: DataFrame, stores: DataFrame, how: str = "left") -> DataFrame:
    """Order lines joined to stores on store_key, store country and state renamed."""
    return lines.join(renamed(stores, STORE_RENAMES), "store_key", how)


def with_customers(lines: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Order lines joined to customers on customer_key.

    Customer keys are not unique, so a repeated customer row repeats the line.
    """
    return lines.join(renamed(customers, CUSTOMER_RENAMES), "customer_key", how)


def with_rates(lines: DataFrame, rates: DataFrame, match_currency: bool = False) -> DataFrame:
    """Left join to exchange rates on order_date = rate_date (null matches null).

    By default the currency is ignored, so a line repeats once per rate of its day.
    With ``match_currency`` the line's currency_code must equal the rate's currency
    as exact text.
    """
    rate_side = renamed(rates, RATE_RENAMES)
    cond = lines["order_date"].eqNullSafe(rate_side["rate_date"])
    if match_currency:
        cond = cond & (lines["currency_code"] == rate_side["rate_currency"])
    return lines.join(rate_side, cond, "left")


def wide_sales(tables: RetailTables, match_currency: bool = False) -> DataFrame:
    """Cleaned order lines left-joined to products, stores, customers and rates.

    Every line survives; a line yields one row per combination of its matches. Customers
    are the only large side, so they come first: lines are shuffled before they get wide.
    """
    wide = with_customers(tables.order_lines, tables.customers)
    wide = with_products(wide, tables.products)
    wide = with_stores(wide, tables.stores)
    wide = with_rates(wide, tables.exchange_rates, match_currency=match_currency)
    return wide.select(*WIDE_COLUMNS)


WIDE_COLUMNS: tuple[str, ...] = (
    "order_number", "line_item", "order_date", "delivery_date", "customer_key", "store_key",
    "product_key", "quantity", "currency_code", "received_at",
    "product_name", "brand", "color", "unit_cost_usd", "unit_price_usd", "subcategory_key",
    "subcategory", "category_key", "category",
    "store_country", "store_state", "square_meters", "open_date",
    "gender", "name", "city", "state_code", "customer_state", "zip_code", "customer_country",
    "continent", "birthday",
    "rate_date", "rate_currency", "exchange",
)
