"""Column layouts of the five retail tables, raw and cleaned.

Raw files carry text; the cleaned tables carry the types below. Names are snake_case
versions of the extract headers (``Unit Cost USD`` -> ``unit_cost_usd``).
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

TABLE_NAMES: tuple[str, ...] = ("products", "order_lines", "stores", "customers", "exchange_rates")

# Cleaned column types, in table order. These are the types a stored table declares.
CLEAN_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "order_lines": (
        ("order_number", "bigint"),
        ("line_item", "int"),
        ("order_date", "date"),
        ("delivery_date", "date"),
        ("customer_key", "bigint"),
        ("store_key", "bigint"),
        ("product_key", "bigint"),
        ("quantity", "int"),
        ("currency_code", "string"),
        ("received_at", "timestamp"),
    ),
    "products": (
        ("product_key", "bigint"),
        ("product_name", "string"),
        ("brand", "string"),
        ("color", "string"),
        ("unit_cost_usd", "decimal(12,2)"),
        ("unit_price_usd", "decimal(12,2)"),
        ("subcategory_key", "bigint"),
        ("subcategory", "string"),
        ("category_key", "bigint"),
        ("category", "string"),
    ),
    "stores": (
        ("store_key", "bigint"),
        ("country", "string"),
        ("state", "string"),
        ("square_meters", "double"),
        ("open_date", "date"),
    ),
    "customers": (
        ("customer_key", "bigint"),
        ("gender", "string"),
        ("name", "string"),
        ("city", "string"),
        ("state_code", "string"),
        ("state", "string"),
        ("zip_code", "bigint"),
        ("country", "string"),
        ("continent", "string"),
        ("birthday", "date"),
    ),
    "exchange_rates": (
        ("rate_date", "date"),
        ("currency", "string"),
        ("exchange", "decimal(12,4)"),
    ),
}

# Layout of the raw extracts as they are kept in Parquet: keys and measures typed,
# dates and money still text. Reading with it skips schema discovery.
RAW_PARQUET_DDL: dict[str, str] = {
    "order_lines": (
        "order_number bigint, line_item int, order_date string, delivery_date string, "
        "customer_key bigint, store_key bigint, product_key bigint, quantity int, "
        "currency_code string, received_at timestamp"
    ),
    "products": (
        "product_key bigint, product_name string, brand string, color string, unit_cost_usd string, "
        "unit_price_usd string, subcategory_key bigint, subcategory string, category_key bigint, category string"
    ),
    "stores": "store_key bigint, country string, state string, square_meters double, open_date string",
    "customers": (
        "customer_key bigint, gender string, name string, city string, state_code string, state string, "
        "zip_code string, country string, continent string, birthday string"
    ),
    "exchange_rates": "rate_date string, currency string, exchange double",
}

# Column headers of the retailer's own CSV exports, per table, in file order. The
# order-line export has no arrival time; read without one, it stays null.
EXPORT_HEADERS: dict[str, tuple[str, ...]] = {
    "products": (
        "ProductKey", "Product Name", "Brand", "Color", "Unit Cost USD", "Unit Price USD",
        "SubcategoryKey", "Subcategory", "CategoryKey", "Category",
    ),
    "order_lines": (
        "Order Number", "Line Item", "Order Date", "Delivery Date", "CustomerKey", "StoreKey",
        "ProductKey", "Quantity", "Currency Code",
    ),
    "stores": ("StoreKey", "Country", "State", "Square Meters", "Open Date"),
    "customers": (
        "CustomerKey", "Gender", "Name", "City", "State Code", "State", "Zip Code", "Country",
        "Continent", "Birthday",
    ),
    "exchange_rates": ("Date", "Currency", "Exchange"),
}

# Integer columns that a stored table declares, per table (checked for nulls).
INTEGER_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": ("order_number", "line_item", "customer_key", "store_key", "product_key", "quantity"),
    "products": ("product_key", "subcategory_key", "category_key"),
    "stores": ("store_key",),
    "customers": ("customer_key", "zip_code"),
    "exchange_rates": (),
}

# Primary keys a stored table declares.
PRIMARY_KEYS: dict[str, str] = {"products": "product_key", "stores": "store_key"}

# Longest text a stored text column accepts, in characters.
MAX_TEXT_LENGTH = 255


def clean_ddl(table: str) -> str:
    """DDL column list of a cleaned table, e.g. ``store_key bigint, country string``."""
    return ", ".join(f"{name} {kind}" for name, kind in CLEAN_COLUMNS[table])


def text_schema(table: str) -> StructType:
    """All-text schema of a raw extract, for reading CSV without type inference."""
    return StructType([StructField(name, StringType(), True) for name, _ in CLEAN_COLUMNS[table]])


def text_columns(table: str) -> tuple[str, ...]:
    """Columns a cleaned table stores as text."""
    return tuple(name for name, kind in CLEAN_COLUMNS[table] if kind == "string")
