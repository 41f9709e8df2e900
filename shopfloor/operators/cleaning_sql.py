"""Check SQL (DuckDB dialect) for the cleaning jobs, used to test them.

The raw extracts are expected as relations named ``order_lines``, ``products``,
``stores``, ``customers`` and ``exchange_rates``. ``with_cleaned(body)`` wraps a query
body that reads ``clean_order_lines``, ``clean_products``, ``clean_stores``,
``clean_customers``, ``clean_exchange_rates`` or the ``raw_*`` relations.
"""

from __future__ import annotations

from shopfloor.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _nt(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _date(expr: str, name: str) -> str:
    parsed = f"COALESCE(try_strptime({expr}, '%m/%d/%Y'), try_strptime({expr}, '%Y-%m-%d'))::DATE"
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL::DATE "
        f"WHEN {parsed} IS NULL THEN error('unparseable date in {name}') ELSE {parsed} END"
    )


def _money(col: str) -> str:
    return f"CAST(regexp_replace(replace(replace({col}, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g') AS DECIMAL(12,2))"


_ZIP_TEXT = "regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g')"

CLEANED_TABLES_SQL = f"""
raw_order_lines AS (
  SELECT order_number, line_item, {_nt('order_date')}, {_nt('delivery_date')}, customer_key,
         store_key, product_key, quantity, {_nt('currency_code')}, received_at
  FROM order_lines
),
raw_products AS (
  SELECT product_key, {_nt('product_name')}, {_nt('brand')}, {_nt('color')}, {_nt('unit_cost_usd')},
         {_nt('unit_price_usd')}, subcategory_key, {_nt('subcategory')}, category_key, {_nt('category')}
  FROM products
),
raw_stores AS (
  SELECT store_key, {_nt('country')}, {_nt('state')}, square_meters, {_nt('open_date')} FROM stores
),
raw_customers AS (
  SELECT customer_key, {_nt('gender')}, {_nt('name')}, {_nt('city')}, {_nt('state_code')}, {_nt('state')},
         {_nt('zip_code')}, {_nt('country')}, {_nt('continent')}, {_nt('birthday')}
  FROM customers
),
raw_exchange_rates AS (
  SELECT {_nt('rate_date')}, {_nt('currency')}, exchange FROM exchange_rates
),
delivery_mode AS (
  SELECT delivery_date AS m FROM raw_order_lines WHERE delivery_date IS NOT NULL
  GROUP BY delivery_date ORDER BY count(*) DESC, delivery_date LIMIT 1
),
clean_order_lines AS (
  SELECT CAST(order_number AS BIGINT) AS order_number, CAST(line_item AS INTEGER) AS line_item,
         {_date('order_date', 'order_date')} AS order_date,
         {_date("COALESCE(delivery_date, (SELECT m FROM delivery_mode))", 'delivery_date')} AS delivery_date,
         CAST(customer_key AS BIGINT) AS customer_key, CAST(store_key AS BIGINT) AS store_key,
         CAST(product_key AS BIGINT) AS product_key, CAST(quantity AS INTEGER) AS quantity,
         currency_code, CAST(received_at AS TIMESTAMP) AS received_at
  FROM raw_order_lines
),
clean_products AS (
  SELECT CAST(product_key AS BIGINT) AS product_key, product_name, brand, color,
         {_money('unit_cost_usd')} AS unit_cost_usd, {_money('unit_price_usd')} AS unit_price_usd,
         CAST(subcategory_key AS BIGINT) AS subcategory_key, subcategory,
         CAST(category_key AS BIGINT) AS category_key, category
  FROM raw_products WHERE unit_cost_usd IS NOT NULL AND unit_price_usd IS NOT NULL
),
state_mode AS (
  SELECT state_code AS m FROM raw_customers WHERE state_code IS NOT NULL
  GROUP BY state_code ORDER BY count(*) DESC, state_code LIMIT 1
),
clean_customers AS (
  SELECT CAST(customer_key AS BIGINT) AS customer_key, gender, name, city,
         COALESCE(state_code, (SELECT m FROM state_mode)) AS state_code, state,
         CAST(trunc(CAST({_ZIP_TEXT} AS DOUBLE)) AS BIGINT) AS zip_code, country, continent,
         {_date('birthday', 'birthday')} AS birthday
  FROM raw_customers WHERE regexp_full_match({_ZIP_TEXT}, '{_NUMBER}')
),
clean_stores AS (
  SELECT * FROM (
    SELECT CAST(store_key AS BIGINT) AS store_key, country, state,
           CAST(square_meters AS DOUBLE) AS square_meters, {_date('open_date', 'open_date')} AS open_date
    FROM raw_stores
  ) WHERE store_key IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
      AND square_meters IS NOT NULL AND NOT isnan(square_meters) AND open_date IS NOT NULL
),
clean_exchange_rates AS (
  SELECT {_date('rate_date', 'rate_date')} AS rate_date, currency,
         CAST(exchange AS DECIMAL(12,4)) AS exchange
  FROM raw_exchange_rates
)
"""


def with_cleaned(body: str) -> str:
    """A full statement: the cleaned-table CTEs, then ``body`` as a subquery."""
    return f"WITH {CLEANED_TABLES_SQL}\nSELECT * FROM (\n{body}\n) AS result"


CLEAN_ORDER_LINES_SQL = with_cleaned("SELECT * FROM clean_order_lines")
CLEAN_PRODUCTS_SQL = with_cleaned("SELECT * FROM clean_products")
CLEAN_STORES_SQL = with_cleaned("SELECT * FROM clean_stores")
CLEAN_CUSTOMERS_SQL = with_cleaned("SELECT * FROM clean_customers")
CLEAN_EXCHANGE_RATES_SQL = with_cleaned("SELECT * FROM clean_exchange_rates")

COLUMN_MODES_SQL = with_cleaned("""
SELECT 'order_lines' AS table_name, 'delivery_date' AS column_name,
       (SELECT m FROM delivery_mode) AS mode,
       (SELECT count(*) FROM raw_order_lines WHERE delivery_date = (SELECT m FROM delivery_mode)) AS occurrences,
       (SELECT count(*) FROM raw_order_lines WHERE delivery_date IS NULL) AS nulls
UNION ALL
SELECT 'customers', 'state_code', (SELECT m FROM state_mode),
       (SELECT count(*) FROM raw_customers WHERE state_code = (SELECT m FROM state_mode)),
       (SELECT count(*) FROM raw_customers WHERE state_code IS NULL)
""")

WIDE_SALES_BODY = """
SELECT l.order_number, l.line_item, l.order_date, l.delivery_date, l.customer_key, l.store_key,
       l.product_key, l.quantity, l.currency_code, l.received_at,
       p.product_name, p.brand, p.color, p.unit_cost_usd, p.unit_price_usd, p.subcategory_key,
       p.subcategory, p.category_key, p.category,
       s.country AS store_country, s.state AS store_state, s.square_meters, s.open_date,
       c.gender, c.name, c.city, c.state_code, c.state AS customer_state, c.zip_code,
       c.country AS customer_country, c.continent, c.birthday,
       r.rate_date, r.currency AS rate_currency, r.exchange
FROM clean_order_lines l
LEFT JOIN clean_products p ON l.product_key = p.product_key
LEFT JOIN clean_stores s ON l.store_key = s.store_key
LEFT JOIN clean_customers c ON l.customer_key = c.customer_key
LEFT JOIN clean_exchange_rates r ON l.order_date IS NOT DISTINCT FROM r.rate_date
"""

WIDE_SALES_SQL = with_cleaned(WIDE_SALES_BODY)

WIDE_SALES_BY_CURRENCY_SQL = WIDE_SALES_SQL.replace(
    "ON l.order_date IS NOT DISTINCT FROM r.rate_date",
    "ON l.order_date IS NOT DISTINCT FROM r.rate_date AND l.currency_code = r.currency",
)

LATEST_ORDER_LINES_SQL = with_cleaned("""
SELECT * EXCLUDE (version) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_number, line_item
    ORDER BY received_at DESC NULLS LAST, order_date NULLS FIRST, delivery_date NULLS FIRST, customer_key NULLS FIRST,
             store_key NULLS FIRST, product_key NULLS FIRST, quantity NULLS FIRST, currency_code NULLS FIRST
  ) AS version
  FROM clean_order_lines
) WHERE version = 1
""")
