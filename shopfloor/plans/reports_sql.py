"""Check SQL (DuckDB dialect) for the reports, used to test them.

Each statement restates a report over the cleaned tables straight from its
definition, joining line by line without any pre-aggregation.
"""

from __future__ import annotations

from shopfloor.functions.dates import AGE_BANDS, OLDEST_BAND
from shopfloor.operators.cleaning_sql import with_cleaned

# Day the age reports are tested for.
AS_OF = "2024-01-01"

_AGE = f"CAST(year(age(DATE '{AS_OF}', birthday)) AS INTEGER)"
_BAND = (
    "CASE "
    + " ".join(f"WHEN {_AGE} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in AGE_BANDS)
    + f" ELSE '{OLDEST_BAND}' END"
)
_PROFIT = "CAST(l.quantity AS DECIMAL(20,0)) * (p.unit_price_usd - p.unit_cost_usd)"

SALES_PERCENTAGE_SQL = with_cleaned("""
SELECT store_key, state, total_sales,
       total_sales * 100.0 / nullif(sum(total_sales) OVER (), 0) AS percentage_of_total_sales
FROM (
  SELECT s.store_key, s.state, CAST(sum(l.quantity) AS BIGINT) AS total_sales
  FROM clean_order_lines l JOIN clean_stores s ON l.store_key = s.store_key
  GROUP BY s.store_key, s.state
)
""")

CUSTOMER_GENDER_SQL = with_cleaned("""
SELECT gender, count(*) AS number_of_customers FROM clean_customers GROUP BY gender
""")

CURRENCY_SALES_SQL = with_cleaned("""
SELECT currency_code, CAST(sum(quantity) AS BIGINT) AS total_sales
FROM clean_order_lines GROUP BY currency_code
""")

TOTAL_QUANTITY_SOLD_SQL = with_cleaned("""
SELECT p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity_sold
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.product_name
""")

CATEGORY_TOTAL_SALES_SQL = with_cleaned("""
SELECT p.category, CAST(sum(l.quantity) AS BIGINT) AS total_sales
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.category
""")

TOTAL_PROFIT_SQL = with_cleaned(f"""
SELECT p.product_name, CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.product_name
""")

COUNTRY_STATE_TOTAL_SALES_SQL = with_cleaned("""
SELECT s.country, s.state, CAST(sum(l.quantity) AS BIGINT) AS total_sales
FROM clean_order_lines l JOIN clean_stores s ON l.store_key = s.store_key
GROUP BY s.country, s.state
""")

SALES_PER_SQM_SQL = with_cleaned("""
SELECT s.store_key, s.country, s.state, s.square_meters,
       CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS total_sales,
       COALESCE(sum(l.quantity), 0) / nullif(s.square_meters, 0) AS sales_per_sqm
FROM clean_stores s LEFT JOIN clean_order_lines l ON l.store_key = s.store_key
GROUP BY s.store_key, s.country, s.state, s.square_meters
""")

STORE_LOCATION_SALES_SQL = with_cleaned("""
SELECT s.country, s.state,
       CAST(COALESCE(sum(t.total), 0) AS BIGINT) AS total_sales,
       CAST(COALESCE(avg(t.total), 0) AS DOUBLE) AS average_sales_per_store,
       count(*) AS number_of_stores
FROM clean_stores s
LEFT JOIN (SELECT store_key, sum(quantity) AS total FROM clean_order_lines GROUP BY store_key) t
  ON s.store_key = t.store_key
GROUP BY s.country, s.state
""")

AGE_DISTRIBUTION_SQL = with_cleaned(f"""
SELECT {_AGE} AS age, count(*) AS number_of_customers FROM clean_customers GROUP BY 1
""")

AGE_GROUP_SQL = with_cleaned(f"""
SELECT {_BAND} AS age_range, count(*) AS number_of_customers FROM clean_customers GROUP BY 1
""")

PROFIT_BY_CATEGORY_SQL = with_cleaned(f"""
SELECT p.category, CAST(sum(l.quantity) AS BIGINT) AS total_units,
       CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.category
""")

BRAND_UNITS_AND_PROFIT_SQL = with_cleaned(f"""
SELECT p.brand, CAST(sum(l.quantity) AS BIGINT) AS total_units,
       CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.brand
""")

PROFIT_BY_STORE_LOCATION_SQL = with_cleaned(f"""
SELECT s.country, s.state, CAST(sum(l.quantity) AS BIGINT) AS total_units,
       CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit
FROM clean_order_lines l
JOIN clean_products p ON l.product_key = p.product_key
JOIN clean_stores s ON l.store_key = s.store_key
GROUP BY s.country, s.state
""")

CATEGORY_SHARE_OF_UNITS_SQL = with_cleaned("""
SELECT category, total_sales,
       total_sales * 100.0 / nullif(sum(total_sales) OVER (), 0) AS percentage_of_units
FROM (
  SELECT p.category, CAST(sum(l.quantity) AS BIGINT) AS total_sales
  FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
  GROUP BY p.category
)
""")

SUBCATEGORY_UNITS_SQL = with_cleaned("""
SELECT p.category_key, p.category, p.subcategory_key, p.subcategory,
       CAST(sum(l.quantity) AS BIGINT) AS total_sales
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY p.category_key, p.category, p.subcategory_key, p.subcategory
""")

YEARLY_CATEGORY_UNITS_SQL = with_cleaned("""
SELECT CAST(year(l.order_date) AS INTEGER) AS order_year, p.category,
       CAST(sum(l.quantity) AS BIGINT) AS total_sales
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY 1, 2
""")

MONTHLY_UNITS_SQL = with_cleaned("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_sales
FROM clean_order_lines GROUP BY 1, 2
""")

CUSTOMER_TOTALS_SQL = with_cleaned(f"""
SELECT l.customer_key, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS total_units,
       CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
GROUP BY l.customer_key
""")

TOP_CUSTOMERS_BY_PROFIT_SQL = with_cleaned(f"""
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, customer_key) AS INTEGER) AS rank,
       customer_key, total_profit, total_units
FROM (
  SELECT l.customer_key, CAST(sum({_PROFIT}) AS DECIMAL(38,2)) AS total_profit,
         CAST(sum(l.quantity) AS BIGINT) AS total_units
  FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
  GROUP BY l.customer_key
) WHERE total_profit IS NOT NULL
ORDER BY total_profit DESC, customer_key
LIMIT 100
""")

TOP_STORES_PER_COUNTRY_SQL = with_cleaned("""
SELECT country, rank, store_key, sales_per_sqm, total_sales FROM (
  SELECT country, store_key, sales_per_sqm, total_sales,
         CAST(row_number() OVER (PARTITION BY country ORDER BY sales_per_sqm DESC, store_key) AS INTEGER) AS rank
  FROM (
    SELECT s.store_key, s.country, CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS total_sales,
           COALESCE(sum(l.quantity), 0) / nullif(s.square_meters, 0) AS sales_per_sqm
    FROM clean_stores s LEFT JOIN clean_order_lines l ON l.store_key = s.store_key
    GROUP BY s.store_key, s.country, s.square_meters
  ) WHERE sales_per_sqm IS NOT NULL
) WHERE rank <= 3
""")

UNITS_BY_CUSTOMER_COUNTRY_SQL = with_cleaned("""
SELECT c.continent, c.country, CAST(sum(l.quantity) AS BIGINT) AS total_sales, count(*) AS lines
FROM clean_order_lines l JOIN clean_customers c ON l.customer_key = c.customer_key
GROUP BY c.continent, c.country
""")

UNITS_BY_AGE_BAND_SQL = with_cleaned(f"""
SELECT age_range, CAST(sum(quantity) AS BIGINT) AS total_sales, count(*) AS lines
FROM (
  SELECT l.quantity, {_BAND} AS age_range
  FROM clean_order_lines l JOIN clean_customers c ON l.customer_key = c.customer_key
) GROUP BY age_range
""")

AGE_BAND_BY_GENDER_SQL = with_cleaned(f"""
SELECT {_BAND} AS age_range, gender, count(*) AS number_of_customers
FROM clean_customers GROUP BY 1, 2
""")

CUSTOMER_AGE_BY_COUNTRY_SQL = with_cleaned(f"""
SELECT country, {_BAND} AS age_range, count(*) AS number_of_customers
FROM clean_customers GROUP BY 1, 2
""")

LOCAL_CURRENCY_REVENUE_SQL = with_cleaned("""
SELECT currency_code, order_year, count(*) AS lines,
       CAST(sum(revenue_usd) AS DECIMAL(38,2)) AS revenue_usd,
       CAST(sum(revenue_usd * rate) AS DOUBLE) AS revenue_local,
       count(*) FILTER (WHERE rate IS NULL) AS lines_without_rate
FROM (
  SELECT l.currency_code, CAST(year(l.order_date) AS INTEGER) AS order_year,
         CAST(l.quantity AS DECIMAL(20,0)) * p.unit_price_usd AS revenue_usd, r.rate
  FROM clean_order_lines l
  JOIN clean_products p ON l.product_key = p.product_key
  LEFT JOIN (
    SELECT rate_date, currency, CAST(sum(exchange) AS DECIMAL(38,4)) / nullif(count(exchange), 0) AS rate
    FROM clean_exchange_rates GROUP BY rate_date, currency
  ) r ON r.rate_date = l.order_date AND r.currency = l.currency_code
) GROUP BY currency_code, order_year
""")

DELIVERY_LEAD_DAYS_SQL = with_cleaned("""
SELECT CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS lead_days, count(*) AS lines
FROM (
  SELECT COALESCE(try_strptime(order_date, '%m/%d/%Y'), try_strptime(order_date, '%Y-%m-%d'))::DATE AS order_date,
         COALESCE(try_strptime(delivery_date, '%m/%d/%Y'), try_strptime(delivery_date, '%Y-%m-%d'))::DATE AS delivery_date
  FROM raw_order_lines WHERE delivery_date IS NOT NULL
) GROUP BY 1
""")

ORPHAN_ORDER_LINES_SQL = with_cleaned("""
SELECT 'product' AS dimension, l.product_key AS key, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM clean_order_lines l WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_key = l.product_key)
GROUP BY l.product_key
UNION ALL
SELECT 'store', l.store_key, count(*), CAST(sum(l.quantity) AS BIGINT)
FROM clean_order_lines l WHERE NOT EXISTS (SELECT 1 FROM clean_stores s WHERE s.store_key = l.store_key)
GROUP BY l.store_key
UNION ALL
SELECT 'customer', l.customer_key, count(*), CAST(sum(l.quantity) AS BIGINT)
FROM clean_order_lines l WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_key = l.customer_key)
GROUP BY l.customer_key
""")


def _sum_of(statement: str, col: str) -> str:
    return f"(SELECT COALESCE(CAST(sum({col}) AS DOUBLE), 0) FROM ({statement}))"


REPORT_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, {left} AS left_value, {right} AS right_value, {agrees} AS agrees"
    for name, left, right, agrees in [
        (n, _sum_of(a, ac), _sum_of(b, bc), f"{_sum_of(a, ac)} = {_sum_of(b, bc)}")
        for n, a, ac, b, bc in [
            ("store_units", SALES_PERCENTAGE_SQL, "total_sales", COUNTRY_STATE_TOTAL_SALES_SQL, "total_sales"),
            ("store_units_sqm", SALES_PERCENTAGE_SQL, "total_sales", SALES_PER_SQM_SQL, "total_sales"),
            ("store_units_location", SALES_PERCENTAGE_SQL, "total_sales", STORE_LOCATION_SALES_SQL, "total_sales"),
            ("product_units", TOTAL_QUANTITY_SOLD_SQL, "total_quantity_sold", CATEGORY_TOTAL_SALES_SQL, "total_sales"),
            ("customer_count", CUSTOMER_GENDER_SQL, "number_of_customers", AGE_GROUP_SQL, "number_of_customers"),
            ("age_count", AGE_DISTRIBUTION_SQL, "number_of_customers", AGE_GROUP_SQL, "number_of_customers"),
        ]
    ]
    + [
        (
            "percent_total",
            _sum_of(SALES_PERCENTAGE_SQL, "percentage_of_total_sales"),
            "100.0",
            f"abs({_sum_of(SALES_PERCENTAGE_SQL, 'percentage_of_total_sales')} - 100.0) <= 1e-9",
        )
    ]
)

LATE_ARRIVALS_SQL = with_cleaned("""
SELECT CAST(date_diff('day', order_date, CAST(received_at AS DATE)) AS INTEGER) AS days_late,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM clean_order_lines GROUP BY 1
""")

RESENT_LINES_SQL = with_cleaned("""
SELECT order_number, line_item, count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(CAST(received_at AS TIMESTAMP)) AS first_received, max(CAST(received_at AS TIMESTAMP)) AS last_received
FROM raw_order_lines GROUP BY order_number, line_item HAVING count(*) > 1
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_cleaned("""
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together,
       any_value(a.orders) AS orders_a, any_value(b.orders) AS orders_b,
       count(*) * CAST(any_value(a.n) AS DOUBLE) / (any_value(a.orders) * CAST(any_value(b.orders) AS DOUBLE)) AS lift
FROM (
  SELECT *, count(*) OVER (PARTITION BY product_key) AS orders, (SELECT count(DISTINCT l.order_number)
    FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key) AS n
  FROM (SELECT DISTINCT l.order_number, l.product_key FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key)
) a JOIN (
  SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
  FROM (SELECT DISTINCT l.order_number, l.product_key FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key)
) b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key
""")

CUSTOMER_RETENTION_SQL = with_cleaned("""
SELECT cohort_month, months_since, active_customers, active_customers * 100.0 / cohort AS percentage_of_cohort
FROM (
  SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
         CAST(date_diff('month', first_date, order_date) AS INTEGER) AS months_since,
         count(DISTINCT customer_key) AS active_customers
  FROM (SELECT customer_key, order_date, min(order_date) OVER (PARTITION BY customer_key) AS first_date FROM clean_order_lines)
  GROUP BY 1, 2
) JOIN (
  SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, count(*) AS cohort
  FROM (SELECT min(order_date) AS first_date FROM clean_order_lines GROUP BY customer_key) GROUP BY 1
) USING (cohort_month)
""")

REVENUE_AT_LAST_RATE_SQL = with_cleaned("""
SELECT l.order_number, l.line_item, l.order_date, l.currency_code,
       CAST(CAST(l.quantity AS DECIMAL(20,0)) * p.unit_price_usd AS DECIMAL(38,2)) AS revenue_usd, r.rate_date, r.exchange,
       CAST(CAST(l.quantity AS DECIMAL(20,0)) * p.unit_price_usd AS DOUBLE) * r.exchange AS revenue_local
FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
ASOF LEFT JOIN (
  SELECT currency, rate_date, avg(CAST(exchange AS DOUBLE)) AS exchange FROM clean_exchange_rates
  WHERE rate_date IS NOT NULL AND exchange IS NOT NULL GROUP BY ALL
) r ON l.currency_code = r.currency AND l.order_date >= r.rate_date
""")

PRODUCT_RECOMMENDATIONS_SQL = with_cleaned("""
WITH bought AS (
  SELECT DISTINCT l.customer_key, l.product_key FROM clean_order_lines l JOIN clean_products p ON l.product_key = p.product_key
), buyers AS (
  SELECT product_key, count(*) AS n FROM bought GROUP BY product_key
), likeness AS (
  SELECT x.product_key, y.product_key AS other, count(*) / sqrt(CAST(any_value(a.n) AS DOUBLE) * any_value(b.n)) AS likeness
  FROM bought x JOIN bought y ON x.customer_key = y.customer_key AND x.product_key <> y.product_key
  JOIN buyers a ON a.product_key = x.product_key JOIN buyers b ON b.product_key = y.product_key
  GROUP BY x.product_key, y.product_key
), scores AS (
  SELECT b.customer_key, k.other AS product_key, round(sum(k.likeness), 6) AS score
  FROM bought b JOIN likeness k ON b.product_key = k.product_key
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_key = b.customer_key AND o.product_key = k.other)
  GROUP BY b.customer_key, k.other
)
SELECT customer_key, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key) AS INTEGER) AS place,
       product_key, score
FROM scores WHERE score > 0
QUALIFY place <= 10
""")
