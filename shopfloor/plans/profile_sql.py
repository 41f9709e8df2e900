"""Check SQL (DuckDB dialect) for the wide-table profile, used to test it.

These statements build the wide table row by row and compute every statistic over
those rows directly, so they check the weighted-cube shortcut of ``profile.py``.
"""

from __future__ import annotations

from shopfloor.operators.cleaning_sql import WIDE_SALES_BODY, with_cleaned

_TRIM = """
wide AS ({wide}),
s1 AS (
  SELECT avg(unit_cost_usd::DOUBLE) AS mean, stddev_samp(unit_cost_usd::DOUBLE) AS sd, count(*) AS rows_before
  FROM wide
),
t1 AS (
  SELECT * REPLACE ((unit_cost_usd::DOUBLE - s1.mean) / nullif(s1.sd, 0) AS unit_cost_usd)
  FROM (SELECT w.*, s1.mean, s1.sd FROM wide w, s1) s1
  WHERE (unit_cost_usd::DOUBLE - s1.mean) / nullif(s1.sd, 0) > -3
    AND (unit_cost_usd::DOUBLE - s1.mean) / nullif(s1.sd, 0) < 3
),
s2 AS (
  SELECT avg(unit_price_usd::DOUBLE) AS mean, stddev_samp(unit_price_usd::DOUBLE) AS sd, count(*) AS rows_before
  FROM t1
),
t2 AS (
  SELECT * REPLACE ((unit_price_usd::DOUBLE - s2m) / nullif(s2sd, 0) AS unit_price_usd)
  FROM (SELECT t1.* EXCLUDE (mean, sd), s2.mean AS s2m, s2.sd AS s2sd FROM t1, s2)
  WHERE (unit_price_usd::DOUBLE - s2m) / nullif(s2sd, 0) > -3
    AND (unit_price_usd::DOUBLE - s2m) / nullif(s2sd, 0) < 3
),
s3 AS (
  SELECT avg(quantity::DOUBLE) AS mean, stddev_samp(quantity::DOUBLE) AS sd, count(*) AS rows_before FROM t2
),
t3 AS (
  SELECT * REPLACE ((quantity::DOUBLE - s3m) / nullif(s3sd, 0) AS quantity)
  FROM (SELECT t2.* EXCLUDE (s2m, s2sd), s3.mean AS s3m, s3.sd AS s3sd FROM t2, s3)
  WHERE (quantity::DOUBLE - s3m) / nullif(s3sd, 0) > -3
    AND (quantity::DOUBLE - s3m) / nullif(s3sd, 0) < 3
),
trimmed AS (SELECT * EXCLUDE (s3m, s3sd) FROM t3),
scaled AS (
  SELECT * REPLACE ((unit_price_usd - lo) / nullif(hi - lo, 0) AS unit_price_usd)
  FROM (SELECT t.*, b.lo, b.hi FROM trimmed t,
        (SELECT min(unit_price_usd) AS lo, max(unit_price_usd) AS hi FROM trimmed) b)
)
""".replace("{wide}", WIDE_SALES_BODY)


def _box(long: str, keys: str) -> str:
    """Box statistics per ``keys`` over a relation ``long(keys..., value)``."""
    return f"""
q AS (
  SELECT {keys}, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM {long} WHERE value IS NOT NULL GROUP BY {keys}
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT {keys}, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       least(COALESCE(min(l.value) FILTER (WHERE l.value >= f.lower_fence), f.q1), f.q1) AS lower_whisker,
       greatest(COALESCE(max(l.value) FILTER (WHERE l.value <= f.upper_fence), f.q3), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS outliers
FROM f JOIN {long} l USING ({keys})
WHERE l.value IS NOT NULL
GROUP BY {keys}, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence
"""


def _histogram(values: str) -> str:
    """Auto-binned equal-width histogram of a relation ``values(v)``."""
    return f"""
h AS (
  SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM {values} WHERE v IS NOT NULL
),
k AS (
  SELECT *, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / least(
           greatest(2.0 * (q3 - q1) / pow(n, 1.0 / 3.0), (hi - lo) / (2.0 * sqrt(n))),
           (hi - lo) / (log2(n) + 1.0))) AS INTEGER) END AS k,
         CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS first_edge,
         CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS last_edge
  FROM h
),
e AS (SELECT *, (last_edge - first_edge) / k AS step FROM k),
p0 AS (
  SELECT v, e.*, CAST(least(greatest(floor((v - first_edge) / step), 0), k - 1) AS INTEGER) AS i0
  FROM {values}, e WHERE v IS NOT NULL
),
p1 AS (
  SELECT *, CASE WHEN v < (CASE WHEN i0 >= k THEN last_edge ELSE first_edge + i0 * step END)
                 THEN i0 - 1 ELSE i0 END AS i1 FROM p0
),
p2 AS (
  SELECT *, CASE WHEN v >= (CASE WHEN i1 + 1 >= k THEN last_edge ELSE first_edge + (i1 + 1) * step END)
                      AND i1 <> k - 1 THEN i1 + 1 ELSE i1 END AS i2 FROM p1
),
counts AS (SELECT i2 + 1 AS bin, count(*) AS rows FROM p2 GROUP BY 1),
bins AS (SELECT unnest(range(1, k + 1)) AS bin, k, first_edge, last_edge, step FROM e)
SELECT CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN b.bin - 1 >= b.k THEN b.last_edge ELSE b.first_edge + (b.bin - 1) * b.step END AS lower,
       CASE WHEN b.bin >= b.k THEN b.last_edge ELSE b.first_edge + b.bin * b.step END AS upper,
       COALESCE(c.rows, 0) AS rows
FROM bins b LEFT JOIN counts c ON b.bin = c.bin
"""


def _profile(body: str) -> str:
    return with_cleaned(f"WITH {_TRIM},\n{body}")


_WIDE_LONG = """
long AS (
  SELECT 'quantity' AS column_name, quantity::DOUBLE AS value FROM wide
  UNION ALL SELECT 'unit_price_usd', unit_price_usd::DOUBLE FROM wide
  UNION ALL SELECT 'unit_cost_usd', unit_cost_usd::DOUBLE FROM wide
)"""

BOX_SUMMARY_SQL = _profile(_WIDE_LONG + "," + _box("long", "column_name"))

COLUMN_STATS_SQL = _profile("""
long AS (
  SELECT 'quantity' AS column_name, quantity::DOUBLE AS value FROM wide
  UNION ALL SELECT 'unit_price_usd', unit_price_usd::DOUBLE FROM wide
  UNION ALL SELECT 'unit_cost_usd', unit_cost_usd::DOUBLE FROM wide
  UNION ALL SELECT 'square_meters', square_meters FROM wide
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM long GROUP BY column_name
""")

OUTLIER_ROWS_SQL = _profile(_WIDE_LONG + "," + _box("long", "column_name").split("SELECT column_name, f.n")[0] + """
SELECT l.column_name, l.value, count(*) AS rows
FROM long l JOIN f USING (column_name)
WHERE l.value < f.lower_fence OR l.value > f.upper_fence
GROUP BY l.column_name, l.value
""")

CATEGORY_PRICE_BOX_SUMMARY_SQL = _profile(
    "long AS (SELECT category, unit_price_usd::DOUBLE AS value FROM wide WHERE category IS NOT NULL),"
    + _box("long", "category")
)

CATEGORY_PRICE_SHAPE_SQL = _profile("""
long AS (SELECT category, unit_price_usd::DOUBLE AS value FROM wide WHERE category IS NOT NULL)
SELECT category, count(value) AS n, skewness(value) AS skewness, kurtosis(value) AS kurtosis
FROM long GROUP BY category
""")

TRIM_OUTLIERS_SQL = _profile("""
counts AS (SELECT (SELECT count(*) FROM t1) AS a1, (SELECT count(*) FROM t2) AS a2, (SELECT count(*) FROM t3) AS a3)
SELECT 1 AS step, 'unit_cost_usd' AS column_name, s1.mean, s1.sd AS stddev, s1.rows_before, counts.a1 AS rows_after FROM s1, counts
UNION ALL SELECT 2, 'unit_price_usd', s2.mean, s2.sd, s2.rows_before, counts.a2 FROM s2, counts
UNION ALL SELECT 3, 'quantity', s3.mean, s3.sd, s3.rows_before, counts.a3 FROM s3, counts
""")

TRIMMED_BOX_SUMMARY_SQL = _profile("""
long AS (
  SELECT 1 AS step, 'unit_cost_usd' AS column_name, unit_cost_usd AS value FROM t1
  UNION ALL SELECT 2, 'unit_price_usd', unit_price_usd FROM t2
  UNION ALL SELECT 3, 'quantity', quantity FROM t3
),""" + _box("long", "step, column_name"))

PRICE_PROFILE_SQL = _profile("""
x AS (SELECT 1)
SELECT count(unit_price_usd) AS n, skewness(unit_price_usd) AS skewness FROM scaled
""")

COST_PROFILE_SQL = _profile("""
k AS (SELECT count(unit_cost_usd) AS n, kurtosis(unit_cost_usd) AS kurtosis FROM trimmed)
SELECT n, kurtosis, CASE WHEN kurtosis > 3 THEN 'Leptokurtic' WHEN kurtosis < 3 THEN 'Platykurtic'
                         ELSE 'Mesokurtic' END AS shape
FROM k
""")

LOG_PRICE_HISTOGRAM_SQL = _profile(
    "vals AS (SELECT ln(unit_price_usd) AS v FROM scaled WHERE unit_price_usd > 0)," + _histogram("vals")
)

COST_HISTOGRAM_SQL = _profile("vals AS (SELECT unit_cost_usd AS v FROM trimmed)," + _histogram("vals"))

VALUE_COUNTS_SQL = _profile("""
long AS (
  SELECT 'product_name' AS column_name, product_name AS value FROM trimmed
  UNION ALL SELECT 'brand', brand FROM trimmed
  UNION ALL SELECT 'category', category FROM trimmed
)
SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY column_name, value
""")

TOP_VALUES_SQL = _profile("""
long AS (
  SELECT 'product_name' AS column_name, product_name AS value FROM trimmed
  UNION ALL SELECT 'brand', brand FROM trimmed
  UNION ALL SELECT 'category', category FROM trimmed
),
counts AS (SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
  FROM counts
)
SELECT column_name, value, rows, rank FROM ranked
WHERE rank <= CASE column_name WHEN 'product_name' THEN 30 ELSE 40 END
""")

_CORR_COLS = ("unit_cost_usd", "unit_price_usd", "quantity", "square_meters")

CORRELATION_MATRIX_SQL = _profile(
    "x AS (SELECT 1)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
            THEN regr_sxy({b}::DOUBLE, {a}::DOUBLE)
                 / nullif(sqrt(regr_sxx({b}::DOUBLE, {a}::DOUBLE) * regr_syy({b}::DOUBLE, {a}::DOUBLE)), 0)
       END AS r
FROM scaled"""
        for a in _CORR_COLS
        for b in _CORR_COLS
    )
)

TRIMMED_WIDE_SALES_SQL = _profile("""
x AS (SELECT 1)
SELECT order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key,
       quantity, currency_code, received_at, product_name, brand, color, unit_cost_usd, unit_price_usd,
       subcategory_key, subcategory, category_key, category, store_country, store_state, square_meters,
       open_date, gender, name, city, state_code, customer_state, zip_code, customer_country, continent,
       birthday, rate_date, rate_currency, exchange
FROM trimmed
""")
