"""Laws the reports obey with each other, checked on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_reconciliation_checks_all_agree(spark, odd):
    rows = jobs.report_reconciliation(spark, odd).collect()
    assert len(rows) == 7 and all(r.agrees for r in rows), rows


def test_category_reports_agree(spark, odd):
    assert total(jobs.profit_by_category(spark, odd), "total_units") == total(
        jobs.category_total_sales(spark, odd), "total_sales"
    )
    assert total(jobs.brand_units_and_profit(spark, odd), "total_profit") == total(
        jobs.total_profit(spark, odd), "total_profit"
    )
    assert total(jobs.customer_totals(spark, odd), "total_profit") == total(
        jobs.profit_by_category(spark, odd), "total_profit"
    )


def test_wide_rows_equal_cube_weight(spark, odd):
    profile = jobs.wide_profile(spark, odd)
    assert profile.cube.agg(F.sum("weight")).first()[0] == jobs.wide_sales(spark, odd).count()


def test_trimming_is_sequential_and_bounded(spark, odd):
    profile = jobs.wide_profile(spark, odd)
    steps = profile.steps
    assert [s.column_name for s in steps] == ["unit_cost_usd", "unit_price_usd", "quantity"]
    assert all(a.rows_after == b.rows_before for a, b in zip(steps, steps[1:]))
    trimmed = profile.trimmed_wide_sales()
    bounds = trimmed.agg(*[F.max(F.abs(c)).alias(c) for c in ("unit_cost_usd", "unit_price_usd", "quantity")]).first()
    assert all(v < 3 for v in bounds)
    assert trimmed.count() == steps[-1].rows_after


def test_histograms_cover_every_value(spark, odd):
    profile = jobs.wide_profile(spark, odd)
    n = profile.cost_profile().first().n
    assert total(profile.cost_histogram(), "rows") == n
    assert total(profile.log_price_histogram(), "rows") == profile.scaled.where(
        F.col("unit_price_usd") > 0
    ).agg(F.sum("weight")).first()[0]


def test_approx_quartiles_are_present_values_within_rank(spark, odd):
    import bisect

    from shopfloor.operators.cleaning_sql import with_cleaned, WIDE_SALES_BODY
    from tests.duckdb_check import duckdb_rows

    _, rows = duckdb_rows(
        odd,
        with_cleaned(f"SELECT quantity::DOUBLE, unit_price_usd::DOUBLE, unit_cost_usd::DOUBLE FROM ({WIDE_SALES_BODY})"),
    )
    columns = {"quantity": 0, "unit_price_usd": 1, "unit_cost_usd": 2}
    for r in jobs.approx_box_summary(spark, odd).collect():
        values = sorted(row[columns[r.column_name]] for row in rows if row[columns[r.column_name]] is not None)
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            first, last = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            assert first <= last, f"{q} is not a value of {r.column_name}"
            assert first - 0.01 * n <= p * n <= last + 0.01 * n


def test_names_merge_under_a_collation(spark):
    from decimal import Decimal

    from shopfloor.plans import reports

    # Made-up products whose names differ only in case and accents, and their lines.
    products = spark.createDataFrame(
        [(1, "Télé X ", Decimal("1.00"), Decimal("3.00")), (2, "tele x ", Decimal("1.00"), Decimal("2.00")),
         (3, "Tele X", Decimal("1.00"), Decimal("2.00"))],
        "product_key long, product_name string, unit_cost_usd decimal(12,2), unit_price_usd decimal(12,2)",
    )
    lines = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, None)], "product_key long, quantity int")
    exact = {r.product_name: r.total_quantity_sold for r in reports.total_quantity_sold(lines, products).collect()}
    assert exact == {"Télé X ": 2, "tele x ": 3, "Tele X": 1}
    merged = reports.total_quantity_sold(lines, products, collation="UNICODE_CI_AI").collect()
    assert sorted((r.product_name, r.total_quantity_sold) for r in merged) == [("Tele X", 1), ("Télé X ", 5)]
    profit = {r.product_name: r.total_profit for r in reports.total_profit(lines, products, collation="UNICODE_CI_AI").collect()}
    assert profit == {"Télé X ": Decimal("7.00"), "Tele X": Decimal("1.00")}


def test_approx_category_quartiles_within_rank(spark, odd):
    import bisect
    from collections import defaultdict

    from shopfloor.operators.cleaning_sql import WIDE_SALES_BODY, with_cleaned
    from tests.duckdb_check import duckdb_rows

    _, rows = duckdb_rows(
        odd,
        with_cleaned(
            f"SELECT category, unit_price_usd::DOUBLE FROM ({WIDE_SALES_BODY}) "
            "WHERE category IS NOT NULL AND unit_price_usd IS NOT NULL"
        ),
    )
    prices = defaultdict(list)
    for category, price in rows:
        prices[category].append(price)
    got = jobs.approx_category_price_quartiles(spark, odd).collect()
    assert {r.category for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.category])
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            first, last = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            assert first <= last and first - 0.01 * n <= p * n <= last + 0.01 * n
