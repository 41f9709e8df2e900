"""Reports on small made-up tables with known answers, in their stated order."""

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.plans import reports
from shopfloor.sources.schemas import clean_ddl

DAY = dt.date(2020, 1, 5)
NEXT = dt.date(2020, 1, 6)


def line(number, date, delivered, customer, store, product, quantity, currency):
    return number, 1, date, delivered, customer, store, product, quantity, currency, dt.datetime(2020, 1, 7)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        line(1, DAY, dt.date(2020, 1, 6), 1, 0, 1, 2, "EUR"),
        line(1, DAY, dt.date(2020, 1, 6), 1, 0, 1, 2, "EUR"),  # sent again
        line(2, NEXT, dt.date(2020, 1, 16), 2, 0, 1, 3, "EUR"),
        line(3, DAY, None, 2, 1, 2, None, None),
        line(4, DAY, None, 3, 1, 1, 5, "USD"),
        line(5, NEXT, None, 9, 1, 99, 7, "EUR"),  # neither customer nor product is known
    ]
    return spark.createDataFrame(rows, clean_ddl("order_lines"))


@pytest.fixture(scope="module")
def products(spark):
    kind = ("B", None, Decimal("1.01"), Decimal("3.02"), 1, "S", 1, "C")
    return spark.createDataFrame([(1, "one", *kind), (2, "two", *kind)], clean_ddl("products"))


@pytest.fixture(scope="module")
def customers(spark):
    row = lambda key, country: (key, "Male", "N", "C", "NY", "S", 10001, country, "E", DAY)
    return spark.createDataFrame([row(1, "DE"), row(1, "DE"), row(2, "DE"), row(3, None)], clean_ddl("customers"))


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([(1, "US", "NY", 1.0, DAY), (2, "US", "WA", 1.0, DAY), (3, "DE", "BY", 1.0, DAY)], clean_ddl("stores"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rate_coverage(spark, lines, products):
    rates = spark.createDataFrame(
        [(DAY, "EUR", Decimal("0.9")), (DAY, "EUR", Decimal("0.9")), (NEXT, "EUR", None), (DAY, "USD", Decimal("1"))],
        clean_ddl("exchange_rates"),
    )
    assert rows(reports.rate_coverage(lines, products, rates)) == [
        (None, 2020, 1, 1, 1, Decimal("0.00")), ("EUR", 2020, 2, 1, 2, Decimal("9.06")), ("USD", 2020, 1, 0, 0, Decimal("0.00")),
    ]


def test_delivery_lead_by_country(lines, customers):
    assert rows(reports.delivery_lead_by_country(lines, customers)) == [("DE", 3, 1.0, 1.0, 5.5)]


def test_store_opening_cohorts(lines, products, stores):
    assert rows(reports.store_opening_cohorts(lines, products, stores)) == [
        ("DE", 2020, 1, 0, Decimal("0.00")), ("US", 2020, 2, 5, Decimal("10.05")),
    ]


def test_repeat_customers(lines, customers):
    assert rows(reports.repeat_customers(lines, customers)) == [(None, 1, 0, 0.0, 5, 0, 0.0), ("DE", 2, 1, 50.0, 7, 3, 300 / 7)]


def test_stored_reports_have_exact_money_and_order(lines, products, stores):
    assert rows(reports.total_profit(lines, products)) == [("one", Decimal("24.12")), ("two", None)]
    assert rows(reports.total_quantity_sold(lines, products)) == [("one", 12), ("two", None)]
    assert rows(reports.currency_sales(lines)) == [("EUR", 14), ("USD", 5), (None, None)]
