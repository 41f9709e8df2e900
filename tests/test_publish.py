"""Publishing on small made-up tables: rule checks, quarantine, fail mode, reruns."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from shopfloor.plans import publish
from shopfloor.sources.readers import RetailTables
from shopfloor.sources.schemas import clean_ddl


@pytest.fixture
def tables(spark):
    day = dt.date(2020, 1, 5)
    when = dt.datetime(2020, 1, 5, 10, 0)
    # Made-up cleaned rows: product 1 twice, a 256-character name, a line without quantity.
    products = spark.createDataFrame(
        [
            (1, "A", "B", "Red", Decimal("1.00"), Decimal("2.00"), 101, "S", 1, "C"),
            (1, "A2", "B", "Red", Decimal("1.00"), Decimal("2.00"), 101, "S", 1, "C"),
            (2, "x" * 256, "B", None, Decimal("1.00"), Decimal("2.00"), 101, "S", 1, "C"),
            (3, "ok", "B", "Blue", Decimal("1.00"), Decimal("2.00"), 101, "S", 1, "C"),
        ],
        clean_ddl("products"),
    )
    lines = spark.createDataFrame(
        [(10, 1, day, day, 5, 1, 3, 2, "USD", when), (11, 1, day, day, 5, 1, 3, None, "USD", when)],
        clean_ddl("order_lines"),
    )
    stores = spark.createDataFrame([(1, "US", "NY", 100.0, day)], clean_ddl("stores"))
    customers = spark.createDataFrame([(5, "Male", "N", "C", "NY", "S", 10001, "US", "NA", day)], clean_ddl("customers"))
    rates = spark.createDataFrame([(day, "USD", Decimal("1.0000"))], clean_ddl("exchange_rates"))
    return RetailTables(lines, products, stores, customers, rates)


def test_violations_are_counted(tables):
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in publish.constraint_violations(tables).collect()}
    assert got == {
        ("products", "key_unique", "product_key"): 2,
        ("products", "max_length", "product_name"): 1,
        ("order_lines", "not_null", "quantity"): 1,
    }
