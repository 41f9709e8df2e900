"""Physical plans: no Python UDFs, pruned scans, dimension joins broadcast after a check."""

import os

import pytest

from shopfloor import jobs
from shopfloor.operators import joins
from shopfloor.sources.readers import RetailTables
from shopfloor.sources.schemas import TABLE_NAMES, clean_ddl


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["sales_percentage", "total_profit", "store_location_sales", "customer_totals", "local_currency_revenue",
     "wide_sales", "orphan_order_lines"],
)
def test_no_python_udf(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_order_line_scan_reads_only_needed_columns(spark, small):
    text = plan_text(jobs.currency_sales(spark, small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "order_lines" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "customer_key" not in schema and "received_at" not in schema


def test_report_joins_dimension_by_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan_text(jobs.total_quantity_sold(spark, small))


def test_wide_sales_joins_customers_before_lines_get_wide(spark):
    tables = RetailTables.from_mapping({name: spark.createDataFrame([], clean_ddl(name)) for name in TABLE_NAMES})
    plan = joins.wide_sales(tables)._jdf.queryExecution().analyzed().toString()
    found = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(found) == 4 and "customer_key" in found[-1]
