"""Every query with check SQL returns the same rows as DuckDB on the raw tables."""

import importlib
import os

import pytest

from shopfloor import jobs
from tests.duckdb_check import compare

SQL_MODULES = (
    "shopfloor.operators.cleaning_sql",
    "shopfloor.plans.reports_sql",
    "shopfloor.plans.profile_sql",
    "shopfloor.plans.publish_sql",
)
# The row-level wide tables are checked at sf0.001 only, where they stay small.
LARGE = {"wide_sales", "trimmed_wide_sales"}


def check_statements() -> dict[str, str]:
    out = {}
    for name in SQL_MODULES:
        for key, value in vars(importlib.import_module(name)).items():
            if key.endswith("_SQL") and key != "CLEANED_TABLES_SQL":
                out[key[:-4].lower()] = value
    return out


STATEMENTS = check_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_check_sql(spark, data_root, folder, name):
    if folder == "odd" and name in LARGE:
        pytest.skip("row-level wide tables are compared at sf0.001")
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(getattr(jobs, name)(spark, data_dir), data_dir, STATEMENTS[name])
    assert ok, message
