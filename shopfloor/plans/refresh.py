"""Keep the stored sales reports up to date as order lines arrive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.catalog import TableCatalog
from shopfloor.plans.publish import CONCURRENT_WRITES, report_builders
from shopfloor.plans.reports import PROFIT_TYPE
from shopfloor.sources.readers import RetailTables

SALES_TOTALS = "sales_totals"
REPORT_CHANGES = "report_changes"
TOTAL_KEYS = ("store_key", "product_key", "currency_code")
# Each report's key columns and its total.
SALES_REPORTS: dict[str, tuple[tuple[str, ...], str]] = {
    "sales_percentage": (("store_key",), "total_sales"),
    "currency_sales": (("currency_code",), "total_sales"),
    "total_quantity_sold": (("product_name",), "total_quantity_sold"),
    "category_total_sales": (("category",), "total_sales"),
    "total_profit": (("product_name",), "total_profit"),
    "country_state_total_sales": (("country", "state"), "total_sales"),
    "sales_per_sqm": (("store_key",), "total_sales"),
    "store_location_sales": (("country", "state"), "total_sales"),
}


def refresh_reports(tables: RetailTables, catalog: TableCatalog, write_key: str) -> DataFrame:
    """Add a batch of order lines to the eight stored sales reports; returns what changed.

    ``tables`` holds the batch's cleaned lines, and all products and stores. ``write_key``
    names the batch. The first batch stores the reports. Returned (and added to the stored
    ``report_changes``): ``report_name``, ``key_1`` and ``key_2`` (the report's key columns as
    text), ``total_before`` (null for a new row) and ``total_after``, for each report row that
    is new or whose total changed.

    Units are kept as stored totals per store, product and currency. A batch is added to
    those, and reports are built from them, so earlier lines are never read again. Each of
    these writes happens once per batch: after a stop, calling again with the same key goes
    on where it ended and returns all changes. A finished batch changes nothing and returns
    no rows.
    """
    if catalog.has_write_key(REPORT_CHANGES, write_key):
        return catalog.read(REPORT_CHANGES).where(F.lit(False))
    if not catalog.has_write_key(SALES_TOTALS, write_key):
        new = tables.order_lines.select(*TOTAL_KEYS, "quantity")
        known = catalog.read(SALES_TOTALS).unionByName(new) if catalog.exists(SALES_TOTALS) else new
        # A sum is null only if no line of the three keys has a quantity, as in the reports.
        totals = known.groupBy(*TOTAL_KEYS).agg(F.sum("quantity").cast("long").alias("quantity"))
        catalog.write(totals, SALES_TOTALS, mode="overwrite", write_key=write_key)
    builders = report_builders(tables.with_table("order_lines", catalog.read(SALES_TOTALS)), share_line_totals=False)
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(lambda n: catalog.write(builders[n](), n, mode="overwrite", write_key=write_key), SALES_REPORTS))
    changes = None
    for name in SALES_REPORTS:
        found = _changes(catalog, name, write_key)
        changes = found if changes is None else changes.unionByName(found)
    written = catalog.write(changes, REPORT_CHANGES, mode="append", write_key=write_key)
    return catalog.read(REPORT_CHANGES, written.write_id)


def _changes(catalog: TableCatalog, name: str, write_key: str) -> DataFrame:
    """Rows of a stored report that the batch added or gave another total."""
    keys, total = SALES_REPORTS[name]
    text = [F.col(k).cast("string").alias(f"key_{i}") for i, k in enumerate(keys, 1)]
    text += [F.lit(None).cast("string").alias("key_2")] * (2 - len(keys))
    side = lambda df, after: df.select(*text, F.col(total).cast(PROFIT_TYPE).alias("total"), F.lit(after).alias("after"))
    rows, before = side(catalog.read(name), True), catalog.read_before(name, write_key)
    if before is not None:
        rows = rows.unionByName(side(before, False))
    value = lambda after: F.max(F.when(F.col("after") == after, F.col("total")))
    return (
        rows.groupBy("key_1", "key_2")
        .agg(value(False).alias("total_before"), value(True).alias("total_after"), F.min("after").alias("new"), F.max("after").alias("there"))
        .where(F.col("there") & (F.col("new") | ~F.col("total_before").eqNullSafe(F.col("total_after"))))
        .select(F.lit(name).alias("report_name"), "key_1", "key_2", "total_before", "total_after")
    )
