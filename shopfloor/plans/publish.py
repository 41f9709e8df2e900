"""Validate and store the cleaned tables, and store the ten reports.

Stored tables keep the cleaned column names and types. Before anything is written
the tables are checked against the rules a stored table declares: unique product and
store keys, no null integer, no text over 255 characters. With ``on_violation='fail'``
any violation stops the publish before the first write; with ``'hold'`` the offending
rows go to a ``quarantine`` table and the rest is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import text_longer_than
from shopfloor.plans import reports
from shopfloor.plans.catalog import TableCatalog, TableExistsError
from shopfloor.session import materialize
from shopfloor.sources.readers import RetailTables
from shopfloor.sources.schemas import (
    CLEAN_COLUMNS,
    INTEGER_COLUMNS,
    MAX_TEXT_LENGTH,
    PRIMARY_KEYS,
    TABLE_NAMES,
    clean_ddl,
    text_columns,
)

QUARANTINE = "quarantine"
# Independent table writes submitted at once; Spark runs their jobs side by side.
CONCURRENT_WRITES = 4
REPORT_NAMES: tuple[str, ...] = (
    "sales_percentage",
    "customer_gender",
    "currency_sales",
    "total_quantity_sold",
    "category_total_sales",
    "total_profit",
    "country_state_total_sales",
    "sales_per_sqm",
    "store_location_sales",
    "age_group",
)


class ConstraintViolation(RuntimeError):
    pass


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)


def constraint_violations(tables: RetailTables) -> DataFrame:
    """(table_name, rule, column_name, violations) for every rule broken at least once.

    One aggregation pass per table counts all null and length rules together; key
    uniqueness is a group-by on the key. Clean combinations are absent.
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables.table(name)
        checks: list[tuple[str, str, Column]] = []
        for col in INTEGER_COLUMNS[name]:
            checks.append(("not_null", col, F.count_if(F.col(col).isNull())))
        for col in text_columns(name):
            checks.append(("max_length", col, F.count_if(text_longer_than(F.col(col), MAX_TEXT_LENGTH))))
        if checks:
            counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
            rows = F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
                    for i, (rule, col, _) in enumerate(checks)
                ]
            )
            parts.append(
                counts.select(F.explode(rows).alias("v")).select(
                    F.lit(name).alias("table_name"), "v.rule", "v.column_name", F.col("v.violations").cast("long").alias("violations")
                )
            )
        if name in PRIMARY_KEYS:
            key = PRIMARY_KEYS[name]
            dup_rows = (
                df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
            )
            parts.append(
                dup_rows.select(
                    F.lit(name).alias("table_name"), F.lit("key_unique").alias("rule"),
                    F.lit(key).alias("column_name"), "violations",
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("violations") > 0)


def _flag_rule(tables: RetailTables, name: str) -> DataFrame:
    """The table with ``_rule``: the first rule the row breaks, or null."""
    df = tables.table(name)
    rule = F.lit(None).cast("string")
    conditions: list[tuple[str, Column]] = []
    for col in INTEGER_COLUMNS[name]:
        conditions.append(("not_null", F.col(col).isNull()))
    for col in text_columns(name):
        conditions.append(("max_length", F.coalesce(text_longer_than(F.col(col), MAX_TEXT_LENGTH), F.lit(False))))
    if name in PRIMARY_KEYS:
        key = PRIMARY_KEYS[name]
        dups = _duplicate_keys(df, key).withColumn("_dup", F.lit(True))
        df = df.join(dups, key, "left")
        conditions.insert(0, ("key_unique", F.coalesce(F.col("_dup"), F.lit(False))))
    for label, cond in reversed(conditions):
        rule = F.when(cond, F.lit(label)).otherwise(rule)
    cols = [c for c, _ in CLEAN_COLUMNS[name]]
    return df.select(*cols, rule.alias("_rule"))


def create_tables(catalog: TableCatalog) -> list[str]:
    """Create each of the five cleaned tables, empty and with its declared types, unless
    it exists already; returns the names created. Later loads then append to them."""
    created = []
    for name in TABLE_NAMES:
        empty = catalog.spark.createDataFrame([], clean_ddl(name))
        if catalog.write(empty, name, mode="ignore").stored:
            created.append(name)
    return created


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS[name]])


def publish_tables(
    tables: RetailTables,
    catalog: TableCatalog,
    mode: str = "error",
    on_violation: str = "hold",
) -> DataFrame:
    """Validate, then store the five cleaned tables; returns (table_name, rows_written, rows_held).

    With ``on_violation='fail'`` nothing is written when any rule is broken. With
    ``'hold'`` rows that break a rule are written to the quarantine table with their
    table name and rule, and everything else is stored. ``mode`` applies to each table;
    with ``error`` nothing is written if any of them exists. Both counts are those of this
    call, except that a table left as it is (``ignore``) is counted as stored.
    """
    if on_violation not in ("fail", "hold"):
        raise ValueError("on_violation must be 'fail' or 'hold'")
    existing = [n for n in (*TABLE_NAMES, QUARANTINE) if catalog.exists(n)]
    if mode == "error" and existing:
        raise TableExistsError(f"nothing written, as these tables exist in {catalog.root}: {', '.join(existing)}")
    if on_violation == "fail":
        found = constraint_violations(tables).collect()
        if found:
            listing = "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in found)
            raise ConstraintViolation(f"tables break stored-table rules, nothing written: {listing}")
    goods = {}
    held_parts = []
    for name in TABLE_NAMES:
        flagged = _flag_rule(tables, name)
        cols = [c for c, _ in CLEAN_COLUMNS[name]]
        goods[name] = _typed(flagged.where(F.col("_rule").isNull()), name)
        held_parts.append(
            flagged.where(F.col("_rule").isNotNull()).select(
                F.lit(name).alias("table_name"),
                F.col("_rule").alias("rule"),
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = dict(zip(goods, pool.map(lambda n: catalog.write(goods[n], n, mode=mode), goods)))
    results = [(n, w.rows_written if w.stored else catalog.rows(n)) for n, w in written.items()]
    held = held_parts[0]
    for part in held_parts[1:]:
        held = held.unionByName(part)
    held_now = catalog.write(held, QUARANTINE, mode=mode).write_id
    held_counts = {
        r["table_name"]: r["n"]
        for r in catalog.read(QUARANTINE, held_now).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    spark = catalog.spark
    return spark.createDataFrame(
        [(name, int(rows), int(held_counts.get(name, 0))) for name, rows in results],
        "table_name string, rows_written bigint, rows_held bigint",
    )


def report_builders(
    tables: RetailTables, as_of: dt.date | str | None = None, share_line_totals: bool = True
) -> dict[str, Callable[[], DataFrame]]:
    """The ten stored reports as zero-argument builders.

    With ``share_line_totals`` the order lines are totalled once per store, product and
    currency code and written to the checkpoint folder; the eight line-based reports
    then read those totals instead of scanning every order line again. Totals of
    totals equal totals of lines, nulls included.
    """
    lines = tables.order_lines
    if share_line_totals:
        lines = materialize(
            lines.groupBy("store_key", "product_key", "currency_code").agg(F.sum("quantity").alias("quantity")),
            "line-totals",
        )
    p, s, c = tables.products, tables.stores, tables.customers
    # Stored tables keep no row order, so the reports are stored unsorted.
    return {
        "sales_percentage": lambda: reports.sales_percentage(lines, s, ordered=False),
        "customer_gender": lambda: reports.customer_gender(c),
        "currency_sales": lambda: reports.currency_sales(lines, ordered=False),
        "total_quantity_sold": lambda: reports.total_quantity_sold(lines, p, ordered=False),
        "category_total_sales": lambda: reports.category_total_sales(lines, p, ordered=False),
        "total_profit": lambda: reports.total_profit(lines, p, ordered=False),
        "country_state_total_sales": lambda: reports.country_state_total_sales(lines, s, ordered=False),
        "sales_per_sqm": lambda: reports.sales_per_sqm(lines, s),
        "store_location_sales": lambda: reports.store_location_sales(lines, s, ordered=False),
        "age_group": lambda: reports.age_group(c, as_of, ordered=False),
    }


def publish_reports(
    tables: RetailTables,
    catalog: TableCatalog,
    mode: str = "ignore",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Store the ten reports; returns (report_name, stored, rows).

    With ``ignore`` (the default) an existing report table is left as it is and its
    report is not even computed; ``overwrite`` replaces it.
    """
    pending = [n for n in REPORT_NAMES if mode != "ignore" or not catalog.exists(n)]
    builders = report_builders(tables, as_of) if pending else {}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        stored = dict(zip(pending, pool.map(lambda n: catalog.write(builders[n](), n, mode=mode).stored, pending)))
    out = [(name, stored.get(name, False), catalog.rows(name)) for name in REPORT_NAMES]
    return catalog.spark.createDataFrame(out, "report_name string, stored boolean, rows bigint")


def resume_publish(
    tables: RetailTables, catalog: TableCatalog, as_of: dt.date | str | None = None
) -> DataFrame:
    """Complete an interrupted publish; returns (name, kind, written_now, rows).

    A table counts as stored only when its write was committed; a folder left by a
    stopped write is ignored and written again. Complete tables and reports are
    neither rewritten nor appended to.
    """
    before = {n: catalog.exists(n) for n in (*TABLE_NAMES, QUARANTINE, *REPORT_NAMES)}
    publish_tables(tables, catalog, mode="ignore", on_violation="hold")
    publish_reports(tables, catalog, mode="ignore", as_of=as_of)
    rows = [(n, "table", not before[n], catalog.rows(n)) for n in (*TABLE_NAMES, QUARANTINE)]
    rows += [(n, "report", not before[n], catalog.rows(n)) for n in REPORT_NAMES]
    return catalog.spark.createDataFrame(rows, "name string, kind string, written_now boolean, rows bigint")
