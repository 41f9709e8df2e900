"""The whole batch run, file loading summaries and exactly-once appends of order lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.cleaning import clean_order_lines, clean_tables
from shopfloor.operators.joins import wide_sales
from shopfloor.plans.catalog import TableCatalog
from shopfloor.plans.profile import WideProfile
from shopfloor.plans.publish import publish_reports, publish_tables
from shopfloor.session import materialize
from shopfloor.sources.readers import RetailTables, read_raw_csv_tables


def raw_file_summary(raw: RetailTables) -> DataFrame:
    """(table_name, rows, null_fields) of loaded raw tables, after the null-token rule.

    A NaN number counts as a null field, as it would after a text round trip.
    """
    parts = []
    for name, df in raw.items():
        nulls = [
            (F.col(f.name).isNull() | F.isnan(F.col(f.name))) if f.dataType.typeName() in ("double", "float")
            else F.col(f.name).isNull()
            for f in df.schema.fields
        ]
        per_row = sum((F.when(c, 1).otherwise(0) for c in nulls), F.lit(0))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.sum(per_row).alias("null_fields")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("long").alias("rows"),
                F.coalesce(F.col("null_fields"), F.lit(0)).cast("long").alias("null_fields"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_retail_csv(spark: SparkSession, paths: Mapping[str, str]) -> tuple[RetailTables, DataFrame]:
    """Read the five raw CSV extracts as text and summarize them per file."""
    raw = read_raw_csv_tables(spark, paths)
    return raw, raw_file_summary(raw)


def _count(df: DataFrame) -> int:
    return int(df.count())


def run_retail_batch(
    spark: SparkSession,
    paths: Mapping[str, str],
    catalog: TableCatalog,
    as_of: dt.date | str | None = None,
    table_mode: str = "error",
    report_mode: str = "ignore",
) -> DataFrame:
    """Load, clean, join, profile, trim, then store tables and reports.

    Steps run in order and each one's rows are recorded as ``(result_name, rows)``.
    Profile results and the trimmed wide table are stored in the catalog under their own names. The cleaned
    tables are written to the checkpoint folder once, so each later step reads them
    instead of re-parsing the files. A failing step raises its own error and no later
    step runs.
    """
    results: list[tuple[str, int]] = []
    raw, summary = load_retail_csv(spark, paths)
    results.append(("load_retail_csv", _count(summary)))

    cleaned = clean_tables(raw)
    kept = {}
    for name, df in cleaned.items():
        kept[name] = materialize(df, f"clean-{name}")
        results.append((f"clean_{name}", _count(kept[name])))
    tables = RetailTables.from_mapping(kept)

    results.append(("wide_sales", _count(wide_sales(tables))))
    profile = WideProfile(tables)

    def keep(name: str, df: DataFrame) -> None:
        written = catalog.write(df, name, mode="overwrite")
        results.append((name, written.rows_written))

    keep("box_summary", profile.box_summary())
    keep("trim_outliers", profile.trim_outliers())
    keep("trimmed_box_summary", profile.trimmed_box_summary())
    catalog.write(profile.trimmed_wide_sales(), "trimmed_wide_sales", mode="overwrite")
    keep("price_profile", profile.price_profile())
    keep("log_price_histogram", profile.log_price_histogram())
    keep("cost_profile", profile.cost_profile())
    keep("cost_histogram", profile.cost_histogram())
    keep("top_values", profile.top_values())
    keep("correlation_matrix", profile.correlation_matrix())

    results.append(("publish_tables", _count(publish_tables(tables, catalog, mode=table_mode))))
    results.append(("publish_reports", _count(publish_reports(tables, catalog, mode=report_mode, as_of=as_of))))
    return spark.createDataFrame(results, "result_name string, rows bigint")


def arrival_window(raw_lines: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Raw lines with ``start < received_at <= end`` (an open side when None)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("received_at") > F.lit(start))
    if end is not None:
        cond = cond & (F.col("received_at") <= F.lit(end))
    return raw_lines.where(cond)


def load_order_lines_batch(
    catalog: TableCatalog,
    raw_lines: DataFrame,
    start: dt.datetime | None,
    end: dt.datetime | None,
    table: str = "order_lines",
) -> DataFrame:
    """Append the raw lines that arrived in (start, end] to the stored cleaned lines, once.

    The batch is cleaned on its own (its delivery-date fill uses the batch's most
    frequent value). The arrival range is the write key: running the same range
    again, or rerunning after a stop mid-write, adds nothing. Returns the stored table.
    """
    key = f"received_at:({start.isoformat() if start else '-inf'}, {end.isoformat() if end else '+inf'}]"
    if not catalog.has_write_key(table, key):
        batch = clean_order_lines(arrival_window(raw_lines, start, end))
        catalog.write(batch, table, mode="append", write_key=key)
    return catalog.read(table)
