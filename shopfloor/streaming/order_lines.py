"""Structured Streaming jobs over raw order lines arriving as files.

Every job reads new files of a folder as they land, keeps its progress in a
checkpoint folder, and stores its results through a ``TableCatalog`` keyed by the
stream and its micro-batch id. A micro-batch that is replayed after a stop (its output written but
its progress not yet saved) finds its key already committed and writes nothing, so
each row lands exactly once. Running aggregates keep their state in Spark's state
store; their keys (currencies, stores, categories) are few.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.functions.dates import try_parse_date
from shopfloor.functions.text import normalize_nulls
from shopfloor.plans import reports
from shopfloor.plans.catalog import TableCatalog
from shopfloor.session import session_settings

QUARANTINE = "order_lines_quarantine"


def read_order_line_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """New files of ``source_dir`` as a stream of raw order lines, null tokens applied.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return normalize_nulls(reader.load(source_dir))


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines with ``_bad_dates`` set where a date text does not parse.

    Such lines also have their raw fields as JSON in ``_raw``.

    No delivery-date fill: a stream cannot know the most frequent value of the
    whole table, so a missing delivery date stays null.
    """
    order_date = try_parse_date(F.col("order_date"))
    delivery_date = try_parse_date(F.col("delivery_date"))
    bad = (F.col("order_date").isNotNull() & order_date.isNull()) | (
        F.col("delivery_date").isNotNull() & delivery_date.isNull()
    )
    return raw.select(
        F.col("order_number").cast("long").alias("order_number"),
        F.col("line_item").cast("int").alias("line_item"),
        order_date.alias("order_date"),
        delivery_date.alias("delivery_date"),
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("store_key").cast("long").alias("store_key"),
        F.col("product_key").cast("long").alias("product_key"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("currency_code").cast("string").alias("currency_code"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        bad.alias("_bad_dates"),
        F.when(bad, F.to_json(F.struct(*[F.col(c).cast("string") for c in raw.columns]))).alias("_raw"),
    )


# Totals with few keys need few partitions of state; each costs files and a task in every batch.
FEW_KEYS = {"spark.sql.shuffle.partitions": "8"}

CLEAN_LINE_COLUMNS = (
    "order_number", "line_item", "order_date", "delivery_date", "customer_key", "store_key",
    "product_key", "quantity", "currency_code", "received_at",
)


def _run(
    stream: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    name: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    def keyed(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart with each checkpoint folder; the id kept in it tells streams apart.
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        on_batch(batch, f"{stream}:batch:{batch_id}")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(keyed)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    with session_settings(stream.sparkSession, settings or {}):
        return writer.start()


def ingest_order_lines(
    raw_stream: DataFrame, catalog: TableCatalog, checkpoint_dir: str, table: str = "order_lines"
) -> StreamingQuery:
    """Write each arriving raw line once to ``table``, or to the quarantine if a date fails.

    Runs until the files present at start are processed; call again to pick up files
    that landed since (progress resumes from ``checkpoint_dir``).
    """
    parsed = parse_order_lines(raw_stream)

    def on_batch(batch: DataFrame, key: str) -> None:
        # Lines with a bad date are counted while the others are written, so a batch without any is read once.
        seen = Observation()
        counted = batch.observe(seen, F.count_if("_bad_dates").alias("bad"))
        stored = catalog.write(counted.where(~F.col("_bad_dates")).select(*CLEAN_LINE_COLUMNS), table, mode="append", write_key=key).stored
        bad = batch.where("_bad_dates").select(
            F.lit(table).alias("table_name"), F.lit("unparseable_date").alias("rule"), F.col("_raw").alias("row")
        )
        if seen.get["bad"] if stored else not bad.isEmpty():
            catalog.write(bad, QUARANTINE, mode="append", write_key=key)

    return _run(parsed, checkpoint_dir, on_batch)


def _snapshot_sink(catalog: TableCatalog, table: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def on_batch(batch: DataFrame, key: str) -> None:
        # Totals are few rows; kept, they are taken from the stream's state once, however often ``finish`` reads them.
        batch = batch.persist() if finish else batch
        try:
            catalog.write(finish(batch) if finish else batch, table, mode="overwrite", write_key=key)
        finally:
            if finish:
                batch.unpersist()

    return on_batch


def stream_currency_sales(raw_stream: DataFrame, catalog: TableCatalog, checkpoint_dir: str,
                          table: str = "currency_sales") -> StreamingQuery:
    """Units per currency code (exact text, null its own group), updated each batch."""
    totals = raw_stream.groupBy("currency_code").agg(
        F.sum(F.col("quantity").cast("int")).cast("long").alias("total_sales")
    )
    return _run(totals, checkpoint_dir, _snapshot_sink(catalog, table), "complete", settings=FEW_KEYS)


def stream_store_units(raw_stream: DataFrame, catalog: TableCatalog, checkpoint_dir: str,
                       table: str = "store_units") -> StreamingQuery:
    """Lines and units per store key (unknown keys and store 0 included), updated each batch."""
    totals = raw_stream.groupBy(F.col("store_key").cast("long").alias("store_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("int")).cast("long").alias("total_sales")
    )
    return _run(totals, checkpoint_dir, _snapshot_sink(catalog, table), "complete", settings=FEW_KEYS)


def stream_category_units(raw_stream: DataFrame, products: DataFrame, catalog: TableCatalog,
                          checkpoint_dir: str, table: str = "category_units") -> StreamingQuery:
    """Units per product category; each batch joins the fixed cleaned products."""
    lines = raw_stream.select(F.col("product_key").cast("long").alias("product_key"),
                              F.col("quantity").cast("int").alias("quantity"))
    joined = lines.join(products.select("product_key", "category"), "product_key", "inner")
    totals = joined.groupBy("category").agg(F.sum("quantity").cast("long").alias("total_sales"))
    return _run(totals, checkpoint_dir, _snapshot_sink(catalog, table), "complete", settings=FEW_KEYS)


def stream_sales_percentage(raw_stream: DataFrame, stores: DataFrame, catalog: TableCatalog,
                            checkpoint_dir: str, table: str = "sales_percentage") -> StreamingQuery:
    """Units per known store and its share of the running total, recomputed each batch."""
    lines = raw_stream.select(F.col("store_key").cast("long").alias("store_key"),
                              F.col("quantity").cast("int").alias("quantity"))
    joined = lines.join(stores.select("store_key", "state"), "store_key", "inner")
    totals = joined.groupBy("store_key", "state").agg(F.sum("quantity").cast("long").alias("total_sales"))

    def finish(snapshot: DataFrame) -> DataFrame:
        return reports.add_share(snapshot, "total_sales", "percentage_of_total_sales")

    return _run(totals, checkpoint_dir, _snapshot_sink(catalog, table, finish), "complete", settings=FEW_KEYS)


def stream_daily_store_units(raw_stream: DataFrame, stores: DataFrame, catalog: TableCatalog,
                             checkpoint_dir: str, lateness: str = "3 days",
                             table: str = "daily_store_units") -> StreamingQuery:
    """Units per known store and order day, each day closed once the stream's event
    time has passed its end by ``lateness``; lines arriving after that are dropped.

    Event time is the start of the order day in UTC, so days do not depend on the
    session time zone. A closed day is appended once and never changes.
    """
    parsed = parse_order_lines(raw_stream).where(~F.col("_bad_dates"))
    day_start = F.timestamp_seconds(F.unix_date(F.col("order_date")).cast("long") * 86400)
    events = parsed.select(day_start.alias("order_time"), "store_key", "quantity").withWatermark(
        "order_time", lateness
    )
    known = events.join(stores.select("store_key", "country", "state"), "store_key", "inner")
    daily = known.groupBy(F.window("order_time", "1 day").alias("day"), "store_key", "country", "state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("total_sales")
    )
    out = daily.select(
        F.date_from_unix_date((F.unix_seconds(F.col("day.start")) / 86400).cast("int")).alias("order_date"),
        "store_key", "country", "state", "lines", "total_sales"
    )

    def on_batch(batch: DataFrame, key: str) -> None:
        catalog.write(batch, table, mode="append", write_key=key)

    return _run(out, checkpoint_dir, on_batch, "append", settings=FEW_KEYS)


CORRECTED_TOTALS = "corrected_store_totals"
# The state of corrected lines grows with all lines, so it is kept on disk, with bounded memory beside it.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _version() -> Column:
    """A line's version as a struct; of several, the smallest counts (nulls come first)."""
    age = F.coalesce(-F.unix_micros("received_at"), F.lit((1 << 63) - 1))
    return F.struct(age.alias("age"), "order_date", "delivery_date", "customer_key", "store_key", "product_key", "quantity")


def stream_corrected_sales(raw_stream: DataFrame, catalog: TableCatalog, checkpoint_dir: str, table: str = CORRECTED_TOTALS) -> StreamingQuery:
    """Lines and units per store, where a corrected line replaces its earlier version.

    The state keeps the version that counts of every order number and line item, without
    expiry, so copies, late lines and the order of arrival don't matter. After each
    micro-batch the kept versions are totalled where they lie; only totals per store leave
    the state. That reads the whole state, so few large batches cost less than many small
    ones. Read the result with ``corrected_sales``.
    """
    parsed = parse_order_lines(raw_stream).where(~F.col("_bad_dates"))
    latest = parsed.groupBy("order_number", "line_item").agg(F.min(_version()).alias("version"))

    def on_batch(versions: DataFrame, key: str) -> None:
        totals = versions.groupBy("version.store_key").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("version.quantity").cast("long").alias("total_sales")
        )
        catalog.write(totals, table, mode="overwrite", write_key=key)

    return _run(latest, checkpoint_dir, on_batch, "complete", settings=LARGE_STATE)


def corrected_sales(catalog: TableCatalog, table: str = CORRECTED_TOTALS) -> DataFrame:
    """``(store_key, lines, total_sales)`` of the stores that have a line now; null if no quantity is known."""
    return catalog.read(table).select("store_key", "lines", "total_sales")
