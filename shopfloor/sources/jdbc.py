"""Bulk reads and writes of tables through JDBC (for a relational reporting database).

Executors write their partitions in parallel, in batches, each partition in its own
transaction. A retried partition can therefore append its rows twice; use the
Parquet ``TableCatalog`` where every table must be stored exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.schemas import CLEAN_COLUMNS

# Column types a reporting database declares for the cleaned tables.
_JDBC_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "decimal(12,2)": "DECIMAL(12,2)",
    "decimal(12,4)": "DECIMAL(12,4)",
}


def create_table_column_types(table: str) -> str:
    """``createTableColumnTypes`` for a cleaned table; text keeps the database default."""
    return ", ".join(
        f"{name} {_JDBC_TYPES[kind]}" for name, kind in CLEAN_COLUMNS[table] if kind in _JDBC_TYPES
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "error",
    options: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table``; ``mode`` is error, append, overwrite or ignore.

    ``max_connections`` bounds how many partitions write at once (Spark coalesces
    to it); ``column_types`` declares column types when the table is created.
    Credentials and driver come from ``options`` supplied by the caller.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if max_connections:
        writer = writer.option("numPartitions", int(max_connections))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read ``table``, split into ``partitions`` ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", partitions or spark.sparkContext.defaultParallelism)
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
