"""Readers for the raw retail extracts (Parquet or CSV) and the null-token rule."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.text import NULL_TOKENS, normalize_nulls
from shopfloor.sources.schemas import EXPORT_HEADERS, RAW_PARQUET_DDL, TABLE_NAMES, text_schema

# Customers are exported in Latin-1; every other extract is UTF-8.
FILE_ENCODINGS: dict[str, str] = {"customers": "ISO-8859-1"}
# Extracts with free text, whose quoted fields can hold line breaks.
MULTI_LINE_TABLES = frozenset({"products", "customers"})


@dataclass(frozen=True)
class RetailTables:
    """The five retail tables, raw or cleaned, as lazy DataFrames."""

    order_lines: DataFrame
    products: DataFrame
    stores: DataFrame
    customers: DataFrame
    exchange_rates: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def with_table(self, name: str, df: DataFrame) -> RetailTables:
        return replace(self, **{name: df})

    @classmethod
    def from_mapping(cls, tables: Mapping[str, DataFrame]) -> RetailTables:
        return cls(**{name: tables[name] for name in TABLE_NAMES})


def table_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    return os.path.join(data_dir, f"{name}{suffix}")


def read_raw_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tokens: Iterable[str] = NULL_TOKENS,
    declared: bool = True,
) -> DataFrame:
    """One raw extract stored as Parquet, with the null-token rule on its text columns.

    With ``declared`` the file is read with the known raw layout instead of
    discovering the schema from file footers.
    """
    reader = spark.read.schema(RAW_PARQUET_DDL[name]) if declared else spark.read
    return normalize_nulls(reader.parquet(table_path(data_dir, name)), tokens=tokens)


def read_raw_tables(
    spark: SparkSession, data_dir: str, tokens: Iterable[str] = NULL_TOKENS
) -> RetailTables:
    """The five raw extracts of ``data_dir`` (``<name>.parquet`` each), null tokens applied."""
    return RetailTables.from_mapping(
        {name: read_raw_table(spark, data_dir, name, tokens) for name in TABLE_NAMES}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema=None,
    encoding: str = "UTF-8",
    multi_line: bool = False,
    infer: bool = True,
) -> DataFrame:
    """A comma-separated file with a header row.

    With a schema, or with ``infer=False`` (every column text, named from the
    header), no column type is inferred, which saves a scan of the data. Quotes inside quoted fields are
    doubled, so ``escape`` is the quote character. Empty fields read as null, as
    the null-token rule would make them anyway. ``multi_line`` is needed only when
    quoted fields hold line breaks, and it stops Spark from splitting a file.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )
    if schema is None:
        return reader.option("inferSchema", infer).csv(path)
    return reader.schema(schema).csv(path)


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the file runs over several lines.

    The line on which such a field begins has an odd number of quotes, as all others of its
    quotes come in pairs. The file is scanned as plain lines, in as many tasks as it has splits.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw_csv_table(
    spark: SparkSession,
    path: str,
    name: str,
    tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool | None = None,
) -> DataFrame:
    """One raw CSV extract, every column as text, null tokens applied.

    Columns are matched by header name, either the table's column names or the
    headers of the retailer's own exports (``EXPORT_HEADERS``), so column order does
    not matter. A column missing from the file fails, except the arrival time of
    order lines, which the exports do not carry and which then stays null.
    ``multi_line`` says whether fields can hold line breaks. Spark reads such a file in one
    task and splits all others, so by default files of ``MULTI_LINE_TABLES`` are checked for
    them, and the other tables have none.
    """
    if multi_line is None:
        multi_line = name in MULTI_LINE_TABLES and holds_line_breaks(spark, path)
    raw = read_csv(spark, path, schema=None, encoding=FILE_ENCODINGS.get(name, "UTF-8"),
                   multi_line=multi_line, infer=False)
    present = set(raw.columns)
    wanted = [f.name for f in text_schema(name).fields]
    export = dict(zip(wanted, EXPORT_HEADERS[name]))
    cols = []
    for col in wanted:
        if col in present:
            cols.append(F.col(f"`{col}`").alias(col))
        elif export.get(col) in present:
            cols.append(F.col(f"`{export[col]}`").alias(col))
        elif name == "order_lines" and col == "received_at":
            cols.append(F.lit(None).cast("string").alias(col))
        else:
            raise ValueError(f"{path}: no column {col!r} (or {export.get(col)!r}) in the header")
    return normalize_nulls(raw.select(*cols), tokens=tokens)


def read_raw_csv_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    tokens: Iterable[str] = NULL_TOKENS,
    multi_line: bool | None = None,
) -> RetailTables:
    """The five raw CSV extracts, every column read as text, null tokens applied.

    ``paths`` maps each table name to its file or folder.
    """
    return RetailTables.from_mapping(
        {name: read_raw_csv_table(spark, paths[name], name, tokens, multi_line) for name in TABLE_NAMES}
    )
