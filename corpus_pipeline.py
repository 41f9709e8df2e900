"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``; what it returns
is written as Parquet, read back and handed to the next. All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import exact_dedup, packing, secrets, simhash, toxicity
from shopfloor.session import materialize, session_settings


def _in_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written while whole texts go to Python a few at a time.

    The size of a batch is settled when rows are computed, so they are written here. A
    task holds its batch several times over, and its worker keeps that memory afterwards.
    """
    with session_settings(rows.sparkSession, simhash.TEXT_BATCHES):
        return materialize(rows, purpose)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts judged toxic go; the judgement is learned from ``labels`` and the raw documents."""
    known = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity.fit(known, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _in_small_batches(toxicity.drop_toxic(docs, model), "not-toxic")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts that are equal without white space, the longest stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of texts with close fingerprints, the one with the smallest id stays."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets are replaced in the text; every document stays."""
    return secrets.redact(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(docs.select("doc_id", "text")).select("row.doc_id", "piece", "start", "length", "ids")
    return _in_small_batches(packing.pack(_in_small_batches(pieces, "pieces")), "sequences")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last stage's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
