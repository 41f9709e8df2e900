"""Global shuffle of a table into equal shards by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEED = 17
BUCKET_BYTES = 16 << 20


def shuffled_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """``docs`` in random order over ``n_shards`` shards, as columns ``row``, ``shard`` and ``slot``.

    The first pass scatters the rows by a seeded hash of ``key`` into buckets that fit in
    memory, about ``bucket_bytes`` of text each; the second shuffles each bucket
    (Fisher-Yates) and deals its rows over the shards in turn, going on where the bucket
    before stopped. So shard sizes differ by one row at most, and slots are gapless from 0.
    Null texts and keys are rows like any other. Rows that repeat a key share its bucket,
    so ``key`` should name a mostly unique column. ``row`` holds all columns of ``docs``, which must be of sortable
    types. A task takes its buckets in order, each sorted before it is shuffled, so one that
    runs again after a loss deals every row to the same place.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).first()[0] or 0
    n_buckets = 1 + total // bucket_bytes
    scattered = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(F.pmod(scattered, F.lit(n_buckets)).alias("bucket"), scattered.alias("hash"), F.struct("*").alias("row"))
    # One short row per bucket: where its rows start in the whole order.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).select(
        "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    shuffled = (
        rows.repartition(n_buckets, "bucket").groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("hash", "row"))).alias("rows"))
        .join(starts, "bucket").sortWithinPartitions("bucket")
        .select("start", F.posexplode(F.shuffle("rows", seed)).alias("place", "item"))
    )
    position = F.col("start") + F.col("place")
    return shuffled.select(
        "item.row", F.pmod(position, F.lit(n_shards)).cast("int").alias("shard"), F.floor(position / n_shards).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, **options) -> None:
    """Write ``docs`` shuffled into folders ``shard=0``, ``shard=1`` and so on below ``path``.

    The row's place in its shard is kept in the column ``slot``. See ``shuffled_shards``.
    """
    placed = shuffled_shards(docs, n_shards, **options)
    placed.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each row of ``documents`` lands in eight shards, with its size and checksum."""
    placed = shuffled_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), 8)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
