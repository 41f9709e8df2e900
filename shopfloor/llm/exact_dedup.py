"""Exact deduplication of texts with a streaming state that remembers every text seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import materialize, new_work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# The state lives in RocksDB on the executors' disks, with its changes kept in the
# checkpoint folder; its memory is bounded for all state partitions of an executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "300",
    # Else every state partition reserves some megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Copies of one text are compared in this many tasks.
COMPARE_SPLIT = 16


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember(spark: SparkSession, state_dir: str) -> DataFrame:
    """Feed index files not seen before to the state and return all groups known since.

    ``state_dir/index/call=<n>`` holds Parquet files ``(doc_id, chars, digest)``. The state
    keeps, per digest and without expiry, the number of rows, the identifier of the row that
    stays and the call that brought the digest first, whose folder holds its text. Returns
    ``(digest, keep_id, group_size, home)``.
    """
    index = spark.read.parquet(f"{state_dir}/index")
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        arriving = spark.readStream.schema(index.schema).parquet(f"{state_dir}/index")
        state = arriving.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), _longest().alias("best"), F.min("call").alias("home"))
        store = lambda batch, number: batch.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={number}")
        query = (
            state.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/stream")
            .trigger(availableNow=True).foreachBatch(store).start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    schema = f"digest {index.schema['digest'].dataType.simpleString()}, group_size long, best struct<chars: int, minus_id: long>, home int, batch int"
    changes = spark.read.schema(schema).parquet(f"{state_dir}/groups")
    # A digest is written again with each batch that adds rows to it, so the largest group is the latest.
    return changes.groupBy("digest").agg(F.max(F.struct("group_size", "best", "home")).alias("last")).select(
        "digest", (-F.col("last.best.minus_id")).alias("keep_id"), "last.group_size", "last.home"
    )


def _longest() -> Column:
    return F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id")))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing written there yet
        return None


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    state_dir: str | None = None,
) -> DataFrame:
    """One row ``(doc_id, keep_id, group_size, kept, digest)`` per row of ``docs``.

    Texts are equal if they are identical without ASCII white space. The longest original
    text of a group stays, then the smallest id. Null texts count as empty, and all empty
    texts are one group. Rows that repeat an id and its text are counted each, and all of
    them are marked as kept if that id stays. A null id stays only where its group has no
    other. Rows that hit a known digest are compared byte by byte with the others of that
    digest; should different texts share one, they are grouped by the text itself.

    With a ``state_dir`` on shared storage, groups go on from call to call: ``docs`` are then
    new rows, added to all that earlier calls brought, and may belong to a row of those.
    The different texts of each call are kept there for later comparisons.
    """
    spark, lasting = docs.sparkSession, state_dir is not None
    state_dir = state_dir or new_work_dir(spark, "dedup-state")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    source = source.withColumn("plain", normalized(F.col("text")))
    source = source.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), "plain", digest(F.col("plain")).alias("digest"))
    earlier = _stored(spark, f"{state_dir}/index")
    call = 0 if earlier is None else 1 + (earlier.agg(F.max("call")).first()[0] or 0)
    if lasting:
        source.groupBy("digest", "plain").agg(_longest().alias("best"), F.count(F.lit(1)).alias("n")).write.parquet(f"{state_dir}/texts/call={call}")
    source.drop("plain").write.parquet(f"{state_dir}/index/call={call}")
    index = spark.read.parquet(f"{state_dir}/index/call={call}")
    groups = materialize(remember(spark, state_dir), "text-groups")
    found = index.join(groups.drop("home"), "digest")
    mixed = _mixed_earlier(spark, state_dir, call, groups) if lasting else _mixed_digests(source, groups)
    if not mixed.isEmpty():
        texts = spark.read.parquet(f"{state_dir}/texts") if lasting else source.groupBy("digest", "plain").agg(_longest().alias("best"), F.count(F.lit(1)).alias("n"))
        best = texts.join(mixed, "digest", "left_semi").groupBy("digest", "plain").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        exact = source.join(best, ["digest", "plain"]).withColumn("keep_id", -F.col("best.minus_id"))
        found = found.join(mixed, "digest", "left_anti").unionByName(exact.select(*found.columns))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _mixed_digests(source: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests that different texts share, found by comparing the whole texts of each hit."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COMPARE_SPLIT)).cast("int")
    hits = groups.where("group_size > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(COMPARE_SPLIT - 1))).alias("part"))
    ends = (
        source.withColumn("part", part).join(hits, ["digest", "part"], "left_semi")
        .groupBy("digest", "part").agg(F.min("plain").alias("low"), F.max("plain").alias("high"))
        .groupBy("digest").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return materialize(ends.where("low != high").select("digest"), "mixed-digests")


def _mixed_earlier(spark: SparkSession, state_dir: str, call: int, groups: DataFrame) -> DataFrame:
    """The same over several calls: this call's texts meet the first known text of their digest.

    Texts are read only from the folders that the state names. What is found is kept, as a
    later call may bring either text again.
    """
    texts = spark.read.parquet(f"{state_dir}/texts").select("digest", "plain", "call")
    new = texts.where(F.col("call") == call)
    homes = groups.where((F.col("group_size") > 1) & (F.col("home") < call)).join(new.select("digest"), "digest", "left_semi").select("digest", F.col("home").alias("call"))
    ends = new.unionByName(texts.join(homes, ["digest", "call"], "left_semi")).groupBy("digest").agg(F.min("plain").alias("low"), F.max("plain").alias("high"))
    ends.where("low != high").select("digest").write.parquet(f"{state_dir}/mixed/call={call}")
    return spark.read.parquet(f"{state_dir}/mixed").select("digest").distinct()


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select("digest", F.col("keep_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), sha256(normalized(F.col(text_col))).alias("digest"))
    same = (rows["digest"] == kept["digest"]) & rows["id"].eqNullSafe(kept["keep_id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["digest"]).select("row.*")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-duplicate group of every row of ``documents`` and the row that stays."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumnRenamed("digest", "text_sha256")
