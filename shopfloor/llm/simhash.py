"""Near-duplicate texts by SimHash fingerprints, found through shared bit blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.graph import connected_components
from shopfloor.session import materialize, session_settings

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Above this many fingerprints in one block, links go over middle values instead of pairs.
DENSE_ROWS = 2_000
# Whole texts go to Python in small batches, which each task holds in memory several times.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    Words are separated by ASCII white space and compared without the case of A-Z. A bit
    is set if more than half of the shingles' XXH64 hashes set it; repeated shingles count
    each time. A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):  # bounds the unpacked bits of a long text
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, see ``simhash``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits are cut into twice ``max_bits`` blocks (two at least). At most
    ``max_bits`` of them can differ, so the others agree, and each mask covers one choice
    of that many blocks.
    """
    n = max(2, 2 * max_bits)
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:], strict=False)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(chosen)) for chosen in combinations(blocks, n - max_bits)]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, dense_rows: int = DENSE_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values in ``fingerprint``. Each is copied once per mask and
    joined on the masked bits, and the pair's distance is checked inside the join. Where
    more than ``dense_rows`` fingerprints share a block, the pairs would grow with the
    square of their number, so those are linked by ``_linked_by_flips`` instead. Every
    edge joins values within ``max_bits`` bits, and any two such values are connected.
    """
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)))
    side = materialize(prints.select("fingerprint", F.posexplode(keys).alias("mask", "bits")), "bit-blocks")
    dense = materialize(
        side.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > dense_rows).select("mask", "bits"),
        "dense-blocks",
    )
    crowded = side.join(dense, ["mask", "bits"], "left_semi").select("fingerprint").distinct()
    sparse = side.join(dense, ["mask", "bits"], "left_anti")
    a, b = sparse.alias("a"), sparse.alias("b")
    near = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (
        F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    )
    same_block = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits"))
    pairs = a.join(b, same_block & near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return pairs.unionByName(_linked_by_flips(crowded, max_bits)).distinct()


def _linked_by_flips(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges that connect fingerprints within ``max_bits`` bits, in rows linear in their number.

    Two values are that close exactly if some middle value lies within half of
    ``max_bits`` (rounded down) of one and within the rest of the other. Each value
    visits all middles around it, and every visitor is linked to the smallest near one.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    flips = [(signed(sum(1 << i for i in bits)), n <= near) for n in range(far + 1) for bits in combinations(range(64), n)]
    flips = prints.sparkSession.createDataFrame(flips, "flip long, near boolean")
    visits = prints.join(F.broadcast(flips)).select(
        "fingerprint", "near", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    hubs = visits.where("near").groupBy("middle").agg(F.min("fingerprint").alias("hub"))
    return visits.join(hubs, "middle").where("fingerprint != hub").select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    dense_rows: int = DENSE_ROWS,
) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. ``fingerprint`` is written as
    16 hex digits. Null texts count as empty, and all texts without words share
    fingerprint zero. Equal fingerprints are joined once, whatever the number of copies.
    Rows with a null id are in no group of their own making: they get the smallest id of
    their group, null if there is none. An empty table gives no rows.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"))
    prints = materialize(prints, "fingerprints")
    return prints.join(_fingerprint_groups(prints, max_bits, dense_rows), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _fingerprint_groups(prints: DataFrame, max_bits: int, dense_rows: int) -> DataFrame:
    """``(fingerprint, component, component_id)``: one fingerprint of its group, and the group's smallest id."""
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = connected_components(close_fingerprints(firsts.select("fingerprint"), max_bits, dense_rows))
    linked = materialize(linked.withColumnRenamed("node", "fingerprint").join(firsts, "fingerprint"), "fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Most fingerprints have no link; they stay out of the join by component.
    alone = firsts.join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("fingerprint").alias("component"), F.col("first_id").alias("component_id"))
    return alone.unionByName(linked.join(smallest, "component").select("fingerprint", "component", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all columns: the one with the smallest id.

    A null id comes last; of rows with the same id one text stays. Rows that repeat both
    the id and the text of the one that stays remain as well.
    """
    text = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    prints = docs.select(F.col(id_col).alias("doc_id"), text.alias("digest"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"))
    with session_settings(docs.sparkSession, TEXT_BATCHES):
        prints = materialize(prints, "fingerprints")
    groups = _fingerprint_groups(prints, max_bits, DENSE_ROWS).select("fingerprint", "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    # Copies of one fingerprint are settled first, so no large group meets in the join.
    best = prints.groupBy("fingerprint").agg(first.alias("first")).join(groups, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    kept = best.select(F.col("first.doc_id").alias("other_id"), F.col("first.digest").alias("other_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("digest") == F.col("other_digest"))
    # Rows that go are mostly few. Written, their size is known, and if it is small the texts aren't shuffled.
    gone = materialize(prints.select("doc_id", "digest").distinct().join(kept, same, "left_anti"), "near-copies")
    gone = gone.select(F.col("doc_id").alias("other_id"), F.col("digest").alias("other_digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), text.alias("digest"))
    return rows.join(gone, same, "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
