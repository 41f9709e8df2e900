"""Removal of long word passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import materialize

WINDOW_WORDS = 35
# Words in the pieces of which the one with the smallest hash, the minimiser, names a window's bucket.
PIECE_WORDS = 4
# Windows of a long text are hashed in blocks of this many; a place within a block takes 17 bits.
BLOCK = 1 << 17
CACHED_WORDS = 400_000
# A bucket with more different strings than this is split by the windows themselves.
CROWDED = 5_000


class WordHashes(dict):
    """64-bit hashes by word, remembered for the words seen most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def super_kmers(words: list[bytes], hashes: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share a minimiser: minimiser, first window, windows.

    The minimiser is the piece of ``PIECE_WORDS`` words with the smallest hash, the leftmost if it
    repeats. A run ends where another occurrence takes over, so equal windows always have
    equal minimisers, and a piece that occurs twice names two runs.
    """
    n = len(words) - window + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(PIECE_WORDS, window)
    piece = h[: len(h) - size + 1].copy()
    for i in range(1, size):
        piece *= np.uint64(0x9E3779B97F4A7C15)
        piece += h[i : len(h) - size + 1 + i]
    piece ^= piece >> np.uint64(31)
    piece *= np.uint64(0xBF58476D1CE4E5B9)
    span, parts = window - size + 1, []
    for at in range(0, n, BLOCK):
        own = piece[at : min(at + BLOCK, n) + span - 1] >> np.uint64(18) << np.uint64(18)
        own = own | np.arange(len(own), dtype=np.uint64)
        width = 1
        while width < span:  # the smallest of each ``span`` neighbours, by doubling
            step = min(width, span - width)
            own = np.minimum(own[: len(own) - step], own[step:])
            width += step
        first = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
        parts.append(((own[first] >> np.uint64(18)).astype(np.int64), first + at, np.diff(np.append(first, len(own)))))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def repeated_windows(group: pd.DataFrame, window: int) -> list[np.ndarray]:
    """For each packed string of whole buckets, which of its windows occur more than once.

    ``group`` has ``packed`` strings and how often each occurs. All windows are sorted, so
    equal ones lie side by side and are counted exactly.
    """
    windows, owner, place = [], [], []
    for i, packed in enumerate(group["packed"]):
        words = packed.split(b" ")
        for j in range(len(words) - window + 1):
            windows.append(b" ".join(words[j : j + window]))
            owner.append(i)
            place.append(j)
    order = sorted(range(len(windows)), key=windows.__getitem__)
    times = group["times"].to_numpy()
    flags: list[list[int]] = [[] for _ in range(len(group))]
    start = 0
    for end in range(1, len(order) + 1):
        if end == len(order) or windows[order[end]] != windows[order[start]]:
            if end - start > 1 or times[owner[order[start]]] > 1:
                for k in order[start:end]:
                    flags[owner[k]].append(place[k])
            start = end
    return [np.sort(np.array(f, dtype=np.int64)) for f in flags]


def covered(places: np.ndarray, window: int) -> list[int]:
    """Word ranges that windows starting at the sorted ``places`` cover, as start, end, start, end ..."""
    if not len(places):
        return []
    gaps = np.flatnonzero(np.diff(places) > window)
    starts, ends = places[np.append(0, gaps + 1)], places[np.append(gaps, len(places) - 1)] + window
    return np.stack([starts, ends], axis=1).ravel().tolist()


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``docs`` as ``row``, with ``n_words``, ``n_removed`` and the ``kept`` text.

    Every word is removed that lies in a run of ``window`` words which also starts anywhere
    else, in the same text or another; the first copy goes as well. Words are separated by
    ASCII white space and compared exactly; ``kept`` joins those left by one space. Null
    texts have no words. Repeated rows are copies of each other. An empty table gives none.

    Consecutive windows that share a minimiser form one string. Minimisers seen once in the
    corpus can hold no repeat, so only the other strings travel, each with the hash of its
    minimiser as its bucket. Identical strings are counted before the shuffle, and a bucket
    of very many different ones is split by its windows' digests.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    # Texts are told apart by two hashes of the text and one of all other columns.
    others = [c for c in docs.columns if c != text_col]
    rows = rows.select("row", "text", F.xxhash64("text", *(F.col("row")[c] for c in others)).alias("id"), F.hash("text").alias("mark"))

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            parts = [super_kmers((t or "").encode("utf-8", "surrogatepass").split(), hashes, window) for t in batch["text"]]
            sizes = [len(p[0]) for p in parts]
            low, first, count = (np.concatenate(p) for p in zip(*parts, strict=True))
            yield pd.DataFrame({"id": np.repeat(batch["id"], sizes), "mark": np.repeat(batch["mark"], sizes), "minimiser": low, "first": first, "windows": count})

    runs = materialize(rows.select("id", "mark", "text").mapInPandas(list_runs, "id long, mark int, minimiser long, first int, windows int"), "runs")
    # Written first, so that the join below can split a minimiser with very many runs.
    common = materialize(runs.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("minimiser"), "common-minimisers")
    wanted = runs.join(common, "minimiser").groupBy("id", "mark").agg(
        F.collect_set(F.struct("first", "windows", "minimiser")).alias("runs")
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, mark, text, own in zip(batch["id"], batch["mark"], batch["text"], batch["runs"], strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                for run in own:
                    packed = b" ".join(words[run["first"] : run["first"] + run["windows"] + window - 1])
                    found.append((key, mark, run["first"], run["minimiser"], packed, xxhash.xxh3_128_digest(packed)))
            yield pd.DataFrame(found, columns=["id", "mark", "first", "minimiser", "packed", "digest"])

    texts = rows.select("id", "mark", "text").where("text is not null")
    strings = materialize(
        texts.join(wanted, ["id", "mark"]).mapInPandas(pack, "id long, mark int, first int, minimiser long, packed binary, digest binary"), "strings"
    )
    spans = strings.select("id", "mark", "first", "digest").join(_repeated_spans(strings, window, crowded), "digest")
    spans = spans.groupBy("id", "mark").agg(F.collect_set(F.struct("first", "spans")).alias("found"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, found, strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if own is not None and len(own):
                gone = np.zeros(n + 1, dtype=np.int64)
                for part in own:
                    ends = np.asarray(part["spans"]) + part["first"]
                    np.add.at(gone, ends[::2], 1)
                    np.add.at(gone, ends[1::2], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:n]) == 0)]
            out.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return rows.join(spans, ["id", "mark"], "left").select("row", keep("text", "found").alias("k")).select("row", "k.*")


def _repeated_spans(strings: DataFrame, window: int, crowded: int) -> DataFrame:
    """``(digest, spans)``: the word ranges of each packed string that repeated windows cover."""
    counts = materialize(strings.groupBy("minimiser", "digest").agg(F.count(F.lit(1)).alias("times"), F.first("packed").alias("packed")), "string-counts")
    sizes = counts.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"), F.max("times").alias("most")).where("n > 1 or most > 1")
    sizes = materialize(sizes, "bucket-sizes")

    def count_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            # The last bucket of a batch may go on in the next.
            last = batch["minimiser"] == batch["minimiser"].iloc[-1]
            if last.all():
                held.append(batch)
                continue
            yield flag(pd.concat([*held, batch[~last]], ignore_index=True))
            held = [batch[last]]
        if held:
            yield flag(pd.concat(held, ignore_index=True))

    def flag(group: pd.DataFrame) -> pd.DataFrame:
        spans = [covered(places, window) for places in repeated_windows(group, window)]
        out = pd.DataFrame({"digest": group["digest"], "spans": spans})
        return out[[bool(s) for s in spans]]

    def open_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for digest, times, packed in zip(batch["digest"], batch["times"], batch["packed"], strict=True):
                words = packed.split(b" ")
                found += ((digest, times, j, hashlib.sha256(b" ".join(words[j : j + window])).digest()) for j in range(len(words) - window + 1))
            yield pd.DataFrame(found, columns=["digest", "times", "place", "content"])

    shared = counts.join(sizes.where(F.col("n") <= crowded).select("minimiser"), "minimiser")
    sorted_buckets = shared.repartition("minimiser").sortWithinPartitions("minimiser").mapInPandas(count_sorted, "digest binary, spans array<int>")
    single = counts.join(sizes.where(F.col("n") > crowded).select("minimiser"), "minimiser").mapInPandas(
        open_windows, "digest binary, times long, place int, content binary"
    )
    twice = single.groupBy("content").agg(F.sum("times").alias("n")).where("n > 1").select("content")
    places = single.join(twice, "content").select("digest", F.array("place", F.col("place") + window).alias("spans"))
    split_buckets = places.groupBy("digest").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return sorted_buckets.unionByName(split_buckets)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every row of ``documents`` repeats elsewhere, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
