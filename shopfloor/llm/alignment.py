"""Alignment of two tokenizers' ids over the same texts, and how often ids are linked."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.recent import RecentValues
from shopfloor.session import new_work_dir

SPACE = "▁"
# A text is cut before every space that follows other than white space and isn't its last character.
STRETCH = re.compile(r"(?s:.)[^ ]*(?:(?:(?<=\s) | \Z)[^ ]*)*")
CACHED_STRETCHES = 250_000
STRETCHES_AT_ONCE = 2_000
# Rows aligned and handed on together, fewer if their texts are long.
ROWS_AT_ONCE = 500
CHARACTERS_AT_ONCE = 4_000_000
# The most frequent id pairs, whose counts are sent to all tasks; the rest are joined by a shuffle.
COMMON_PAIRS = 200_000


def default_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for the
    characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """Ids of tokenizer A (byte-level BPE) and B (SentencePiece with byte fallback) side by side.

    Both split a text before a space between words, so each stretch of text up to there is
    aligned once and remembered. Its value is ``(number of A ids, groups, links)``, or None
    if one of the tokenizers doesn't give its bytes back.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        self.bytes_a = {i: bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode() for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = {
            i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        }
        self.size_a, self.size_b = (np.array([len(own.get(i, b"")) for i in range(max(own) + 1)]) for own in (self.bytes_a, self.bytes_b))
        whole = any(SPACE in p.lstrip(SPACE) for p in pieces)  # a piece reaches into the next word
        self.stretches = (lambda text: [text]) if whole else STRETCH.findall
        self.seen = RecentValues(CACHED_STRETCHES)

    def _align(self, text: str) -> tuple[dict[int, int], dict[int, int], list[int], list[str], list[int]] | None:
        """Index after each token by the byte offset where it ends, for A and B; common ends; groups; links."""
        ids_a, ids_b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        plain = text.encode("utf-8", "replace")
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != plain or b"".join(map(self.bytes_b.__getitem__, ids_b)) != plain:
            return None
        ends_a, ends_b = self.size_a[ids_a].cumsum().tolist(), self.size_b[ids_b].cumsum().tolist()
        at_a, at_b = dict(zip(ends_a, range(1, len(ends_a) + 1), strict=True)), dict(zip(ends_b, range(1, len(ends_b) + 1), strict=True))
        common = sorted(at_a.keys() & at_b.keys())
        groups, links, i, j, n_pieces = [], [], 0, 0, len(self.size_b)
        for end in common:
            next_i, next_j = at_a[end], at_b[end]
            if next_i - i == 1 and next_j - j == 1:
                groups.append(f"{ids_a[i]}|{ids_b[j]}")
                links.append(ids_a[i] * n_pieces + ids_b[j])
            else:
                groups.append(f"{','.join(map(str, ids_a[i:next_i]))}|{','.join(map(str, ids_b[j:next_j]))}")
                x, y = i, j  # step through both until they end together
                links.append(ids_a[x] * n_pieces + ids_b[y])
                while x + 1 < next_i or y + 1 < next_j:
                    if ends_a[x] < ends_b[y]:
                        x += 1
                    else:
                        y += 1
                    links.append(ids_a[x] * n_pieces + ids_b[y])
            i, j = next_i, next_j
        return at_a, at_b, common, groups, links

    def _learn(self, stretches: Sequence[str]) -> None:
        aligned = self._align("".join(stretches))
        if aligned is None:
            if len(stretches) == 1:
                self.seen.learn([(stretches[0], None)])
            else:
                half = len(stretches) // 2
                self._learn(stretches[:half])
                self._learn(stretches[half:])
            return
        at_a, at_b, common, groups, links = aligned
        packed, number = np.array(links, dtype="<i8").tobytes(), dict(zip(common, range(1, len(common) + 1), strict=True))
        end = group = n_a = link = 0
        found = []
        for stretch in stretches:
            end += len(stretch) if stretch.isascii() else len(stretch.encode("utf-8", "replace"))
            next_group, next_a = number[end], at_a[end]
            next_link = next_a + at_b[end] - next_group  # a group of m A and n B tokens has m + n - 1 links
            found.append((stretch, (next_a - n_a, ";".join(groups[group:next_group]), packed[8 * link : 8 * next_link])))
            group, n_a, link = next_group, next_a, next_link
        self.seen.learn(found)

    def align(self, texts: list[str | None]) -> list[tuple[int, str, np.ndarray]]:
        """``(number of A ids, groups, links)`` of each text; a link is ``A id * size of B + B id``."""
        cut = [self.stretches(" " + text) if text else [] for text in texts]
        new = self.seen.missing({s for own in cut for s in own})
        # Stretches that end in white space would run into the next one.
        loose = [s for s in new if s[-1].isspace()]
        firm = list(new.difference(loose))
        for at in range(0, len(firm), STRETCHES_AT_ONCE):
            self._learn(firm[at : at + STRETCHES_AT_ONCE])
        for stretch in loose:
            self._learn([stretch])
        out = []
        for own in cut:
            found = [self.seen.known[s] for s in own]
            if not found or None in found:
                out.append((0, "", np.empty(0, dtype="<i8")))
            else:
                n_a, groups, links = zip(*found, strict=True)
                out.append((sum(n_a), ";".join(groups), np.frombuffer(b"".join(links), dtype="<i8")))
        return out


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, model: bytes) -> TokenAligner:
    """One per worker process, so that stretches stay known from batch to batch."""
    return TokenAligner(tokenizer_json, model)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for at, length in enumerate(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()):
        if at - start == ROWS_AT_ONCE or at > start and size + length > CHARACTERS_AT_ONCE:
            yield batch.slice(start, at - start)
            start, size = at, 0
        size += length
    if batch.num_rows:
        yield batch.slice(start)


def align_tokens(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Each text's ids under a byte-level tokenizer A and a SentencePiece model B, side by side.

    Both encode a space and the text. Byte offsets at which tokens of both end cut the ids
    into groups, and an A and a B token are linked if they share a byte. Columns: ``row``
    (all columns of ``docs`` but the text), ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``), ``pairs`` (the different linked pairs, as ``A id *
    size of B + B id``) and ``times`` (how often the text links each). Null and empty texts,
    and those that one of the tokenizers doesn't give back byte by byte, have no tokens:
    zeros, an empty string and empty arrays. Strings of special tokens are plain text.
    """
    default_a, default_b = default_files()
    with open(tokenizer_file or default_a, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(model_file or default_b, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = aligner(tokenizer_json, model).align(part.column(1).to_pylist())
                pairs, times = zip(*(np.unique(links, return_counts=True) for _, _, links in found), strict=True)
                n_a, n_links = np.array([n for n, _, _ in found]), np.array([len(links) for _, _, links in found])
                n_groups = np.array([groups.count("|") for _, groups, _ in found])
                ends = np.cumsum([0, *map(len, pairs)]).astype("int32")
                # Two cuts of one stretch of bytes overlap once for each token, less once for each common end.
                columns = [part.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_links + n_groups - n_a, n_groups, n_links))]
                columns.append(pa.array([groups for _, groups, _ in found], pa.string()))
                columns += [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), kind)) for v, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    source = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).cast("string").alias("text"))
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    arrays = [T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([source.schema["row"], *counts, T.StructField("groups", T.StringType()), *arrays])
    names = schema.names
    return source.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``(pair, documents, best)``: in how many rows a pair is linked, and whether its A id has no pair in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = _kept(counts.withColumn("a", F.floor(F.col("pair") / size_b)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return _kept(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pairs")


def _kept(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def link_totals(aligned: DataFrame, pairs: DataFrame, key: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``(key, n_best, count_sum)`` over the links of each row of ``aligned`` that has any.

    ``n_best`` counts links whose pair is its A id's most frequent, and ``count_sum`` adds up
    their pairs' documents. Few pairs make up most links: those are looked up in a broadcast
    table of ``common_pairs`` rows, and only links of the others are shuffled.
    """
    common = _kept(pairs.orderBy(F.desc("documents"), "pair").limit(common_pairs), "common-pairs")
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    often = links.join(F.broadcast(common), "pair").groupBy(key).agg(*sums)
    known = F.broadcast(common.select("pair"))
    seldom = links.join(known, "pair", "left_anti").join(pairs.join(known, "pair", "left_anti"), "pair").groupBy(key).agg(*sums)
    return often.unionByName(seldom).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in every row of ``documents``.

    ``n_best`` and ``count_sum`` compare a document's links with those of all documents.
    """
    from sentencepiece import SentencePieceProcessor

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    # Rows are numbered as they are written, as ids may repeat or be null.
    aligned = _kept(
        align_tokens(docs).select(F.monotonically_increasing_id().alias("number"), "row.doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"),
        "aligned",
    )
    size_b = SentencePieceProcessor(model_file=default_files()[1]).get_piece_size()
    totals = link_totals(aligned, pair_counts(aligned, size_b), "number")
    return aligned.drop("pairs", "times").join(totals, "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256",
    )
