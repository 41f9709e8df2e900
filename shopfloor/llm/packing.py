"""Tokenization of documents and best-fit packing of their tokens into training sequences."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.recent import RecentValues
from shopfloor.session import materialize

MAX_TOKENS = 4096
END_ID = 1
CACHED_WORDS = 400_000
MARKS = string.punctuation.encode()
# Pieces packed together. A block fills its sequences by itself, so memory is bounded.
BLOCK_PIECES = 8_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Token ids of whole texts, remembering the ids of words seen before.

    Fits tokenizers that never join characters across ASCII white space, ignore case and
    the white space itself and mark the last token of a word with ``</w>``, so a text's ids are those of its words in a row. Ids are
    held as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = RecentValues(CACHED_WORDS)
        self.letters = RecentValues(CACHED_WORDS)  # words of letters alone
        self.is_letter = lru_cache(maxsize=None)(self._is_letter)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _is_letter(self, character: str) -> bool:
        """Whether a mark behind the character starts a new token; some letters are normalized to a letter and a mark."""
        return self._ids(character + ",") == self._ids(character) + self._ids(",")

    def _learn(self, words: set[bytes]) -> None:
        # A word of letters and the marks behind it are separate tokens, so each is encoded once.
        # Any other character may share a token with the marks, so such words are encoded whole.
        parts = {w: (core := w.rstrip(MARKS), w[len(core) :]) for w in words}
        new = self.letters.missing({core for core, _ in parts.values()})
        plain = {core: text for core in new if (text := core.decode("utf-8", "replace")).isalpha() and (text.isascii() or all(map(self.is_letter, text)))}
        self._learn_letters(list(plain), list(plain.values()))
        known, letters = self.words.known, self.letters.known
        split = {w: pair for w, pair in parts.items() if pair[0] in letters}
        rest = [w for w in {marks for _, marks in split.values()} | (words - split.keys()) if w not in known]
        for w, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in rest], add_special_tokens=False), strict=True):
            known[w] = np.array(found.ids, dtype="<u4").tobytes()
        for w, (core, marks) in split.items():
            known[w] = letters[core] + known[marks]

    def _learn_letters(self, words: list[bytes], texts: list[str]) -> None:
        """Encode words of letters alone together; each ends at the next token that ends a word."""
        for at in range(0, len(words), 20_000):
            own = words[at : at + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(texts[at : at + 20_000])], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(own):  # else some letter changed into several characters
                packed = ids.tobytes()
                self.letters.learn((w, packed[a:b]) for w, a, b in zip(own, [0, *ends], ends, strict=False))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        self._learn(self.words.missing({w for own in words for w in own}))
        return [b"".join(map(self.words.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """One per worker process, so that words stay known from batch to batch."""
    return WordIds(tokenizer_json)


def token_ids(text: Column, tokenizer_file: str | None = None, end_id: int | None = END_ID) -> Column:
    """A text column's token ids as packed little-endian unsigned 32-bit integers.

    ``end_id`` is appended to each text, also to null and empty ones. The tokenizer file
    is read here, once, and travels with the tasks.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        coded, all_texts = [], texts.tolist()
        for at in range(0, len(all_texts), 1000):
            coded += word_ids(tokenizer_json).encode(all_texts[at : at + 1000])
        return pd.Series([ids + end for ids in coded], dtype=object)

    return encode(text)


def token_pieces(docs: DataFrame, text_col: str = "text", max_tokens: int = MAX_TOKENS, tokenizer_file: str | None = None) -> DataFrame:
    """The documents' tokens cut into pieces of at most ``max_tokens``.

    Columns: ``row`` (all columns of ``docs`` but the text), ``piece`` (from 0), ``start``
    and ``length`` in tokens, and ``ids``. Only documents that are longer are cut, and only
    their last piece is shorter.
    """
    others = [c for c in docs.columns if c != text_col]
    coded = docs.select(F.struct(*others).alias("row"), token_ids(F.col(text_col), tokenizer_file).alias("all_ids"))
    count = F.octet_length("all_ids") / 4
    cut = coded.select("row", "all_ids", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(count / max_tokens), F.lit(1)).cast("int") - 1)).alias("piece"))
    ids = F.substring("all_ids", F.col("piece") * (4 * max_tokens) + 1, F.lit(4 * max_tokens))
    start = F.col("piece").cast("long") * max_tokens
    return cut.select("row", "piece", start.alias("start"), ids.alias("ids")).withColumn(
        "length", (F.octet_length("ids") / 4).cast("long")
    )


def best_fit(sizes: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Vector best-fit decreasing: the bin of each item and its offset in the first dimension.

    ``sizes`` has a row per item and a column per capacity. Items are placed from the
    largest first size down, each into the open bin that can take it in every dimension
    and, in shares of the capacity, leaves the smallest weighted norm of residuals
    (``norm``) or has the largest weighted dot-product with the item (``dot``). Ties go to the oldest bin.
    """
    item = sizes / capacity
    scale = np.sqrt(weights)[:, None]
    bins, offsets = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    left = np.empty((len(capacity), 256))  # residual sizes of open bins, exact integers
    numbers = np.empty(256, dtype=np.int64)
    n_open = n_bins = 0
    least = sizes.min(axis=0) if len(sizes) else 0
    for k, i in enumerate(np.argsort(-sizes[:, 0], kind="stable")):
        size = sizes[i]
        if k % 256 == 0 and n_open:  # forget bins that can take nothing more
            stays = (left[:, :n_open] >= least[:, None]).all(axis=0)
            n_open = int(stays.sum())
            left[:, :n_open], numbers[:n_open] = left[:, : len(stays)][:, stays], numbers[: len(stays)][stays]
        room = left[:, :n_open] - size[:, None]
        fits = np.flatnonzero((room >= 0).all(axis=0))
        if len(fits):
            if rule == "norm":
                share = room[:, fits] / capacity[:, None] * scale
                at = fits[np.argmin((share * share).sum(axis=0))]
            else:
                at = fits[np.argmax((weights * item[i] / capacity) @ left[:, fits])]
        else:
            if n_open == left.shape[1]:
                left, numbers = np.concatenate([left, np.empty_like(left)], axis=1), np.concatenate([numbers, np.empty_like(numbers)])
            at, n_open, n_bins = n_open, n_open + 1, n_bins + 1
            left[:, at], numbers[at] = capacity, n_bins - 1
        bins[i], offsets[i] = numbers[at], capacity[0] - left[0, at]
        left[:, at] -= size
    return bins, offsets


def pack(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: Sequence[float] = (1.0, 0.001, 0.001),
    rule: str = "norm",
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is packed.

    ``pieces`` has ``length`` (1 to ``max_tokens``) and any other columns. A sequence
    holds at most ``max_tokens`` tokens, ``max_documents`` pieces and ``max_attention``
    attention cost (the sum of squared lengths); the last two default to values that never
    bind. Pieces are spread at random and packed in blocks of ``block_pieces``, each on its
    own, so neither memory nor time per piece grows with the table. A piece too costly for
    an empty sequence raises an error. No pieces give no rows. Columns that ``pieces`` has
    under the names of the two new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], dtype=float)
    share = np.array(weights, dtype=float)

    def place(held: list[pd.DataFrame], first: int) -> tuple[Iterator[pd.DataFrame], int]:
        length = np.concatenate([b["length"].to_numpy(dtype=float) for b in held])
        sizes = np.stack([length, np.ones_like(length), length**2], axis=1)
        if (sizes > capacity).any():
            raise ValueError("a piece exceeds the capacity of an empty sequence")
        bins, offsets = best_fit(sizes, capacity, share, rule)
        ends = np.cumsum([len(b) for b in held]).tolist()
        placed = (b.assign(sequence_id=first + bins[e - len(b) : e], offset=offsets[e - len(b) : e]) for b, e in zip(held, ends, strict=True))
        return placed, first + int(bins.max()) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first, held = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block_pieces:
                placed, first = place(held, first)
                yield from placed
                held = []
        if sum(map(len, held)):
            yield from place(held, first)[0]

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    spread = pieces.repartition(F.xxhash64(*(c for c, kind in pieces.dtypes if kind in ("bigint", "int"))))
    return spread.mapInPandas(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and place of every piece of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = token_pieces(docs).select("row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(pieces, "pieces"))
