"""SentencePiece encoding and decoding of texts, sharing work between words with common beginnings."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.recent import RecentValues

SPACE = "▁"
# A marked word: the spaces before it and its characters. No piece reaches into the next one.
MARKED = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The same, cut further between letters and other characters. Most vocabularies allow it.
NUMBERS = r"\d_²³¹¼-¾"
LETTERS_APART = re.compile(rf"{SPACE}*(?:[^\W{NUMBERS}]+|(?:[{NUMBERS}]|[^\w{SPACE}])+)|{SPACE}+")
CACHED_WORDS = 300_000
CACHED_PAIRS = 500_000
TAIL = 3


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder:
    """Ids of marked words under a SentencePiece BPE model with byte fallback.

    The best segmentation of a word's beginning doesn't depend on what follows: it ends
    with the one piece that byte-pair merging leaves beside the piece before it. So the
    words are sorted and walked like a trie, depth first, and each keeps the forward
    states of the beginning it shares with the word before.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        packed = lambda i: i.to_bytes(4, "little")
        raw = {int(p[3:5], 16): i for i, p in enumerate(pieces) if vocabulary.is_byte(i)}
        self.bytes = {b: packed(i) for b, i in raw.items()}
        special = {i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.coded = {p: packed(i) for p, i in ids.items()}
        self.rank = {p: -vocabulary.get_score(i) for p, i in ids.items()}
        self.marked = LETTERS_APART if all(map(LETTERS_APART.fullmatch, ids)) else MARKED
        self.longer: dict[str, set[int]] = defaultdict(set)  # lengths of pieces by their last characters
        for piece in ids:
            if len(piece) > TAIL:
                self.longer[piece[-TAIL:]].add(len(piece))
        self.lengths: dict[str, list[int]] = {}
        self.words = RecentValues(CACHED_WORDS)
        self.apart: dict[tuple[str, str], bool] = {}
        self.growth: dict[str, tuple | None] = {}
        self.plain = {i: p.replace(SPACE, " ").encode() for p, i in ids.items()} | {i: bytes([b]) for b, i in raw.items()}

    def _growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """How merging builds a piece: its successive first and last parts, each with the rank that ends it.

        None if merging its characters ends with several pieces.
        """
        parts, rank, first, last = list(piece), self.rank, [], []
        while len(parts) > 1:
            best, at = min((rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == np.inf:
                return None
            if at == 0:
                first.append((parts[0], best))
            if at == len(parts) - 2:
                last.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (piece, np.inf)], [*last, (piece, np.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """True if merging ``left + right`` from single characters ends with these two pieces.

        They stay apart unless a last part of the left and a first part of the right would
        merge before either grows. Of equal merges the leftmost is first.
        """
        for piece in (left, right):
            if piece not in self.growth:
                self.growth[piece] = self._growth(piece)
        if not self.growth[left] or not self.growth[right]:
            return False
        rank = self.rank
        for a, a_ends in self.growth[left][1]:
            for b, b_ends in self.growth[right][0]:
                merge = rank.get(a + b)
                if merge is not None and merge < a_ends and merge <= b_ends:
                    return False
        return True

    def _lengths(self, tail: str) -> list[int]:
        """Lengths of the pieces that can end where ``tail`` does, the longest first."""
        within = {n for n in range(1, len(tail) + 1) if tail[-n:] in self.coded}
        return sorted(within | self.longer.get(tail, set()), reverse=True)

    def learn(self, words: set[str]) -> None:
        """Add the ids of ``words``, each once, to those remembered."""
        # last[i]: the piece that ends the first i characters; ids[i]: its id or ids
        before, last, ids = "", [""], [b""]
        coded, apart, lengths, known = self.coded, self.apart, self.lengths, self.words.known
        for word in sorted(words):
            shared, both = 0, min(len(before), len(word))
            while shared < both and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                tail = word[end - TAIL : end] if end > TAIL else word[:end]
                if (possible := lengths.get(tail)) is None:
                    possible = lengths[tail] = self._lengths(tail)
                for length in possible:
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if length > TAIL and piece not in coded:
                        continue
                    pair = last[start], piece
                    if (fits := apart.get(pair)) is None:
                        fits = apart[pair] = self._stay_apart(*pair) if start else self._growth(piece) is not None
                    if fits:
                        last.append(piece)
                        ids.append(coded[piece])
                        break
                else:  # a character outside the vocabulary is written as bytes
                    last.append(word[end - 1])
                    ids.append(b"".join(self.bytes[b] for b in word[end - 1].encode("utf-8", "replace")))
            before, at, found = word, len(word), []
            while at:
                found.append(ids[at])
                at -= len(last[at])
            known[word] = b"".join(reversed(found))

    def encode(self, texts: list[str]) -> list[bytes]:
        marked = [self.marked.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.apart) + len(self.lengths) > CACHED_PAIRS:
            self.apart.clear()
            self.lengths.clear()
        self.learn(self.words.missing({w for words in marked for w in words}))
        return [b"".join(map(self.words.known.__getitem__, words)) for words in marked]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.plain.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _model(model_file: str | None) -> bytes:
    with open(model_file or default_model(), "rb") as file:
        return file.read()


def piece_ids(text: Column, model_file: str | None = None) -> Column:
    """A text column's piece ids as packed little-endian unsigned 32-bit integers.

    Null and empty texts have none. Fits models without normalization whose pieces never
    cross from a word to the next space.
    """
    model = _model(model_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        filled, coded = texts.fillna("").tolist(), []
        for at in range(0, len(filled), 1000):
            coded += coder(model).encode(filled[at : at + 1000])
        return pd.Series(coded, dtype=object)

    return encode(text)


def piece_text(ids: Column, model_file: str | None = None) -> Column:
    """The text that packed piece ids stand for; null for null."""
    model = _model(model_file)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else coder(model).decode(p) for p in packed], dtype=object)

    return decode(ids)


def piece_round_trip(text: Column, model_file: str | None = None) -> Column:
    """``(ids, same)`` of a text column: its piece ids, and whether they decode to it again.

    Both come from one call, as Spark would otherwise encode once for each.
    """
    model = _model(model_file)

    @F.pandas_udf("ids binary, same boolean")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        filled, coded = texts.fillna("").tolist(), []
        for at in range(0, len(filled), 1000):
            coded += coder(model).encode(filled[at : at + 1000])
        return pd.DataFrame({"ids": coded, "same": [coder(model).decode(ids) == t for ids, t in zip(coded, filled, strict=True)]})

    return there_and_back(text)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents``, and whether they decode to the text again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = docs.select("doc_id", piece_round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_pieces"), F.crc32("coded.ids").alias("ids_crc32"), F.col("coded.same").alias("round_trip")
    )
