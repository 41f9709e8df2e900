"""Languages of texts and of the spans within mixed-language texts."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.samples import WORD, labelled_sample, lower_words

# Texts of each language that the model is fitted on, at most (about).
SAMPLE_PER_LANGUAGE = 1_500
CACHED_WORDS = 300_000
# What a change of language within a text costs, and the most one word can say, in nats.
SWITCH = 12.0
WORD_LIMIT = 6.0
# What a word costs in a language that isn't written in its script.
RULED_OUT = 1_000.0
UNKNOWN = "und"

# Scripts by the code points of their letters; anything else counts as "other".
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF), ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F),
    ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)


def script_of(word: str) -> str:
    """The script of a word's first letter."""
    at = ord(word[0])
    return next((name for name, low, high in SCRIPTS if low <= at <= high), "other")


def grams(word: str) -> list[str]:
    """The word itself and its overlapping three-letter pieces, with its ends marked."""
    marked = f"^{word}$"
    return [marked, *(marked[i : i + 3] for i in range(len(marked) - 2))]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of word pieces by language, and the scripts each language is written in."""

    languages: list[str]
    grams: dict[str, int]
    weights: np.ndarray
    scripts: dict[str, np.ndarray]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def fit(docs: DataFrame, label: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the values of ``label`` from the texts that carry one; null labels are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                found: Counter[tuple[str, str]] = Counter()
                for word, n in Counter(w for t in texts for w in set(lower_words(t))).items():
                    found["script", script_of(word)] += n
                    found.update(dict.fromkeys((("gram", g) for g in grams(word)), 0))
                    for g in grams(word):
                        found["gram", g] += n
                yield pd.DataFrame([(label, kind, item, n) for (kind, item), n in found.items()], columns=["label", "kind", "item", "n"])

    sample = labelled_sample(docs, None, label, per_language)
    counts = sample.mapInPandas(count, "label string, kind string, item string, n long").groupBy("label", "kind", "item").agg(F.sum("n").alias("n"))
    seen = counts.where("n > 2 or kind = 'script'").toPandas().sort_values(["item", "label"])
    languages = sorted(seen["label"].unique())
    column = {name: i for i, name in enumerate(languages)}
    pieces = seen[seen["kind"] == "gram"]
    index = {g: i for i, g in enumerate(pieces["item"].unique())}
    table = np.zeros((len(index) + 1, len(languages)))  # the last row is for pieces never seen
    np.add.at(table, (pieces["item"].map(index).to_numpy(int), pieces["label"].map(column).to_numpy(int)), pieces["n"].to_numpy(float))
    weights = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    weights[-1] = 0
    scripts = {}
    for script, rows in seen[seen["kind"] == "script"].groupby("item"):
        share = np.zeros(len(languages))
        share[rows["label"].map(column).to_numpy(int)] = rows["n"].to_numpy(float)
        scripts[script] = share
    total = sum(scripts.values()) if scripts else 1
    return LanguageModel(languages, index, weights, {k: v >= 0.01 * np.maximum(total, 1) for k, v in scripts.items()})


class WordScorer:
    """Log-probabilities of each language for a word, by row of a table that grows with new words."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.empty((1024, len(model.languages)))
        self.again = np.zeros(1024, dtype=bool)  # words met more than once
        # What a script adds to each language's score; only scripts that rule some out are here.
        self.open = np.zeros(len(model.languages))
        self.barriers = {k: np.where(v, 0.0, -RULED_OUT) for k, v in model.scripts.items() if v.any() and not v.all()}

    def _learn(self, words: list[str]) -> None:
        """Add the scores of ``words``, each once, in one go."""
        index, last, at = self.model.grams, len(self.model.weights) - 1, len(self.rows)
        pieces = [index.get(g, last) for w in words for g in grams(w)]
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])  # a word has one piece more than letters
        score = np.add.reduceat(self.model.weights[pieces], starts, axis=0)
        # The script narrows the languages: the others can't win the word.
        barrier = np.array([self.barriers.get(script_of(w), self.open) for w in words]) if self.barriers else 0.0
        score = np.maximum(score - (score + barrier).max(axis=1, keepdims=True), -WORD_LIMIT) + barrier
        while at + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
            self.again = np.concatenate([self.again, np.zeros_like(self.again)])
        self.table[at : at + len(words)] = score - np.log(np.exp(score).sum(axis=1, keepdims=True))
        self.rows.update(zip(words, range(at, at + len(words)), strict=True))

    def scores(self, words: list[str]) -> np.ndarray:
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        n = len(self.rows)
        if new := [w for w in dict.fromkeys(words) if w not in self.rows]:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), dtype=np.int64, count=len(words))
        self.again[rows[rows < n]] = True
        return self.table[rows]

    def _forget(self) -> None:
        """Drop words met only once; of too many others, keep those known longest."""
        kept = np.flatnonzero(self.again[: len(self.rows)])[: CACHED_WORDS // 2]
        words = list(self.rows)
        self.rows = {words[i]: at for at, i in enumerate(kept.tolist())}
        self.table[: len(kept)] = self.table[kept]
        self.again[:] = False


SCORERS: dict[str, WordScorer] = {}


def word_scorer(model: LanguageModel) -> WordScorer:
    """One per worker process and model, so that words stay known from task to task."""
    if model.name not in SCORERS:
        SCORERS.clear()
        SCORERS[model.name] = WordScorer(model)
    return SCORERS[model.name]


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word with the highest total score, less ``switch`` per change.

    One language for the whole text is best if no run of words gains more than one change
    costs by leaving it; only other texts need the full Viterbi recursion.
    """
    n, k = scores.shape
    whole = int(scores.sum(axis=0).argmax())
    gain = np.concatenate([[0.0], np.cumsum((scores - scores[:, whole : whole + 1]).max(axis=1))])
    drift = np.concatenate([[0.0], np.cumsum(np.where(np.arange(k) == whole, -np.inf, scores).max(axis=1) - scores[:, whole])]) if k > 1 else gain
    if k == 1 or (drift - np.minimum.accumulate(drift)).max() <= switch:
        return np.full(n, whole)
    back, at = np.empty((n, k), dtype=np.int16), scores[0].tolist()
    own = list(range(k))
    for i, row in enumerate(scores[1:].tolist(), 1):
        top = max(at)
        best, floor = at.index(top), top - switch
        back[i] = [j if at[j] >= floor else best for j in own]
        at = [(a if a >= floor else floor) + s for a, s in zip(at, row, strict=True)]
    path = np.empty(n, dtype=np.int64)
    path[-1] = int(np.argmax(at))
    for i in range(n - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def language(text: Column, model: LanguageModel) -> Column:
    """A struct ``(lang, score, spans)`` per text.

    ``lang`` covers most letters, ``score`` is its share of them, and ``spans`` lists
    ``lang:start:end`` in characters, joined by commas. Null texts and those without a
    letter are ``und`` with score 0 and no spans.
    """

    @F.pandas_udf("lang string, score double, spans string")
    def tell(texts: pd.Series) -> pd.DataFrame:
        scorer, found = word_scorer(model), []
        for text in texts:
            words = lower_words(text) if text else []
            # Fractions and raised digits are found like words but hold no letter.
            if not model.languages or not any(c.isalpha() for w in words for c in w):
                found.append((UNKNOWN, 0.0, ""))
                continue
            path = best_path(scorer.scores(words))
            letters = np.bincount(path, weights=np.fromiter(map(len, words), float, len(words)), minlength=len(model.languages))
            top = int(letters.argmax())
            changes = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
            if len(changes) == 1:
                spans = f"{model.languages[top]}:0:{len(text)}"
            else:
                starts = [m.start() for m in WORD.finditer(text)]
                cuts = [0, *(starts[min(i, len(starts) - 1)] for i in changes[1:]), len(text)]
                spans = ",".join(f"{model.languages[path[i]]}:{a}:{b}" for i, a, b in zip(changes, cuts, cuts[1:], strict=False))
            found.append((model.languages[top], float(letters[top] / letters.sum()), spans))
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return tell(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every row of ``documents``; a quarter of the ids is held out from learning.

    A null id isn't held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("told")).select(
        "doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.spans"
    )
