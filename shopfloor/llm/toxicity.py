"""Toxic passages of texts, found as maximum-scoring runs of words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.samples import WORD, labelled_sample, lower_words
from shopfloor.session import materialize

# Labelled texts of each class that the model is fitted on, at most (about).
SAMPLE_PER_CLASS = 3_000
STEM = 4
PRIOR = 10.0
# What a word must say for toxicity to count in favour of a passage, in nats. It keeps
# long runs of neutral words from adding up.
MARGIN = 1.0
CACHED_WORDS = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores (log-odds less the margin), the extreme-value constants and a logistic curve."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float
    scale: float
    intercept: float = 0.0
    slope: float = 1.0


class WordScores(dict):
    """Scores by word; one that the model doesn't list has its stem's score, else the margin against it."""

    def __init__(self, model: ToxicityModel):
        super().__init__(model.words)
        self.model = model

    def __missing__(self, word: str) -> float:
        score = self.model.stems.get(word[:STEM], -MARGIN)
        if len(self) < len(self.model.words) + CACHED_WORDS:
            self[word] = score
        return score


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint maximum-scoring runs ``(start, end, score)``, in time linear in the words.

    A run is maximal if no run that contains or overlaps it scores more; found by keeping
    candidates with the running totals at both ends and merging them when a later one
    reaches higher (Ruzzo and Tompa's scan).
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(total[i]), float(total[i + 1])
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


def evidence(segments: list[tuple[int, int, float]], n_words: int, rate: float, scale: float) -> float:
    """How far passages exceed what clean texts of that length reach by chance, summed.

    The best passage of a clean text of n words follows an extreme-value law: scores above
    s are expected ``scale * n * exp(-rate * s)`` times. A passage counts by minus the log
    of that; the best one counts even if it is expected, the others only if they are not.
    """
    worth = sorted((rate * s - math.log(scale * max(n_words, 1)) for _, _, s in segments), reverse=True)
    return worth[0] + sum(w for w in worth[1:] if w > 0) if worth else -math.log(scale * max(n_words, 1))


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            words = lower_words(text)
            yield pd.DataFrame({"toxic": label, "word": words, "before": ["", *words[:-1]], "after": [*words[1:], ""]}).drop_duplicates()


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id and a 0/1 label) and the texts of ``docs``.

    A word counts once for each pair of neighbours, so passages copied many times don't
    decide. Its share in toxic texts is smoothed towards that of all words with the same
    stem, and that towards the share of toxic text (Dirichlet priors). Without labelled texts of both
    classes the model scores every text near zero.
    """
    sample = labelled_sample(docs, labels, label, per_class)
    # Word scores come from two thirds of the texts; how far chance reaches is measured on the rest.
    third = F.pmod(F.xxhash64("text"), F.lit(3))
    sample, rest = sample.where(third > 0), sample.where(third == 0)
    uses = sample.mapInPandas(_contexts, "toxic long, word string, before string, after string").distinct()
    counts = materialize(
        uses.groupBy("word").agg(F.sum("toxic").cast("double").alias("t"), F.sum(1 - F.col("toxic")).cast("double").alias("c")), "word-counts"
    )
    t, c = counts.agg(F.sum("t"), F.sum("c")).first()
    if not t or not c:
        return ToxicityModel({}, {}, 1.0, 1.0, intercept=-5.0, slope=0.0)
    prior = t / (t + c)
    stems = counts.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(F.sum("t").alias("st"), F.sum("c").alias("sc"))
    stems = stems.withColumn("share", (F.col("st") + PRIOR * prior) / (F.col("st") + F.col("sc") + PRIOR))
    odds = lambda share: F.log(share / (1 - share)) - math.log(prior / (1 - prior)) - MARGIN
    share = (F.col("t") + PRIOR * F.col("share")) / (F.col("t") + F.col("c") + PRIOR)
    words = counts.withColumn("stem", F.substring("word", 1, STEM)).join(stems, "stem").select("word", "c", odds(share).alias("score"))
    words = materialize(words, "word-scores")
    terms = lambda df, name: {r[0]: r["score"] for r in df.where(F.abs(F.col("score") + MARGIN) > 0.3).select(name, "score").collect()}
    model = ToxicityModel(terms(words, "word"), terms(stems.select("stem", odds(F.col("share")).alias("score")), "stem"), 1.0, 1.0)
    return _calibrated(rest, model)


def _calibrated(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts and a logistic curve to all of the sample."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for batch in batches:
            marks = [np.array([scores[w] for w in lower_words(t)]) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "n": [max(len(m), 1) for m in marks], "scores": [[s for _, _, s in best_segments(m)] for m in marks]})

    seen = sample.mapInPandas(measure, "label long, n long, scores array<double>").toPandas()
    if seen.empty:
        return ToxicityModel(model.words, model.stems, 1.0, 1.0, intercept=-5.0, slope=0.0)
    clean = seen[seen["label"] == 0]
    best, n = clean["scores"].map(lambda s: max(s, default=0.0)).to_numpy(float), clean["n"].to_numpy(float)
    # Rates are tried from steep to flat: the steepest that leaves few clean texts with a surprising passage.
    rate, scale = 0.25, 1.0
    for trial in np.arange(2.0, 0.2, -0.05):
        fitted = 1 / max(np.mean(n * np.exp(-trial * best)), 1e-9) if len(n) else 1.0
        if not len(n) or np.mean(1 - np.exp(-fitted * n * np.exp(-trial * best)) < 0.02) <= 0.03:
            rate, scale = float(trial), float(fitted)
            break
    x = [evidence([(0, 0, s) for s in own], size, rate, scale) for own, size in zip(seen["scores"], seen["n"], strict=True)]
    y, x = seen["label"].to_numpy(float), np.clip(np.array(x), -20, 20)
    at, design, weak = np.zeros(2), np.stack([np.ones_like(x), x], axis=1), np.array([0.01, 0.1])
    for _ in range(100):  # Newton's method, with a weak penalty on steep curves
        p = 1 / (1 + np.exp(-design @ at))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(weak), design.T @ (y - p) - weak * at)
        at = at + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(model.words, model.stems, rate, scale, float(at[0]), max(float(at[1]), 0.0))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct ``(score, passages)`` per text: how likely it is toxic (0 to 1), and where.

    ``passages`` lists the significant passages as ``start:end`` in characters, joined by
    commas. Null texts and texts without words have no passages and a low score.
    """

    @F.pandas_udf("score double, passages string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores, found = WordScores(model), []
        for text in texts:
            words = lower_words(text) if text else []
            segments = best_segments(np.fromiter(map(scores.__getitem__, words), dtype=float, count=len(words)))
            x = min(max(evidence(segments, len(words), model.rate, model.scale), -20), 20)
            worth = [g for g in segments if model.rate * g[2] > math.log(model.scale * len(words))]
            places = [m.span() for m in WORD.finditer(text)] if worth else []
            spans = ",".join(f"{places[i][0]}:{places[j - 1][1]}" for i, j, _ in worth if j <= len(places))
            found.append((1 / (1 + math.exp(-(model.intercept + model.slope * x))), spans))
        return pd.DataFrame(found, columns=["score", "passages"])

    return judge(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``; rows with a null text stay."""
    rows = docs.select(F.struct("*").alias("row"), toxicity(F.col(text_col), model).alias("judged"))
    return rows.where(F.col("judged.score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every row of ``documents`` is; a fifth of the ids is held out from learning.

    A null id isn't held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("judged")).select(
        "doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.5).cast("int").alias("predicted"), "judged.passages"
    )
