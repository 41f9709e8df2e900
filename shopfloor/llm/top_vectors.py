"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.session import materialize

# Rows that meet in one task: its score table has a row per query and a column per candidate.
BLOCK_QUERIES = 512
BLOCK_CANDIDATES = 16_384
SCORED_AT_ONCE = 64
# Weights are held within this distance of zero, so that sums of products fit a 64-bit integer.
MAX_WEIGHT = 1 << 24


def integer_weights(vector: Column, scale: int = 1024) -> Column:
    """Each part times ``scale``, rounded down; null unless all parts are finite numbers.

    Parts beyond +-16384 count as that.
    """
    parts = vector.cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(parts, lambda x: F.least(F.greatest(F.floor(F.least(F.greatest(x * scale, F.lit(-2.0 * MAX_WEIGHT)), F.lit(2.0 * MAX_WEIGHT))), F.lit(-MAX_WEIGHT)), F.lit(MAX_WEIGHT)).cast("int"))
    return F.when(finite, held)


def postings(weights: pd.Series) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term (position in the vector), the rows with a weight there and their weights."""
    table = np.zeros((len(weights), max(map(len, weights), default=0)), dtype=np.int64)
    for row, own in enumerate(weights):
        table[row, : len(own)] = own
    out = []
    for column in table.T:
        rows = np.flatnonzero(column)
        out.append((slice(None), column.copy()) if len(rows) == len(column) else (rows, column[rows]))
    return out


def score_rows(queries: pd.Series, terms: list[tuple[np.ndarray | slice, np.ndarray]], n_candidates: int) -> np.ndarray:
    """Scores of all candidates for each query, one term after the other."""
    scores = np.zeros((len(queries), n_candidates), dtype=np.int64)
    for own, total in zip(queries, scores, strict=True):
        for term in np.flatnonzero(own[: len(terms)]):
            rows, weights = terms[term]
            total[rows] += int(own[term]) * weights
    return scores


def best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores' places, the first of equals; places stay in order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.sort(np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]]))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10, block_queries: int = BLOCK_QUERIES, block_candidates: int = BLOCK_CANDIDATES) -> DataFrame:
    """Each query's ``k`` candidates with the highest inner product: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``weights``, an array of integers within +-``MAX_WEIGHT``; arrays of
    different length meet in the parts that both have. Ties go to the smaller id. A query
    never finds rows with its own id. Rows without an id or weights take no part, and rows
    that repeat both count once. No queries or no candidates give no rows.

    Every query is scored against every candidate. Both tables are cut into blocks, and
    each pair of blocks is one group, whose best rows alone are merged. Copies sent to the
    groups number ``queries * candidates * (1 / block_queries + 1 / block_candidates)``.
    """
    known = lambda df: df.select("vec_id", "weights").dropna().distinct()
    asked, held = materialize(known(queries), "queries"), materialize(known(candidates), "candidates")
    n_q, n_c = 1 + asked.count() // block_queries, 1 + held.count() // block_candidates
    block = lambda n: F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", block(n_q).alias("q"), every(n_c).alias("c")).groupBy("q", "c")
    right = held.select("*", block(n_c).alias("c"), every(n_q).alias("q")).groupBy("q", "c")

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(own) and len(others):
            others = others.sort_values("vec_id")
            ids, terms = others["vec_id"].to_numpy(), postings(others["weights"])
            for at in range(0, len(own), SCORED_AT_ONCE):
                part = own.iloc[at : at + SCORED_AT_ONCE]
                for query, scores in zip(part["vec_id"], score_rows(part["weights"], terms, len(ids)), strict=True):
                    first, last = np.searchsorted(ids, [query, query + 1])
                    rest = np.delete(scores, slice(first, last)) if last > first else scores
                    best = best_rows(rest, k)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best + (last - first) * (best >= first)], "score": rest[best]}))
        return pd.concat(found)

    best = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` of every row whose id is divisible by 100."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", integer_weights(F.col("embedding")).alias("weights"))
    return top_matches(rows.where("vec_id % 100 = 0"), rows)
