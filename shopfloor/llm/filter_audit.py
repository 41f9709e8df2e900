"""What each of several filters removes, in every order in which they could run."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
TOTALS = ("documents", "good", "toxic")


def count_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters (a bit mask): the orders that reach it, and those that leave it.

    A state is the set of filters applied so far, and an edge adds one. Orders that reach a
    state are summed forward from the empty set, those that complete it backward from the
    full one, so an edge lies on ``reaching[state] * leaving[next state]`` orders.
    """
    states, bits = 1 << n_filters, [1 << i for i in range(n_filters)]
    reaching, leaving = [1] + [0] * (states - 1), [0] * (states - 1) + [1]
    for state in range(1, states):
        reaching[state] = sum(reaching[state ^ b] for b in bits if state & b)
    for state in range(states - 2, -1, -1):
        leaving[state] = sum(leaving[state | b] for b in bits if not state & b)
    return reaching, leaving


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """The effect of every step of every order of the filters, within each part.

    ``failures`` has ``part``, ``failed`` (a bit mask: bit i is set if filter ``names[i]``
    would remove the document) and the counts ``documents``, ``good`` and ``toxic``; rows of
    a part and mask add up. Returned per part, ``filter_order`` and ``step``: documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but gone
    before), ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost`` by
    the step, and ``shapley``, what its filter removes summed over all orders. No rows give
    no rows.

    One aggregation counts what survives each set of filters. A step removes the difference
    of two such counts, so each of the few edges between sets is worked out once, however
    many orders pass it and however many documents there are.
    """
    n = len(names)
    full, (reaching, leaving) = (1 << n) - 1, count_paths(n)
    survives = lambda state: F.col("failed").bitwiseAND(state) == 0
    left = failures.groupBy("part").agg(
        *(F.array(*(F.sum(F.when(survives(s), F.col(c)).otherwise(0)) for s in range(full + 1))).alias(c) for c in TOTALS)
    )

    def lost(column: str, state: int | Column, after: int | Column) -> Column:
        return F.col(column)[state] - F.col(column)[after]

    def over_orders(i: int) -> Column:
        edges = [(s, s | 1 << i) for s in range(full + 1) if not s >> i & 1]
        return sum((reaching[s] * leaving[t] * lost("documents", s, t) for s, t in edges), F.lit(0))

    left = left.withColumn("shapley", F.array(*map(over_orders, range(n))))
    steps = [
        {"filter_order": "".join(names[i] for i in order), "step": k + 1, "i": order[k], "state": sum(1 << i for i in order[:k])}
        for order in permutations(range(n)) for k in range(n)
    ]
    orders = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, i: int, state: int>>")
    bit = F.expr("shiftleft(1, i)")
    told = left.select("*", F.inline(orders)).withColumn("after", F.col("state").bitwiseOR(bit))
    removed = lost("documents", F.col("state"), F.col("after"))
    return told.select(
        "part", "filter_order", "step", F.col("documents")[F.col("after")].alias("kept"), removed.alias("removed"),
        (lost("documents", F.lit(0), bit) - removed).alias("redundant"),
        lost("documents", F.lit(full).bitwiseXOR(bit), F.lit(full)).alias("unique_fails"),
        lost("good", F.col("state"), F.col("after")).alias("good_lost"), lost("toxic", F.col("state"), F.col("after")).alias("toxic_lost"),
        F.col("shapley")[F.col("i")].alias("shapley"),
    )


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, shouting, or holds markup signs."""
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failures_with_copies(docs: DataFrame, labels: DataFrame, failures: list[Column], part: Column) -> DataFrame:
    """The input of ``audit_filters``: the given filters of ``docs``, and one more for copies.

    The last filter removes every document whose text an earlier one (smaller ``doc_id``)
    has. Only the first row of each text passes it, so all rows are counted as copies and
    the first ones are then moved over: a text with very many copies is a plain minimum, and
    no row is joined to its copies. Of rows that repeat an id and its text one is the first;
    a null id comes before all others. Null texts count as empty. ``labels`` holds
    ``quality`` and ``toxic`` of some ids; others count as neither good nor toxic.
    """
    text, copy = F.coalesce("text", F.lit("")), 1 << len(failures)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))
    checked = docs.withColumn("text", text).select("doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.alias("failed"), F.sha2("text", 256).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))))
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    rows = materialize(checked.join(marks, "doc_id", "left").select("doc_id", "part", "failed", "digest", *known), "filter-failures")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")

    def counted(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        return df.select("part", failed.alias("failed"), F.lit(sign).alias("documents"), *((sign * F.col(c)).alias(c) for c in ("good", "toxic")))

    copies = F.col("failed") + copy
    return counted(rows, copies, 1).unionByName(counted(firsts, copies, -1)).unionByName(counted(firsts, F.col("failed"), 1))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quality filters of ``documents`` in all 120 orders, for each source.

    A: under 50 words. B: under 65 different words per 100. C: over 5 % capitals. D: markup
    signs. E: a copy of an earlier document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    failures = failures_with_copies(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), text_failures(F.col("text")), F.col("source"))
    return audit_filters(failures, "ABCDE")
