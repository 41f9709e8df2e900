"""Column statistics over weighted long-form frames.

The statistics here work on a frame with grouping columns, a ``value`` column and an
integer ``weight`` column: a row stands for ``weight`` identical rows. Any table can
be profiled with ``weight = 1``; the wide-sales profile instead pre-aggregates order
lines into a small weighted table so that the row explosion of its joins never has to
be materialized (see ``shopfloor.plans.profile``).

Every statistic is a distributed aggregation. Per-group summaries (one row per group)
are joined back where a second pass needs them; only those summaries are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import require

QUARTILES = (0.25, 0.5, 0.75)
_ONE_GROUP = "_one_group"


def to_long(df: DataFrame, cols: Sequence[str], weight: Column | None = None,
            keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(keys..., column_name, value, weight)`` with double values.

    NaN is turned into null, so it never reaches a comparison or an aggregate.
    """
    w = (weight if weight is not None else F.lit(1)).cast("long").alias("weight")
    parts = [
        df.select(
            *keys,
            F.lit(c).alias("column_name"),
            F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"),
            w,
        )
        for c in cols
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    """Give an ungrouped frame one constant group key; report whether it was added."""
    if keys:
        return df, list(keys), False
    return df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP], True


def _finish(out: DataFrame, added: bool) -> DataFrame:
    return out.drop(_ONE_GROUP) if added else out


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull() & (F.col("weight") > 0))


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join a per-group summary back to the rows of its groups.

    Grouping by a constant or by ``column_name`` (one group per profiled column)
    bounds the summary to a handful of rows, so it is broadcast outright. For other
    keys the planner decides; adaptive execution turns the join into a broadcast at
    run time when the summary turns out small.
    """
    if set(keys) <= {_ONE_GROUP, "column_name", "step"}:
        summary = F.broadcast(summary)
    return df.join(summary, keys, "inner")


def weighted_moments(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n (total weight of non-null values), mean, min, max and the central
    moments m2, m3, m4 with divisor n. Groups without values get n = 0 and nulls.

    Two passes: totals first, then weighted powers of deviations from the group mean,
    which stays accurate when the mean is large compared with the spread. The first
    pass yields one row per group, which is broadcast to the second.
    """
    df, keys, added = _keyed(df, keys)
    x, w = F.col("value"), F.col("weight")
    present = x.isNotNull() & (w > 0)
    first = df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(present, w)), F.lit(0)).alias("n"),
        F.sum(F.when(present, w * x)).alias("_sum"),
        F.min(F.when(present, x)).alias("min"),
        F.max(F.when(present, x)).alias("max"),
    ).withColumn("mean", F.when(F.col("n") > 0, F.col("_sum") / F.col("n"))).drop("_sum")
    d = x - F.col("mean")
    nd = F.first("n").cast("double")
    out = (
        _join_summary(df, first, keys)
        .groupBy(*keys)
        .agg(
            F.first("n").cast("long").alias("n"),
            F.first("mean").alias("mean"),
            F.first("min").alias("min"),
            F.first("max").alias("max"),
            (F.sum(F.when(present, w * d * d)) / nd).alias("m2"),
            (F.sum(F.when(present, w * d * d * d)) / nd).alias("m3"),
            (F.sum(F.when(present, w * d * d * d * d)) / nd).alias("m4"),
        )
    )
    return _finish(out, added)


def sample_stddev(n: Column, m2: Column) -> Column:
    """Sample standard deviation (divisor n - 1) from n and the central moment m2."""
    nd = n.cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) * nd / (nd - 1)))


def sample_skewness(n: Column, m2: Column, m3: Column, lo: Column, hi: Column) -> Column:
    """Bias-corrected skewness G1 = g1 sqrt(n(n-1)) / (n-2), g1 = m3 / m2^1.5.

    Null when n < 3; 0 when all values are equal.
    """
    nd = n.cast("double")
    g1 = m3 / F.pow(m2, 1.5)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def sample_excess_kurtosis(n: Column, m2: Column, m4: Column, lo: Column, hi: Column) -> Column:
    """Bias-corrected excess kurtosis G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)), g2 = m4/m2^2 - 3.

    Null when n < 4; 0 when all values are equal.
    """
    nd = n.cast("double")
    g2 = m4 / (m2 * m2) - 3.0
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(lo == hi, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )


def kurtosis_label(value: Column, pivot: float = 3.0) -> Column:
    """`Leptokurtic` above ``pivot``, `Platykurtic` below, otherwise `Mesokurtic` (null too).

    The default pivot of 3 compares excess kurtosis with the plain kurtosis of a
    normal curve, as these reports always have; ``pivot=0`` is the textbook reading.
    """
    return (
        F.when(value > pivot, "Leptokurtic")
        .when(value < pivot, "Platykurtic")
        .otherwise("Mesokurtic")
    )


def column_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n, mean, sample standard deviation, min and max of the values."""
    m = weighted_moments(df, keys)
    return m.select(
        *keys, "n", "mean", sample_stddev(F.col("n"), F.col("m2")).alias("stddev"), "min", "max"
    )


def shape_stats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n, bias-corrected skewness and excess kurtosis of the values."""
    m = weighted_moments(df, keys)
    lo, hi, n = F.col("min"), F.col("max"), F.col("n")
    return m.select(
        *keys,
        "n",
        sample_skewness(n, F.col("m2"), F.col("m3"), lo, hi).alias("skewness"),
        sample_excess_kurtosis(n, F.col("m2"), F.col("m4"), lo, hi).alias("kurtosis"),
    )


def quartiles(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n and the interpolated quartiles q1, median, q3.

    Linear interpolation at zero-based position (n-1)p of the sorted values. The
    percentile aggregate counts each distinct value once with its weight, so its
    buffer grows with the distinct values of a group, not with its rows.
    """
    df, keys, added = _keyed(df, keys)
    q = F.percentile(F.col("value"), list(QUARTILES), F.col("weight"))
    out = _valid(df).groupBy(*keys).agg(F.sum("weight").alias("n"), q.alias("_q")).select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    return _finish(out, added)


def rank_quartiles(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n and the quartiles as values present in the data (nearest rank).

    For p in 0.25, 0.5, 0.75 the result is the value at rank max(1, ceil(p n)) of the
    sorted values. Values are first reduced to distinct values with their weights; a
    running total within each group then finds the ranks.
    """
    df, keys, added = _keyed(df, keys)
    distinct = _valid(df).groupBy(*keys, "value").agg(F.sum("weight").alias("w"))
    running = Window.partitionBy(*keys).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    ranked = distinct.withColumn("cum", F.sum("w").over(running)).withColumn("n", F.sum("w").over(whole))

    def at(p: float) -> Column:
        target = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(p)))
        return F.min(F.when(F.col("cum") >= target, F.col("value")))

    out = ranked.groupBy(*keys).agg(
        F.first("n").cast("long").alias("n"),
        at(0.25).alias("q1"),
        at(0.5).alias("median"),
        at(0.75).alias("q3"),
    )
    return _finish(out, added)


def approx_quartiles(df: DataFrame, keys: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Per group: quartiles from a mergeable sketch, for unweighted rows of any size.

    Each returned value is present in the data, with rank error at most n/accuracy.
    Rows must have weight 1 (the sketch takes no weights).
    """
    df, keys, added = _keyed(df, keys)
    q = F.percentile_approx(F.col("value"), list(QUARTILES), accuracy)
    out = _valid(df).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    return _finish(out, added)


def box_summary(df: DataFrame, keys: Sequence[str] = (), whis: float = 1.5,
                quartile_frame: DataFrame | None = None) -> DataFrame:
    """Box-plot statistics per group.

    Fences lie ``whis`` interquartile ranges beyond the quartiles; the whiskers are
    the furthest values within the fences but never inside the box; outliers count
    the values strictly outside the fences. ``quartile_frame`` may supply quartiles
    computed another way (for example by rank); by default they are interpolated.
    """
    df, keys, added = _keyed(df, keys)
    q = quartile_frame if quartile_frame is not None else quartiles(df, keys)
    if added and _ONE_GROUP not in q.columns:
        q = q.withColumn(_ONE_GROUP, F.lit(0))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(whis) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(whis) * iqr).alias("upper_fence"),
    )
    x, lf, uf = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    carried = ["n", "q1", "median", "q3", "lower_fence", "upper_fence"]
    out = (
        _join_summary(_valid(df), fences, keys)
        .groupBy(*keys)
        .agg(
            *[F.first(c).alias(c) for c in carried],
            F.min(F.when(x >= lf, x)).alias("_lo"),
            F.max(F.when(x <= uf, x)).alias("_hi"),
            F.sum(F.when((x < lf) | (x > uf), F.col("weight")).otherwise(0)).alias("_out"),
        )
        .select(
            *keys,
            F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_fence", "upper_fence",
            F.least(F.coalesce(F.col("_lo"), F.col("q1")), F.col("q1")).alias("lower_whisker"),
            F.greatest(F.coalesce(F.col("_hi"), F.col("q3")), F.col("q3")).alias("upper_whisker"),
            F.coalesce(F.col("_out"), F.lit(0)).cast("long").alias("outliers"),
        )
    )
    return _finish(out, added)


def box_outliers(df: DataFrame, keys: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Per group, each distinct value strictly outside the box-plot fences and its rows."""
    df, keys, added = _keyed(df, keys)
    fences = box_summary(df, keys, whis).select(*keys, "lower_fence", "upper_fence")
    x = F.col("value")
    out = (
        _join_summary(_valid(df), fences, keys)
        .where((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
        .groupBy(*keys, "value")
        .agg(F.sum("weight").cast("long").alias("rows"))
    )
    return _finish(out, added)


def auto_bin_count(n: Column, lo: Column, hi: Column, q1: Column, q3: Column) -> Column:
    """Number of equal-width bins chosen from the data (the `auto` rule).

    width = min(max(2 IQR / n^(1/3), R / (2 sqrt(n))), R / (log2(n) + 1)) with R the
    range, and k = ceil(R / width); a single bin when R = 0.
    """
    nd = n.cast("double")
    r = hi - lo
    fd = 2.0 * (q3 - q1) / F.pow(nd, 1.0 / 3.0)
    floor_width = r / (2.0 * F.sqrt(nd))
    sturges = r / (F.log2(nd) + 1.0)
    width = F.least(F.greatest(fd, floor_width), sturges)
    return F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")


def histogram(df: DataFrame, keys: Sequence[str] = (), bins: int | None = None) -> DataFrame:
    """Equal-width histogram per group, empty bins included: (bin, lower, upper, rows).

    Bins run from min to max; each holds lower <= v < upper except the last, which
    also holds the maximum. With ``bins=None`` the count follows ``auto_bin_count``.
    A constant group gets one bin from v - 0.5 to v + 0.5.
    """
    df, keys, added = _keyed(df, keys)
    valid = _valid(df)
    spread = valid.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.percentile(F.col("value"), [0.25, 0.75], F.col("weight")).alias("_q"),
    )
    if bins is None:
        spread = spread.withColumn(
            "k", auto_bin_count(F.col("n"), F.col("lo"), F.col("hi"), F.col("_q")[0], F.col("_q")[1])
        )
    else:
        spread = spread.withColumn("k", F.lit(int(bins)))
    flat = F.col("hi") == F.col("lo")
    spread = (
        spread.withColumn("first_edge", F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo")))
        .withColumn("last_edge", F.when(flat, F.col("hi") + 0.5).otherwise(F.col("hi")))
        .withColumn("step", (F.col("last_edge") - F.col("first_edge")) / F.col("k"))
        .select(*keys, "k", "first_edge", "last_edge", "step")
    )

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("k"), F.col("last_edge")).otherwise(F.col("first_edge") + i * F.col("step"))

    x = F.col("value")
    guess = F.least(
        F.greatest(F.floor((x - F.col("first_edge")) / F.col("step")), F.lit(0)), F.col("k") - 1
    ).cast("int")
    placed = _join_summary(valid, spread, keys).withColumn("_i", guess)
    placed = placed.withColumn(
        "_i", F.when(x < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i"))
    ).withColumn(
        "_i",
        F.when((x >= edge(F.col("_i") + 1)) & (F.col("_i") != F.col("k") - 1), F.col("_i") + 1).otherwise(
            F.col("_i")
        ),
    )
    counts = placed.groupBy(*keys, (F.col("_i") + 1).alias("bin")).agg(F.sum("weight").alias("rows"))
    all_bins = spread.select(*keys, "k", "first_edge", "last_edge", "step", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    out = all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return _finish(out, added)


def value_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group, each distinct non-null text ``value`` with its rows (total weight)."""
    return (
        df.where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum("weight").cast("long").alias("rows"))
    )


def top_values(counts: DataFrame, limits: dict[str, int], key: str = "column_name") -> DataFrame:
    """The most frequent values per ``key``: ``limits[key]`` rows each, ties by value.

    ``counts`` is the output of ``value_counts``. Ranks are numbered within each key.
    """
    limit = F.create_map(*[x for name, k in limits.items() for x in (F.lit(name), F.lit(k))])
    order = Window.partitionBy(key).orderBy(F.desc("rows"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.element_at(limit, F.col(key))).select(key, "value", "rows", "rank")


def text_to_long(df: DataFrame, cols: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Unpivot text columns into ``(column_name, value, weight)``."""
    w = (weight if weight is not None else F.lit(1)).cast("long").alias("weight")
    parts = [df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), w) for c in cols]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``: (col_a, col_b, n, r).

    Each pair uses the rows where both values are present (``n`` is their weight).
    ``r`` is null when n < 2 or either column is constant on those rows. Two passes:
    pairwise means first, then centered cross products.
    """
    w = (weight if weight is not None else F.lit(1)).cast("long")
    base = df.select(
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols],
        w.alias("_w"),
    )
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]

    def both(a: str, b: str) -> Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    first_aggs = []
    for i, (a, b) in enumerate(pairs):
        m = both(a, b)
        first_aggs += [
            F.sum(F.when(m, F.col("_w"))).alias(f"n{i}"),
            F.sum(F.when(m, F.col("_w") * F.col(a))).alias(f"sa{i}"),
            F.sum(F.when(m, F.col("_w") * F.col(b))).alias(f"sb{i}"),
        ]
    means = base.agg(*first_aggs)
    mean_cols = []
    for i in range(len(pairs)):
        mean_cols += [
            F.col(f"n{i}"),
            (F.col(f"sa{i}") / F.col(f"n{i}")).alias(f"ma{i}"),
            (F.col(f"sb{i}") / F.col(f"n{i}")).alias(f"mb{i}"),
        ]
    means = means.select(*mean_cols)
    joined = base.crossJoin(F.broadcast(means))
    second_aggs = [F.first(f"n{i}").alias(f"n{i}") for i in range(len(pairs))]
    for i, (a, b) in enumerate(pairs):
        m = both(a, b)
        da, db = F.col(a) - F.col(f"ma{i}"), F.col(b) - F.col(f"mb{i}")
        second_aggs += [
            F.sum(F.when(m, F.col("_w") * da * db)).alias(f"sab{i}"),
            F.sum(F.when(m, F.col("_w") * da * da)).alias(f"saa{i}"),
            F.sum(F.when(m, F.col("_w") * db * db)).alias(f"sbb{i}"),
        ]
    sums = joined.agg(*second_aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long")
        den = F.sqrt(F.col(f"saa{i}") * F.col(f"sbb{i}"))
        r = F.when((n >= 2) & (den > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"sab{i}") / den)))
        cell = F.struct(n.alias("n"), r.alias("r"))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), cell.alias("c")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), cell.alias("c")))
    return sums.select(F.explode(F.array(*rows)).alias("p")).select(
        F.col("p.col_a").alias("col_a"),
        F.col("p.col_b").alias("col_b"),
        F.col("p.c.n").alias("n"),
        F.col("p.c.r").cast("double").alias("r"),
    )


def raw_column_modes(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Mode, its occurrences and the null count of the two columns cleaning fills.

    A column without any value fails the job.
    """
    parts = []
    for table, df, col in (("order_lines", order_lines, "delivery_date"), ("customers", customers, "state_code")):
        counts = df.groupBy(F.col(col).isNull().alias("_null"), F.col(col).alias("v")).agg(
            F.count(F.lit(1)).alias("n")
        )
        pick = F.min_by(
            F.struct(F.col("v"), F.col("n")),
            F.when(~F.col("_null"), F.struct((-F.col("n")).alias("neg"), F.col("v"))),
        )
        summary = counts.agg(
            pick.alias("best"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("nulls"),
        )
        message = f"{table}.{col} has no value"
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                require(F.col("best.v"), message).alias("mode"),
                F.col("best.n").cast("long").alias("occurrences"),
                F.col("nulls").cast("long").alias("nulls"),
            )
        )
    return parts[0].unionByName(parts[1])
