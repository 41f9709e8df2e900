import math
import random

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import profiling


def long_frame(spark, values, weights=None):
    weights = weights or [1] * len(values)
    return spark.createDataFrame(
        [("x", None if v is None else float(v), w) for v, w in zip(values, weights)],
        "column_name string, value double, weight long",
    )


def test_box_summary_example(spark):
    row = profiling.box_summary(long_frame(spark, [1, 2, 3, 4, 100]), ["column_name"]).first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.lower_fence, row.upper_fence) == (-1.0, 7.0)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 4.0, 1)


def test_skewness_and_kurtosis_example(spark):
    row = profiling.shape_stats(long_frame(spark, [1, 2, 3, 4, 100, None])).first()
    assert row.n == 5
    assert row.skewness == pytest.approx(2.232396, abs=1e-6)
    assert row.kurtosis == pytest.approx(4.986866, abs=1e-6)


def test_constant_column_has_zero_shape(spark):
    row = profiling.shape_stats(long_frame(spark, [1, 1, 1, 1])).first()
    assert (row.skewness, row.kurtosis) == (0.0, 0.0)


def test_kurtosis_label(spark):
    df = spark.createDataFrame([(4.9,), (0.0,), (3.0,), (None,)], "k double")
    got = [r.s for r in df.select(profiling.kurtosis_label(F.col("k")).alias("s")).collect()]
    assert got == ["Leptokurtic", "Platykurtic", "Mesokurtic", "Mesokurtic"]


def test_histogram_with_fixed_bins(spark):
    rows = profiling.histogram(long_frame(spark, [0, 2, 10]), bins=5).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 0, 0, 1]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_histogram_of_constant_column(spark):
    rows = profiling.histogram(long_frame(spark, [3, 3, 3])).collect()
    assert [(r.bin, r.lower, r.upper, r.rows) for r in rows] == [(1, 2.5, 3.5, 3)]


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0), (7.0, None)], "a double, b double")
    cells = {(r.col_a, r.col_b): (r.n, r.r) for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")][0] == 3 and cells[("a", "b")][1] == pytest.approx(0.720577, abs=1e-6)
    assert cells[("b", "a")] == cells[("a", "b")]
    assert cells[("a", "a")] == (4, 1.0)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "a double, b double")
    cells = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] is None


def test_weighted_statistics_equal_expanded_rows(spark):
    rnd = random.Random(7)
    values = [rnd.choice([1.5, 2.0, 2.0, 7.25, 30.0, None]) for _ in range(60)]
    weights = [rnd.randint(1, 5) for _ in values]
    expanded = [v for v, w in zip(values, weights) for _ in range(w)]
    weighted = long_frame(spark, values, weights)
    plain = long_frame(spark, expanded)
    for fn in (profiling.column_stats, profiling.shape_stats, profiling.box_summary, profiling.quartiles):
        a = fn(weighted, ["column_name"]).first().asDict()
        b = fn(plain, ["column_name"]).first().asDict()
        for key in a:
            if isinstance(a[key], float):
                assert a[key] == pytest.approx(b[key], rel=1e-12, abs=1e-12), key
            else:
                assert a[key] == b[key], key
    hist_w = [tuple(r) for r in profiling.histogram(weighted).orderBy("bin").collect()]
    hist_p = [tuple(r) for r in profiling.histogram(plain).orderBy("bin").collect()]
    assert hist_w == hist_p


def test_rank_quartiles_are_present_values_within_rank(spark):
    values = [float(v) for v in range(1, 101)]
    row = profiling.rank_quartiles(long_frame(spark, values), ["column_name"]).first()
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert q in values
        assert abs(values.index(q) + 1 - p * 100) <= 1


def test_top_values_ranks_ties_by_value(spark):
    counts = spark.createDataFrame(
        [("brand", "b", 5), ("brand", "a", 5), ("brand", "c", 1)], "column_name string, value string, rows long"
    )
    got = profiling.top_values(counts, {"brand": 2}).orderBy("rank").collect()
    assert [(r.value, r.rank) for r in got] == [("a", 1), ("b", 2)]
    assert math.isfinite(got[0].rows)


def test_scaling_operators(spark):
    from shopfloor.operators import scaling

    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,)], "x double")
    scaled = scaling.log_transform(scaling.minmax_scale(df, "x", out="s"), "s", "l").orderBy("x").collect()
    assert [r.s for r in scaled] == [0.0, 0.5, 1.0]
    assert scaled[0].l is None and scaled[1].l == pytest.approx(-0.693147, abs=1e-6) and scaled[2].l == 0.0
    z = scaling.standardize(df, "x", out="z").orderBy("x").collect()
    assert [r.z for r in z] == [-1.0, 0.0, 1.0] and [r.x for r in z] == [10.0, 20.0, 30.0]


def test_zscore_filter_bounds(spark):
    from shopfloor.operators import scaling

    df = spark.createDataFrame([(-3.0,), (2.999,), (3.0,), (None,)], "z double")
    assert [r.z for r in scaling.zscore_filter(df, "z").collect()] == [2.999]


def test_sequential_trim_differs_from_single_filter(spark):
    from shopfloor.operators import scaling

    # Made-up rows: a cost outlier whose removal turns another row's price into an outlier.
    rows = [(1.0, 10.0)] * 20 + [(1000.0, 10.0)] + [(1.0, 60.0)]
    df = spark.createDataFrame(rows, "cost double, price double")
    final, scales, _ = scaling.trim_outliers(df, ["cost", "price"])
    assert [s.rows for s in scales] == [22, 21]
    assert final.count() == 20


def test_approx_quartiles_sketch(spark):
    values = [float(v) for v in range(1, 1001)]
    row = profiling.approx_quartiles(long_frame(spark, values), ["column_name"]).first()
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert q in values and abs(values.index(q) + 1 - p * 1000) <= 10
