"""Scaling and outlier removal for any DataFrame: z-scores, trimming, min-max, log.

Each step needs a few numbers of the whole column (mean and deviation, or minimum
and maximum). They come from one distributed aggregation and are applied as
literals, so the row-level work stays a narrow projection and filter. An optional
integer ``weight`` column makes a row count as that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_LIMIT = 3.0


@dataclass(frozen=True)
class ColumnScale:
    """Mean and sample standard deviation of a column, and the rows they were taken over."""

    column_name: str
    mean: float | None
    stddev: float | None
    rows: int


def mean_stddev(df: DataFrame, col: str, weight: str | None = None) -> ColumnScale:
    """Mean and sample standard deviation (divisor n - 1) of the non-null values.

    Two passes (totals, then squared deviations from the mean) keep the deviation
    accurate when the mean is large. ``rows`` counts all rows, nulls included.
    """
    w = F.col(weight) if weight else F.lit(1)
    x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    first = df.agg(
        F.sum(w).alias("rows"), F.sum(F.when(x.isNotNull(), w)).alias("n"), F.sum(w * x).alias("s")
    ).first()
    rows, n = int(first["rows"] or 0), int(first["n"] or 0)
    if n == 0:
        return ColumnScale(col, None, None, rows)
    mean = first["s"] / n
    if n < 2:
        return ColumnScale(col, mean, None, rows)
    squares = df.agg(F.sum(w * F.pow(x - F.lit(mean), 2)).alias("ss")).first()["ss"]
    return ColumnScale(col, mean, (max(squares, 0.0) / (n - 1)) ** 0.5, rows)


def zscore(col: Column, mean: float | None, stddev: float | None) -> Column:
    """(x - mean) / stddev in double precision; null when the deviation is 0 or unknown."""
    if mean is None or stddev is None or stddev == 0:
        return F.lit(None).cast("double")
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(stddev))


def inside(z: Column, limit: float = Z_LIMIT) -> Column:
    """-limit < z < limit, strictly; a null z is outside."""
    return F.coalesce((z > -limit) & (z < limit), F.lit(False))


def standardize(df: DataFrame, col: str, out: str | None = None, weight: str | None = None) -> DataFrame:
    """Replace ``col`` by its z-scores, or add them as ``out`` and keep the original."""
    scale = mean_stddev(df, col, weight)
    return df.withColumn(out or col, zscore(F.col(col), scale.mean, scale.stddev))


def zscore_filter(df: DataFrame, col: str, limit: float = Z_LIMIT) -> DataFrame:
    """Keep rows whose z-score column lies strictly within (-limit, limit)."""
    return df.where(inside(F.col(col), limit))


def trim_outliers(
    df: DataFrame,
    cols: Sequence[str],
    limit: float = Z_LIMIT,
    weight: str | None = None,
    keep_original: bool = False,
) -> tuple[DataFrame, list[ColumnScale], list[DataFrame]]:
    """Standardize and filter ``cols`` one after another, each on the previous survivors.

    Returns the final rows, each step's scale (taken over the rows entering it), and
    the survivors after each step. The columns are replaced by their z-scores unless
    ``keep_original``, in which case the z-scores go to ``<col>_z``. The order of
    ``cols`` matters: a single filter on all z-scores of the original rows differs.
    """
    current = df
    scales: list[ColumnScale] = []
    survivors: list[DataFrame] = []
    for col in cols:
        scale = mean_stddev(current, col, weight)
        target = f"{col}_z" if keep_original else col
        current = current.withColumn(target, zscore(F.col(col), scale.mean, scale.stddev)).where(
            inside(F.col(target), limit)
        )
        scales.append(scale)
        survivors.append(current)
    return current, scales, survivors


def minmax_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) over the non-null values; null everywhere when max = min."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or hi == lo:
        scaled = F.lit(None).cast("double")
    else:
        scaled = (F.col(col).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumn(out or col, scaled)


def log_transform(df: DataFrame, col: str, out: str) -> DataFrame:
    """Natural log of ``col`` as ``out``; null where the value is not positive."""
    return df.withColumn(out, F.when(F.col(col) > 0, F.log(F.col(col))))
