import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopfloor.functions import (
    age_band,
    age_years,
    coerce_numeric,
    normalize_nulls,
    parse_date,
    parse_money,
    safe_ratio,
)


def test_null_tokens_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NA",), ("N/A",), ("null",), ("",), ("na",), (" NA",), ("Navarra",)], "v string")
    got = [r.v for r in normalize_nulls(df).collect()]
    assert got == [None, None, None, None, "na", " NA", "Navarra"]


def test_parse_money(spark):
    df = spark.createDataFrame([("$1,299.50 ",), ("$6.62 ",), ("\t$3.005",)], "v string")
    got = [r.m for r in df.select(parse_money(F.col("v")).alias("m")).collect()]
    assert got == [Decimal("1299.50"), Decimal("6.62"), Decimal("3.01")]


def test_parse_money_rejects_text(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(PySparkException):
        df.select(parse_money(F.col("v"))).collect()


def test_coerce_numeric_zip_codes(spark):
    values = ["02134", "12.7", "1e3", "12D", "7F", "K1A 0B1", " 42 ", "-3.9", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.z for r in df.select(coerce_numeric(F.col("v")).alias("z")).collect()]
    assert got == [2134, 12, 1000, None, None, None, 42, -3, None, None]


def test_parse_date_formats(spark):
    df = spark.createDataFrame([("1/5/2016",), ("01/05/2016",), ("2016-01-05",), (None,)], "v string")
    got = [r.d for r in df.select(parse_date(F.col("v"), "v").alias("d")).collect()]
    assert got == [dt.date(2016, 1, 5)] * 3 + [None]


def test_parse_date_fails_on_impossible_date(spark):
    df = spark.createDataFrame([("2/30/2016",)], "v string")
    with pytest.raises(PySparkException):
        df.select(parse_date(F.col("v"), "v")).collect()


@pytest.mark.parametrize(
    "born, as_of, age",
    [
        ("2000-02-29", "2021-02-28", 20),
        ("2000-02-29", "2021-03-01", 21),
        ("1990-06-15", "2024-06-14", 33),
        ("1990-06-15", "2024-06-15", 34),
        ("2025-06-01", "2024-01-01", -1),
    ],
)
def test_age_years(spark, born, as_of, age):
    df = spark.createDataFrame([(born,)], "b string").select(F.to_date("b").alias("b"))
    assert df.select(age_years(F.col("b"), as_of).alias("a")).first().a == age


def test_age_bands(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 10, 11, 60, 61, None]], "a int")
    got = [r.band for r in df.select(age_band(F.col("a")).alias("band")).collect()]
    assert got == ["61+", "0-10", "0-10", "11-20", "51-60", "61+", "61+"]


def test_safe_ratio_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(5, 0.0), (5, 2.0), (0, None)], "n long, d double")
    got = [r.r for r in df.select(safe_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [None, 2.5, None]


def test_each_format_is_tried_once_and_only_on_texts_it_can_match(spark):
    texts = ["1/2/2020", "2020-01-02", None]
    df = spark.createDataFrame([(v,) for v in texts], "v string").select(parse_date(F.col("v"), "v").alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2020, 1, 2), dt.date(2020, 1, 2), None]
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("m/d/yyyy") == 1 and plan.count("contains(") == 2
