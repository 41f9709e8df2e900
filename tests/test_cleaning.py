import pytest
from pyspark.errors import PySparkException

from shopfloor.operators import cleaning


def test_mode_fill_uses_text_order_before_parsing(spark):
    rows = [("2/1/2020",), ("2/1/2020",), ("10/1/2020",), ("10/1/2020",), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "d string")
    filled = [r.d for r in cleaning.fill_with_mode(df, "d").collect()]
    assert filled.count("10/1/2020") == 5 and filled.count("2/1/2020") == 2


def test_mode_fill_fails_without_any_value(spark):
    df = spark.createDataFrame([(None,), (None,)], "d string")
    with pytest.raises(PySparkException):
        cleaning.fill_with_mode(df, "d").collect()


def test_value_mode_counts_repeats(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), (None,), (None,)], "v string")
    row = cleaning.value_mode(df, "v").first()
    assert (row.mode, row.occurrences) == ("b", 2)


def test_clean_customers_keeps_numeric_zip_codes_and_repeats(spark):
    # Made-up customers for the test: a repeated key, a Canadian postcode and a null state code.
    raw = spark.createDataFrame(
        [
            (1, "Female", "Ana", "X", "CA", "S", "02134", "US", "NA", "1/5/1990"),
            (1, "Female", "Ana", "Y", "CA", "S", "02134", "US", "NA", "1/5/1990"),
            (2, "Male", "Bo", "Z", None, "S", "K1A 0B1", "CA", "NA", "1990-01-05"),
            (3, "male", "Cy", "Z", None, "S", "12.7", "US", "NA", None),
        ],
        "customer_key long, gender string, name string, city string, state_code string, state string, "
        "zip_code string, country string, continent string, birthday string",
    )
    got = cleaning.clean_customers(raw).orderBy("customer_key", "city").collect()
    assert [(r.customer_key, r.zip_code, r.state_code) for r in got] == [(1, 2134, "CA"), (1, 2134, "CA"), (3, 12, "CA")]


def test_clean_stores_drops_incomplete_rows(spark):
    raw = spark.createDataFrame(
        [(0, "Online", None, None, "1/1/2010"), (1, "US", "NY", 0.0, "1/1/2010"), (2, "US", "NJ", 10.0, None)],
        "store_key long, country string, state string, square_meters double, open_date string",
    )
    assert [r.store_key for r in cleaning.clean_stores(raw).collect()] == [1]
