import os

from shopfloor.sources.readers import read_csv
from shopfloor.sources.schemas import text_schema


def test_doubled_quote_inside_quoted_field(spark, tmp_path):
    path = os.path.join(tmp_path, "p.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b\n"19"" TV, black",2\n')
    row = read_csv(spark, path, schema="a string, b string").first()
    assert (row.a, row.b) == ('19" TV, black', "2")


def test_latin1_customers_file(spark, tmp_path):
    path = os.path.join(tmp_path, "c.csv")
    header = ",".join(f.name for f in text_schema("customers").fields)
    with open(path, "wb") as f:
        f.write((header + "\n").encode("ascii"))
        # A made-up customer row with a Latin-1 encoded city name.
        f.write(b"1,Male,M\xfcnchen Name,M\xfcnchen,BY,Bayern,80331,Germany,Europe,1/5/1990\n")
    row = read_csv(spark, path, schema=text_schema("customers"), encoding="ISO-8859-1").first()
    assert row.city == "München"


def test_export_headers_map_to_columns(spark, tmp_path):
    from shopfloor.sources.readers import read_raw_csv_table

    path = os.path.join(tmp_path, "Sales.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A made-up export with the retailer's own headers, no arrival time, a null token.
        f.write("Order Number,Line Item,Order Date,Delivery Date,CustomerKey,StoreKey,ProductKey,Quantity,Currency Code\n")
        f.write("366000,1,1/1/2016,,265598,10,1304,1,CAD\n")
        f.write('366001,2,1/1/2016,1/13/2016,1269051,0,1048,2,"USD "\n')
    rows = read_raw_csv_table(spark, path, "order_lines").collect()
    assert rows[0].order_number == "366000" and rows[0].delivery_date is None and rows[0].received_at is None
    assert rows[1].currency_code == "USD " and rows[1].delivery_date == "1/13/2016"


def test_missing_column_is_an_error(spark, tmp_path):
    import pytest

    from shopfloor.sources.readers import read_raw_csv_table

    path = os.path.join(tmp_path, "Stores.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("StoreKey,Country,State,Open Date\n1,US,NY,1/1/2010\n")
    with pytest.raises(ValueError):
        read_raw_csv_table(spark, path, "stores")


def test_one_order_line_file_is_read_in_several_partitions(spark, tmp_path):
    from shopfloor.sources.readers import read_raw_csv_table

    path = os.path.join(tmp_path, "Sales.csv")
    names = [f.name for f in text_schema("order_lines").fields]
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n")
        f.writelines(",".join([str(i)] * len(names)) + "\n" for i in range(5000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = read_raw_csv_table(spark, path, "order_lines")
        assert lines.rdd.getNumPartitions() > 1 and lines.distinct().count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_customers_are_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    from shopfloor.sources.readers import read_raw_csv_table

    names = [f.name for f in text_schema("customers").fields]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        for broken in (False, True):
            path = os.path.join(tmp_path, f"customers-{broken}.csv")
            with open(path, "w", encoding="iso-8859-1") as f:
                f.write(",".join(names) + "\n")
                # Made-up rows: a name with a doubled quote and an accent, and one with a line break.
                f.writelines(",".join([str(i), "Male", '"Zoë ""Z"" Doe"', *["x"] * (len(names) - 3)]) + "\n" for i in range(5000))
                if broken:
                    f.write(",".join(["5000", "Male", '"first\nsecond"', *["x"] * (len(names) - 3)]) + "\n")
            customers = read_raw_csv_table(spark, path, "customers")
            assert (customers.rdd.getNumPartitions() > 1) != broken
            found = {r.name for r in customers.select("name").distinct().collect()}
            assert found == {'Zoë "Z" Doe', *(["first\nsecond"] if broken else [])} and customers.count() == 5000 + broken
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
