"""Readers, layer writes, coercion and the small helpers around them."""

import datetime as dt
import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.functions.numbers import extract_double
from tillroll.operators import distinct_rows, lowercase_columns
from tillroll.plans.analyses import filter_date_range, filter_region
from tillroll.plans.gold import line_total
from tillroll.sources import read_csv, read_extract, read_table, write_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def test_csv_extract_reads_like_parquet(spark, sample_dir, scratch):
    path = os.path.join(scratch, "stores.csv")
    pacsv.write_csv(pq.read_table(os.path.join(sample_dir, "stores.parquet")), path)
    from_csv = read_csv(spark, path, "stores")
    assert from_csv.columns == ["Store_ID", "Store_Name", "City", "Country"]
    # CSV cannot tell an empty field from a missing one: both read as NULL.
    parquet = read_extract(spark, sample_dir, "stores").select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in ("Store_ID", "Store_Name", "City", "Country")]
    )
    assert _rows(from_csv) == _rows(parquet)


def test_spread_extract_gets_more_tasks_as_it_grows(spark, scratch):
    row = ("TX-1", "2023-01-01", "ST-1", "P-1", "1", dt.datetime(2023, 1, 2))
    columns = "sale_id string, sale_date string, store_id string, product_id string, quantity string, loaded_at timestamp"
    tasks = []
    # Spark gives each of these small files a split of its own.
    for files in (1, 3):
        spark.createDataFrame([row] * 6, columns).repartition(files).write.parquet(f"{scratch}/{files}/sale_txns.parquet")
        read = read_extract(spark, f"{scratch}/{files}", "sale_txns")
        assert read.count() == 6
        tasks.append(read.rdd.getNumPartitions())
    assert tasks == [4, 12]


def test_layer_overwrite_replaces_the_table(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_table(first, scratch, "silver", "t")
    write_table(first.filter("x = 1"), scratch, "silver", "t")
    assert [r.x for r in read_table(spark, scratch, "silver", "t").collect()] == [1]


def test_names_and_whole_row_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2)], "Name string, N int")
    assert _rows(distinct_rows(lowercase_columns(df))) == [("a", 1), ("a", 2)]


def test_numbers_of_any_length(spark):
    df = spark.createDataFrame([("USD 1,299.50",), ("-9999999999999999999",), ("123456789012345678901",), ("1.2.3",), ("",)], "price string")
    got = [r.p for r in df.select(extract_double("price").alias("p")).collect()]
    assert got == [1299.5, -1e19, 123456789012345678901.0, None, None]
    total = df.select(extract_double("price").alias("p")).filter("p > 0").agg(money_sum("p")).first()[0]
    assert total == 123456789012345678901.0 + 1299.5


def test_line_total_and_filters(spark):
    df = spark.createDataFrame(
        [(2, 1.1, "APAC", dt.date(2023, 1, 1)), (3, None, None, dt.date(2024, 1, 1))],
        "q int, p double, store_region string, sale_date date",
    )
    totals = [r.total_spent for r in line_total(df, F.col("q"), F.col("p")).orderBy("q").collect()]
    assert [None if t is None else float(t) for t in totals] == [2.2, None]
    assert filter_region(df, "APAC").count() == 1
    assert filter_date_range(df, "2023-01-01", "2024-01-01").count() == 1
