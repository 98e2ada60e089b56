"""Batches applied to stored tables give what a rebuild from all rows gives, even after a stop."""

import datetime as dt
import glob
import os

import pytest

from tillroll.plans import gold, silver
from tillroll.plans.nightly import NightlyLake, compare_versions
from tillroll.plans.standardize import standardize_claims, standardize_sales
from tillroll.sources.layers import read_table
from tillroll.sources.raw import RAW_SCHEMAS

DAY = dt.datetime(2023, 5, 1)


def _at(days):
    return None if days is None else DAY + dt.timedelta(days=days)


# sale, date, store, product, quantity, day of arrival. The last value is the batch.
SALES = [
    ("t1", "2023-01-01", "s1", "p1", "1", 0, 0),
    ("t2", "2023-01-01", "s1", "p1", "2", 0, 0),
    ("t3", "2023-02-01", "s2", "p2", "3", 0, 0),
    ("t4", "2023-03-01", "s1", "p1", "1", 0, 0),
    ("t1", "2023-01-01", "s1", "p1", "5", 2, 1),  # corrected
    ("t3", "2023-02-01", "gone", "p2", "3", 2, 1),  # moved to an unknown store, which empties February
    ("t4", "2023-04-01", "s1", "p1", "1", 2, 1),  # moved to April
    ("t5", None, "s2", "p1", "1", None, 1),  # without dates
    ("t2", "2023-01-01", "s1", "p1", "9", -1, 2),  # an old version that comes late
    ("t3", "2023-02-01", "s1", "p2", "3", 3, 2),  # back in a known store
]
# claim, date, sale, status, day of arrival, batch
CLAIMS = [
    ("c1", "2023-01-05", "t1", "Pending", 0, 0),
    ("c2", "2023-06-05", "t5", "Pending", 0, 0),  # before its sale
    ("c3", "2023-02-05", "t3", "Pending", 0, 0),
    ("c1", "2023-01-05", "t1", "Completed", 1, 1),
    ("c3", "2023-02-05", "t4", "Pending", 3, 2),
]


@pytest.fixture()
def lake(spark, scratch):
    products = spark.createDataFrame([("p1", "n", "c", None, 2.5, 1), ("p2", "n", "c", None, None, 1)],
                                     "product_id string, product_name string, category_id string, launch_date date, price double, missing_launch_date_flag int")
    stores = spark.createDataFrame([("s1", "a", "b", "japan"), ("s2", "a", "b", "x")], "store_id string, store_name string, city string, country string")
    return NightlyLake(spark, scratch, products.checkpoint(), stores.checkpoint())


def _batch(spark, number, exact=True):
    pick = lambda rows: [(*r[:-2], _at(r[-2])) for r in rows if (r[-1] == number if exact else r[-1] <= number)]
    return spark.createDataFrame(pick(SALES), RAW_SCHEMAS["sale_txns"]), spark.createDataFrame(pick(CLAIMS), RAW_SCHEMAS["warranty_claims"])


def _stored(lake):
    read = lambda layer, name: read_table(lake.spark, lake.root, layer, name)
    return [lake.silver_sales.read(), read("silver", "warranty"), lake.gold_sales.read(), read("gold", "stores"), read("gold", "warranty")]


def _rebuilt(lake, number):
    raw_sales, raw_claims = _batch(lake.spark, number, exact=False)
    sales = silver.silver_sales(standardize_sales(raw_sales), lake.products, lake.stores)
    warranty = silver.silver_warranty(standardize_claims(raw_claims), sales)
    lines = gold.gold_sales(sales, lake.products)
    return [sales, warranty, lines, gold.gold_stores(lake.stores, lines), gold.gold_warranty(warranty, lines)]


def _rows(tables):
    return [sorted(map(tuple, t.collect()), key=str) for t in tables]


def test_batches_equal_a_rebuild(spark, lake, monkeypatch):
    lake.build(*_batch(spark, 0))
    lake.build(*_batch(spark, 2))  # Built already: changes nothing.
    assert _rows(_stored(lake)) == _rows(_rebuilt(lake, 0))

    def stop(*_):
        raise KeyboardInterrupt

    # The run is stopped after some tables are in place, and then started again.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(lake.gold_sales, "replace", stop)
        lake.refresh(*_batch(spark, 1), "one")
    report = {(r.layer, r.table_name): tuple(r[2:]) for r in lake.refresh(*_batch(spark, 1), "one").collect()}
    after = _rows(_rebuilt(lake, 1))
    assert _rows(_stored(lake)) == after
    assert report["silver", "sales"] == (1, 2, 1, 4) and report["silver", "warranty"] == (1, 1, 1, 2)
    assert [report[k][3] for k in report] == [len(rows) for rows in after]

    lake.refresh(*_batch(spark, 1), "one")
    again = lake.refresh(*_batch(spark, 1), "the same rows under another name").collect()
    assert _rows(_stored(lake)) == after and {tuple(r[2:5]) for r in again} == {(0, 0, 0)}

    lake.refresh(*_batch(spark, 2), "two")
    assert _rows(_stored(lake)) == _rows(_rebuilt(lake, 2))


def test_compare_versions(spark):
    schema = "k int, a string, b int"
    before = spark.createDataFrame([(1, "x", None), (2, "x", 1), (3, None, None)], schema)
    after = spark.createDataFrame([(1, "x", None), (2, "x", None), (4, "y", 1), (5, "y", 1)], schema)
    assert tuple(compare_versions(before, after, ["k"]).first()) == (2, 1, 1)


def test_a_batch_rewrites_only_the_months_it_touches(spark, lake):
    lake.build(*_batch(spark, 0))
    files = lambda: {os.path.relpath(p, lake.root) for p in glob.glob(f"{lake.root}/*/sales/_slice=*/*.parquet")}
    before = files()
    sales, claims = _batch(spark, 1)
    # Its earlier version was sold in March.
    lake.refresh(sales.filter("sale_id = 't4'"), claims.limit(0), "one")
    rewritten = {p.split("/")[-2] for p in before - files()}
    assert rewritten == {"_slice=2023-03"}
