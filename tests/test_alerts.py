"""Alerts follow the streams of sale lines and claims, in whatever order they arrive."""

import datetime as dt

from tillroll.sources.raw import RAW_SCHEMAS
from tillroll.streaming.alerts import run_alert_stream

SOLD, CLAIMED = dt.date(2023, 1, 1), dt.date(2023, 1, 11)


def test_claims_wait_for_their_sales(spark, scratch):
    products = spark.createDataFrame([("p1", 2.5)], "product_id string, price double")
    stores = spark.createDataFrame([("s1", "a", "b", "japan")], "store_id string, store_name string, city string, country string")

    def land(name, day, *rows):
        arrived = dt.datetime(2023, 2, day)
        spark.createDataFrame([(*r, arrived) for r in rows], RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{scratch}/in/{name}-{day}.parquet")

    def alerts():
        table = run_alert_stream(spark, f"{scratch}/in", f"{scratch}/lake", products, stores, f"{scratch}/progress", buckets=2)
        return sorted(map(tuple, table.collect()))

    land("warranty_claims", 1, ("c1", "2023-01-11", "t1", "Pending"), ("c2", "2023-01-11", "t2", "Pending"), ("c2", "2023-01-11", "t2", "Pending"))
    land("sale_txns", 1, ("t2", "2023-01-01", "s1", "p1", "1"))
    first = ("c2", "p1", "t2", "s1", SOLD, CLAIMED, 10)
    assert alerts() == [first]
    # The first claim's sale arrives, and the second one's sale turns out to be too long ago.
    land("sale_txns", 2, ("t1", "2023-01-01", "s1", "p1", "1"), ("t2", "2022-01-01", "s1", "p1", "1"))
    second = ("c1", "p1", "t1", "s1", SOLD, CLAIMED, 10)
    assert alerts() == [second]
    assert alerts() == [second]
