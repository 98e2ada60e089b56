"""Text keys are sorted by their hash first; rows still match by the keys themselves."""

from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedupe_by_key
from tillroll.operators.joins import join_to_keys
from tillroll.plans.refresh import six_analyses


def _sorts(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Sort [", 1)[1] for line in plan.splitlines() if "Sort [" in line]


def test_dedupe_sorts_by_hash(spark):
    rows = [("a", None, 2), ("a", None, 1), (None, "a", 3), (None, None, 4), (None, None, 5), ("b", "a", 6)]
    kept = dedupe_by_key(spark.createDataFrame(rows, "k string, l string, v int"), ["k", "l"])
    assert sorted(r.v for r in kept.collect()) == [1, 3, 4, 6]
    assert _sorts(kept) and all(s.startswith("_w") for s in _sorts(kept))


def test_join_sorts_by_hash(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, None)], "k string, n int")
    keys = spark.createDataFrame([("a", 1), ("c", 2), (None, None)], "k2 string, n2 int").hint("merge")
    joined = join_to_keys(rows, "k", keys, "k2")
    assert sorted((r.k or "", r.n2) for r in joined.collect() if r.n2) == [("a", 1)] and joined.count() == 3
    assert _sorts(joined) and all(s.startswith("xxhash64(") for s in _sorts(joined))
    assert join_to_keys(rows, "n", keys, "n2", "inner").count() == 2


def test_momentum_reads_the_stored_days(spark, tmp_path, monkeypatch):
    from tillroll.plans import analyses

    read = []
    momentum = analyses.revenue_momentum
    monkeypatch.setattr(analyses, "revenue_momentum", lambda daily: read.extend(daily.inputFiles()) or momentum(daily))
    day = F.lit("2023-05-01").cast("date")
    sales = spark.range(3).select(
        F.lit("s").alias("sale_id"), F.lit("p").alias("product_id"), F.lit("st").alias("store_id"), day.alias("sale_date"),
        F.lit(1).alias("quantity"), F.lit(2.5).alias("total_revenue"),
    )
    products = spark.createDataFrame([("p", "c", 1)], "product_id string, category_id string, product_age_yrs int")
    category = spark.createDataFrame([("c", "phones")], "category_id string, category_name string")
    stores = spark.createDataFrame(
        [("st", "x", None, "japan", "APAC", 7.5, 1)],
        "store_id string, store_name string, city string, country string, store_region string, total_store_revenue double, rank_by_region int",
    )
    warranty = spark.createDataFrame([("p", 5, 1)], "product_id string, days_to_claim int, is_early_failure int")
    stored = six_analyses(category, products, sales, stores, warranty, str(tmp_path))
    assert read and all("/analyses/daily_revenue/" in path for path in read)
    assert len(stored) == 6 and stored["revenue_momentum"].first().rolling_7_day_revenue == 7.5
