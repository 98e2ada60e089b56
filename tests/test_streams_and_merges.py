"""Streams and merges give the batch result for any split, survive restarts
and leave a table unchanged when a batch is merged twice."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.lake import RetailLake
from tillroll.plans.upserts import ClaimsMerge, SalesMerge, arrival_years, batches_by_arrival_year
from tillroll.plans.refresh import current_refresh
from tillroll.session import default_lake_root
from tillroll.sources.layers import read_table
from tillroll.sources.raw import EXTRACTS, read_extract, stream_extract
from tillroll.streaming import ingest_stream, run_sales_stream


def _rows(df):
    # NULLs sort first, so rows with missing values compare.
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def _land(source_dir, landing, name, parts, start=0):
    """Copy an extract into ``parts`` arrival-ordered files in a landing folder."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(start, parts):
        pq.write_table(table.slice(i * step, step), os.path.join(landing, f"{name}-{i:03d}.parquet"))


def test_bronze_stream_survives_restart(spark, sample_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    bronze, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    table = pq.read_table(os.path.join(sample_dir, "sale_txns.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "sale_txns-000.parquet"))
    ingest_stream(spark, landing, "sale_txns", bronze, ckpt, max_files_per_trigger=1)
    pq.write_table(table.slice(half), os.path.join(landing, "sale_txns-001.parquet"))
    # A stop and restart: the same checkpoint resumes, the first file is not re-read.
    ingest_stream(spark, landing, "sale_txns", bronze, ckpt, max_files_per_trigger=1)
    result = ingest_stream(spark, landing, "sale_txns", bronze, ckpt)
    assert _rows(result) == _rows(read_extract(spark, sample_dir, "sale_txns"))


def test_silver_stream_equals_batch_silver(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "sf0.001")
    lake = RetailLake(spark, src)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(src, landing, "sale_txns", 4)
    root, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")
    products, stores = lake.silver_products.checkpoint(), lake.silver_stores.checkpoint()
    out = run_sales_stream(spark, landing, root, products, stores, ckpt, daily_table="daily", max_files_per_trigger=1)
    assert _rows(out) == _rows(lake.silver_sales)
    from tillroll.plans import analyses

    daily = spark.read.parquet(os.path.join(root, "gold", "daily"))
    assert _rows(daily) == _rows(analyses.daily_revenue(lake.gold_lines))


def test_sales_merge_any_split_and_idempotent(spark, sample_dir, scratch):
    lake = RetailLake(spark, sample_dir)
    raw = read_extract(spark, sample_dir, "sale_txns")
    products, stores = lake.silver_products.checkpoint(), lake.silver_stores.checkpoint()
    expected = _rows(lake.silver_sales)
    # Batches by arrival quarter, merged newest first: the split and order must not matter.
    quarter = F.date_trunc("quarter", "loaded_at")
    quarters = sorted({r.q for r in raw.select(quarter.alias("q")).distinct().collect()})
    merger = SalesMerge(spark, os.path.join(scratch, "a"), products, stores)
    out = None
    for i, q in enumerate(reversed(quarters)):
        out = merger.merge(raw.filter(quarter == F.lit(q)), i)
    assert _rows(out) == expected
    again = merger.merge(raw, len(quarters))
    again = merger.merge(raw, len(quarters) + 1)
    assert _rows(again) == expected


def test_claims_merge_equals_silver_warranty(spark, sample_dir, scratch):
    lake = RetailLake(spark, sample_dir)
    raw = read_extract(spark, sample_dir, "warranty_claims")
    merger = ClaimsMerge(spark, scratch, lake.silver_sales.checkpoint())
    first = merger.merge(raw.filter(F.year("loaded_at") < 2023), 0)
    assert first.count() <= lake.silver_warranty.count()
    out = merger.merge(raw.filter(F.year("loaded_at") >= 2023), 1)
    assert _rows(out) == _rows(lake.silver_warranty)


def test_daily_totals_follow_corrected_lines_and_prices(spark, scratch):
    import datetime as dt

    from tillroll.sources.raw import RAW_SCHEMAS

    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    stores = spark.createDataFrame([("st-1", "n", "c", "japan")], "store_id string, store_name string, city string, country string")

    def daily_after(name, rows, price):
        products = spark.createDataFrame(
            [("p-1", "n", "c", None, price, 1)],
            "product_id string, product_name string, category_id string, launch_date date, price double, "
            "missing_launch_date_flag int",
        )
        lines = spark.createDataFrame(rows, RAW_SCHEMAS["sale_txns"]).toArrow()
        pq.write_table(lines, os.path.join(landing, f"sale_txns-{name}.parquet"))
        run_sales_stream(spark, landing, scratch, products, stores, ckpt, daily_table="daily")
        daily = spark.read.parquet(os.path.join(scratch, "gold", "daily"))
        return sorted((r.sale_date.day, r.daily_revenue) for r in daily.collect())

    t0, t1, t2 = dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 1), dt.datetime(2023, 3, 1)
    first = [("TX-1", "2023-01-01", "ST-1", "P-1", "2", t0), ("TX-2", "2023-01-01", "ST-1", "P-1", "1", t0)]
    assert daily_after("0", first, 10.0) == [(1, 30.0)]
    # A correction of TX-1 moves it to another date with a new quantity; TX-3 is new.
    second = [("TX-1", "2023-01-05", "ST-1", "P-1", "5", t1), ("TX-3", "2023-01-05", "ST-1", "P-1", "1", t1)]
    assert daily_after("1", second, 10.0) == [(1, 10.0), (5, 60.0)]
    # The same lines again change nothing.
    assert daily_after("2", second, 10.0) == [(1, 10.0), (5, 60.0)]
    # The price rises to 12 before TX-2 is corrected: every line counts at the new price.
    assert daily_after("3", [("TX-2", "2023-01-01", "ST-1", "P-1", "3", t2)], 12.0) == [(1, 36.0), (5, 72.0)]


def _as_folders(sample_dir, target):
    """Copy the extracts in the layout of large ones: a folder of part files each."""
    for name in EXTRACTS:
        table = pq.read_table(os.path.join(sample_dir, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
        pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))


def test_streams_read_extracts_stored_as_folders(spark, sample_dir, scratch):
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "lake")
    _as_folders(sample_dir, source)
    for stream, name in ((jobs.sales_stream_ingest, "sale_txns"), (jobs.claims_stream_ingest, "warranty_claims")):
        assert stream(spark, source, lake_root=root).count() == pq.read_table(os.path.join(sample_dir, f"{name}.parquet")).num_rows
    assert _rows(jobs.silver_sales_stream(spark, source, lake_root=root)) == _rows(jobs.silver_sales(spark, source, lake_root=root))
    assert _rows(jobs.daily_revenue_stream(spark, source, lake_root=root)) == _rows(jobs.daily_revenue(spark, source))


def test_stream_without_matching_files_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        stream_extract(spark, scratch, "sale_txns")


def test_arrival_years_follow_the_session_time_zone(spark):
    raw = spark.sql("select timestamp'2023-06-01 00:00:00Z' as loaded_at union all select timestamp'2024-01-01 02:00:00Z'")
    for zone, years in (("UTC", [2023, 2024]), ("America/New_York", [2023])):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert arrival_years(raw) == years
            assert sum(b.count() for b in batches_by_arrival_year(raw)) == 2
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_analyses_read_stored_gold_after_a_refresh(spark, sample_dir, scratch):
    source = os.path.join(scratch, "source")
    _as_folders(sample_dir, source)
    # Deviations differ in their last digits with the order of rows.
    exact = ["category_id", "category_name", "total_revenue", "avg_txn_revenue"]
    before = _rows(jobs.category_revenue(spark, source).select(exact))
    jobs.full_refresh(spark, source)
    after = jobs.category_revenue(spark, source)
    assert _rows(after.select(exact)) == before
    assert all("/gold/" in path for path in after.inputFiles())
    refreshed = current_refresh(spark, default_lake_root(spark, source))
    stored = read_table(spark, refreshed, "analyses", "category_revenue")
    assert _rows(stored.select(exact)) == before
    names = ["store_vs_region", "product_age_performance", "early_failure_risk", "daily_revenue", "revenue_momentum"]
    assert all(read_table(spark, refreshed, "analyses", n).count() for n in names)


def test_stored_gold_is_left_when_it_no_longer_fits(spark, sample_dir, scratch, monkeypatch):
    source = os.path.join(scratch, "source")
    _as_folders(sample_dir, source)
    from_stored = lambda: any("/gold/" in path for path in jobs.product_age_performance(spark, source).inputFiles())
    jobs.full_refresh(spark, source, as_of="2001-01-01")
    assert not from_stored()
    jobs.full_refresh(spark, source)
    assert from_stored()

    # A sale line that arrives later counts at once.
    folder = os.path.join(source, "sale_txns.parquet")
    line = pq.read_table(os.path.join(folder, "part-0.parquet")).slice(0, 1).to_pylist()[0]
    sold = jobs.daily_revenue(spark, source).count()
    schema = pq.read_schema(os.path.join(folder, "part-0.parquet"))
    new = RetailLake(spark, source).silver_sales.select("store_id", "product_id").first()
    line |= {"sale_id": "late-1", "sale_date": "1999-12-31", "quantity": "1", **new.asDict()}
    pq.write_table(pa.Table.from_pylist([line], schema), os.path.join(folder, "part-2.parquet"))
    assert jobs.daily_revenue(spark, source).count() == sold + 1

    # Readers keep the Gold of the last whole refresh while another runs, and if it stops halfway.
    jobs.full_refresh(spark, source)
    assert from_stored()
    reader = jobs.product_age_performance(spark, source)
    answer = _rows(reader)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("tillroll.plans.refresh.gold.gold_stores", stop)
    with pytest.raises(RuntimeError):
        jobs.full_refresh(spark, source)
    assert from_stored()
    assert _rows(jobs.product_age_performance(spark, source)) == answer
    monkeypatch.undo()
    jobs.full_refresh(spark, source)
    assert _rows(reader) == answer
    assert not set(reader.inputFiles()) & set(jobs.product_age_performance(spark, source).inputFiles())
