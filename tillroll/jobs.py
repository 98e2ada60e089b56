"""Job entry points: each takes a session and the folder holding the five raw
extracts, and returns the job's result as a DataFrame.

Jobs that must persist a table write it under ``lake_root`` (by default a
folder per source under the session's shared ``spark.checkpoint.dir``) and
return the stored table.  Analyses read the Gold tables of the last full
refresh if the extracts have not changed since.  Otherwise they are a lazy plan
from the raw extracts to the answer, as is everything else.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.integrity import require_no_orphans as _require_no_orphans
from tillroll.plans import analyses, quality, rejects
from tillroll.plans import refresh as _refresh
from tillroll.plans.lake import RetailLake, StoredLake
from tillroll.session import default_lake_root
from tillroll.sources.layers import write_table
from tillroll.sources.raw import read_extract


def _lake(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> RetailLake:
    return RetailLake(spark, source_dir, as_of)


def _gold(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> RetailLake:
    """The lake to answer from: Gold as the last full refresh stored it, or
    derived from the extracts if there was none, it did not finish, the extracts
    have changed since, or its product ages are those of another year."""
    root = default_lake_root(spark, source_dir) if spark.conf.get("spark.checkpoint.dir", None) else None
    stored = root and _refresh.fitting_refresh(spark, source_dir, root, as_of)
    return StoredLake(spark, source_dir, stored) if stored else RetailLake(spark, source_dir, as_of)


def _gold_with_claims(spark: SparkSession, source_dir: str) -> RetailLake:
    """The same lake for a job that reads Gold claims, which need the sale lines several times."""
    lake = _gold(spark, source_dir)
    lake.store_sales()
    return lake


def _root(spark: SparkSession, source_dir: str, lake_root: str | None) -> str:
    return lake_root or default_lake_root(spark, source_dir)


# Standardized tables ---------------------------------------------------------
def standardize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category extract with lower-cased names and normalized id and name; one row per input row."""
    return _lake(spark, source_dir).std_categories


def standardize_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product extract with normalized text, strictly parsed launch dates and prices read from text."""
    return _lake(spark, source_dir).std_products


def standardize_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store extract with all four text columns normalized; nothing filled or dropped."""
    return _lake(spark, source_dir).std_stores


def standardize_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines with normalized ids, parsed sale dates and signed integer quantities."""
    return _lake(spark, source_dir).std_sales


def standardize_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warranty claims with normalized ids and status and parsed claim dates."""
    return _lake(spark, source_dir).std_claims


# Silver and Gold tables, written and read back --------------------------------
def _write(spark, source_dir, lake_root, layer, table, df) -> DataFrame:
    return write_table(df, _root(spark, source_dir, lake_root), layer, table)


def silver_category(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Silver categories: one row per standardized id, NULL id dropped."""
    return _write(spark, source_dir, lake_root, "silver", "category", _lake(spark, source_dir).silver_category)


def silver_products(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Silver products: deduped, median-filled prices, known categories only."""
    return _write(spark, source_dir, lake_root, "silver", "products", _lake(spark, source_dir).silver_products)


def silver_stores(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Silver stores: one row per id, names and countries filled."""
    return _write(spark, source_dir, lake_root, "silver", "stores", _lake(spark, source_dir).silver_stores)


def silver_sales(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Silver sale lines: latest version per (sale, product), orphans dropped."""
    return _write(spark, source_dir, lake_root, "silver", "sales", _lake(spark, source_dir).silver_sales)


def silver_warranty(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Silver claims: latest version per claim, claims on unknown sales dropped."""
    return _write(spark, source_dir, lake_root, "silver", "warranty", _lake(spark, source_dir).silver_warranty)


def gold_sales(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Gold sales: revenue, type, bucket and the same-day trailing revenue sum."""
    return _write(spark, source_dir, lake_root, "gold", "sales", _lake(spark, source_dir).gold_sales)


def gold_products(
    spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Write and return Gold products: price bucket and age in calendar years as of ``as_of``."""
    return _write(spark, source_dir, lake_root, "gold", "products", _lake(spark, source_dir, as_of).gold_products)


def gold_stores(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Gold stores: region, net revenue and revenue rank within the region."""
    return _write(spark, source_dir, lake_root, "gold", "stores", _lake(spark, source_dir).gold_stores)


def gold_warranty(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return Gold claims: product, days to claim, early-failure flag, claim percentage."""
    lake = _lake(spark, source_dir)
    lake.store_sales()
    return _write(spark, source_dir, lake_root, "gold", "warranty", lake.gold_warranty)


# Layer jobs ------------------------------------------------------------------
def bronze_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Copy the five extracts unchanged into Bronze; one row per extract with its row count."""
    return _refresh.bronze_ingest(spark, source_dir, _root(spark, source_dir, lake_root))


def csv_ingest(spark: SparkSession, csv_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the extracts from CSV files into Bronze; rows, filled values and characters of every column."""
    from tillroll.plans.csv_landing import control_totals, land_csv

    return control_totals(land_csv(spark, csv_dir, _root(spark, csv_dir, lake_root))[0])


def csv_quarantine(spark: SparkSession, csv_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load the extracts from CSV files into Bronze; the broken records, which went to quarantine instead."""
    from tillroll.plans.csv_landing import land_csv

    return land_csv(spark, csv_dir, _root(spark, csv_dir, lake_root))[1]


def full_refresh(
    spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Rebuild Bronze, Silver and Gold under the lake root and store the six analyses; one row per layer table."""
    return _refresh.full_refresh(spark, source_dir, _root(spark, source_dir, lake_root), as_of).tables


# Quarantine ------------------------------------------------------------------
def sales_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine the standardized sale lines Silver leaves out, with the first rule that removed each."""
    lake = _lake(spark, source_dir)
    df = rejects.sales_rejects(lake.std_sales, lake.silver_products, lake.silver_stores)
    return _write(spark, source_dir, lake_root, "quarantine", "sales", df)


def claims_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine the standardized claims Silver leaves out, with the first rule that removed each."""
    lake = _lake(spark, source_dir)
    df = rejects.claims_rejects(lake.std_claims, lake.silver_sales)
    return _write(spark, source_dir, lake_root, "quarantine", "warranty", df)


def products_rejects(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine the standardized products Silver leaves out, with the first rule that removed each."""
    lake = _lake(spark, source_dir)
    df = rejects.products_rejects(lake.std_products, lake.silver_category)
    return _write(spark, source_dir, lake_root, "quarantine", "products", df)


# Quality ---------------------------------------------------------------------
def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of every standardized table."""
    return quality.null_counts(_lake(spark, source_dir).standardized())


def duplicate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and surplus whole-row copies per standardized table."""
    return quality.duplicate_row_count(_lake(spark, source_dir).standardized())


def duplicate_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys and surplus keys per standardized table, NULL counted once."""
    return quality.duplicate_key_count(_lake(spark, source_dir).standardized())


def orphan_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows without a parent for the four star-schema relationships, before cleaning."""
    return quality.orphan_counts(_lake(spark, source_dir).standardized())


def _checkpointed_silver(standardized: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables under their profile names, checkpointed parent-first so
    each is computed once from checkpointed parents and the checks that read a
    table several times do not recompute its cleaning."""
    from tillroll.plans import silver

    category = silver.silver_category(standardized["categories"]).checkpoint()
    products = silver.silver_products(standardized["products"], category).checkpoint()
    stores = silver.silver_stores(standardized["stores"]).checkpoint()
    sales = silver.silver_sales(standardized["sales"], products, stores).checkpoint()
    warranty = silver.silver_warranty(standardized["warranty"], sales).checkpoint()
    return {"categories": category, "products": products, "stores": stores, "sales": sales, "warranty": warranty}


def require_no_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate over Silver: raise naming the column and count if any foreign key lacks a parent."""
    return _require_no_orphans(quality.orphan_counts(_checkpointed_silver(_lake(spark, source_dir).standardized())))


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long quality profile of the standardized tables."""
    return quality.profile_tables(_lake(spark, source_dir).standardized())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-zero findings per standardized table, or one all-clear row."""
    return quality.quality_report(quality.profile_tables(_lake(spark, source_dir).standardized()))


def quality_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality profile after standardization and after Silver cleaning, side by side."""
    # Stored once, as the profile and the cleaning read every table several times.
    standardized = {name: df.checkpoint() for name, df in _lake(spark, source_dir).standardized().items()}
    return quality.quality_before_after(standardized, _checkpointed_silver(standardized))


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys per table and how many of them carry conflicting values."""
    return quality.duplicate_conflicts(_lake(spark, source_dir).standardized())


def parse_failure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values present but unparsable, per parsed date and number column."""
    raw = {name: read_extract(spark, source_dir, name) for name in quality.PARSED_COLUMNS}
    return quality.parse_failure_counts(raw)


def date_format_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw date column splits between ISO, day-first, unparsable and missing."""
    raw = {name: read_extract(spark, source_dir, name) for name in quality.DATE_COLUMNS}
    return quality.date_format_mix(raw)


def unmapped_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver store countries the region lookup does not know, with store counts."""
    return analyses.unmapped_countries(_lake(spark, source_dir).silver_stores)


def integrity_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each foreign key drops when enforced parent-first."""
    from tillroll.plans.integrity import integrity_cascade as _cascade

    lake = _lake(spark, source_dir)
    return _cascade(
        lake.products_before_fk, lake.sales_before_fk, lake.claims_before_fk, lake.silver_category, lake.silver_stores
    )


# Analyses ----------------------------------------------------------------------
def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue total, mean and sample deviation per category, largest first."""
    lake = _gold(spark, source_dir)
    return analyses.category_revenue(lake.gold_lines, lake.gold_products, lake.gold_category)


def store_vs_region(spark: SparkSession, source_dir: str, region: str = "APAC") -> DataFrame:
    """Stores of one region (APAC by default) against the region's mean store revenue."""
    return analyses.store_vs_region(_gold(spark, source_dir).gold_stores, region)


def product_age_performance(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue, net units and distinct products sold per product age."""
    lake = _gold(spark, source_dir, as_of)
    return analyses.product_age_performance(lake.gold_lines, lake.gold_products)


def early_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early failures per net unit sold and mean days to claim, per claimed product."""
    lake = _gold_with_claims(spark, source_dir)
    return analyses.early_failure_risk(lake.gold_lines, lake.gold_warranty)


def top_failure_risk(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest early-failure rate."""
    return analyses.top_failure_risk(early_failure_risk(spark, source_dir), k)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain revenue per dated day."""
    return analyses.daily_revenue(_gold(spark, source_dir).gold_lines)


def revenue_momentum(
    spark: SparkSession, source_dir: str, start: str = "2023-01-01", end: str = "2024-01-01"
) -> DataFrame:
    """Daily revenue with a trailing seven-row sum, cut to ``[start, end)`` after the window."""
    return analyses.revenue_momentum(daily_revenue(spark, source_dir), start, end)


def revenue_momentum_days(
    spark: SparkSession, source_dir: str, start: str = "2023-01-01", end: str = "2024-01-01"
) -> DataFrame:
    """Daily revenue with a trailing seven-calendar-day sum, cut after the window."""
    return analyses.revenue_momentum_days(daily_revenue(spark, source_dir), start, end)


def region_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores, stores with sales and revenue per region, unknown region included."""
    return analyses.region_revenue_summary(_gold(spark, source_dir).gold_stores)


def store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, net units and revenue per store and sale date."""
    return analyses.store_daily_revenue(_gold(spark, source_dir).gold_lines)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, net units and revenue per category and calendar month."""
    lake = _gold(spark, source_dir)
    return analyses.category_monthly_revenue(lake.gold_lines, lake.gold_products)


def category_yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year with growth over the previous year."""
    lake = _gold(spark, source_dir)
    return analyses.category_yearly_revenue(lake.gold_lines, lake.gold_products)


def product_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by revenue within their category, with their revenue share."""
    lake = _gold(spark, source_dir)
    return analyses.product_revenue_rank(lake.gold_lines, lake.gold_products)


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, units returned and the return rate per product."""
    return analyses.return_rate_by_product(_gold(spark, source_dir).gold_lines)


def revenue_bucket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per category and revenue bucket."""
    lake = _gold(spark, source_dir)
    return analyses.revenue_bucket_mix(lake.gold_lines, lake.gold_products)


def price_bucket_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, products sold, lines, net units and revenue per price bucket."""
    lake = _gold(spark, source_dir)
    return analyses.price_bucket_performance(lake.gold_lines, lake.gold_products)


def claims_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, claim rows and early failures per category and repair status."""
    lake = _gold_with_claims(spark, source_dir)
    return analyses.claims_by_status(lake.gold_warranty, lake.gold_products)


def early_failure_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows and the early-failure share per store that sold the product."""
    lake = _gold_with_claims(spark, source_dir)
    return analyses.early_failure_by_store(lake.gold_warranty, lake.gold_lines)


def sale_rolling_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated line with the chain revenue of the trailing seven calendar days."""
    return analyses.sale_rolling_revenue_days(_gold(spark, source_dir).gold_lines)


def product_claim_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines, claims and claim percentage per sold product, unclaimed included."""
    lake = _gold_with_claims(spark, source_dir)
    return analyses.product_claim_rate(lake.gold_lines, lake.gold_warranty)


def top_stores_per_region(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The top ``k`` stores by revenue in each known region, ties kept."""
    return analyses.top_stores_per_region(_gold(spark, source_dir).gold_stores, k)


def days_to_claim_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows, claims and early failures per number of days from sale to claim."""
    return analyses.days_to_claim_distribution(_gold_with_claims(spark, source_dir).gold_warranty)


def missing_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days without sales between the first and last sale date, with gap lengths."""
    return analyses.missing_sale_days(daily_revenue(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue totals of Gold sales, stores, categories, ages and days, which must agree."""
    lake = _gold(spark, source_dir)
    g_sales, g_products = lake.gold_lines, lake.gold_products
    return analyses.revenue_reconciliation(
        g_sales,
        lake.gold_stores,
        analyses.category_revenue(g_sales, g_products, lake.gold_category),
        analyses.product_age_performance(g_sales, g_products),
        analyses.daily_revenue(g_sales),
    )


def late_sales_report(spark: SparkSession, source_dir: str, allowed_days: int = 2) -> DataFrame:
    """Per sale date: lines, lines arriving more than ``allowed_days`` late, worst lateness."""
    from tillroll.plans.arrivals import late_sales_report as _late

    return _late(_lake(spark, source_dir).std_sales, allowed_days)


# Merges and streams ----------------------------------------------------------
def _fixed_dimensions(spark: SparkSession, source_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Silver products and stores, written once so every batch reads files."""
    lake = _lake(spark, source_dir)
    products = write_table(lake.silver_products, root, "silver", "products")
    stores = write_table(lake.silver_stores, root, "silver", "stores")
    return products, stores


def sales_upsert_latest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Replay sale lines as one batch per arrival year, merging each into
    Silver sales; the result equals Silver sales over the whole input."""
    from tillroll.plans.upserts import SalesMerge, batches_by_arrival_year

    root = os.path.join(_root(spark, source_dir, lake_root), "upsert")
    products, stores = _fixed_dimensions(spark, source_dir, root)
    merger = SalesMerge(spark, root, products, stores)
    silver = None
    for batch_id, batch in enumerate(batches_by_arrival_year(read_extract(spark, source_dir, "sale_txns"))):
        silver = merger.merge(batch, batch_id)
    return silver


def claims_status_upsert(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Replay claims as one batch per arrival year, merging each into Silver
    warranty, so every claim ends with its latest status."""
    from tillroll.plans.upserts import ClaimsMerge, batches_by_arrival_year

    root = os.path.join(_root(spark, source_dir, lake_root), "upsert")
    sales = write_table(_lake(spark, source_dir).silver_sales, root, "silver", "sales_for_claims")
    merger = ClaimsMerge(spark, root, sales)
    silver = None
    for batch_id, batch in enumerate(batches_by_arrival_year(read_extract(spark, source_dir, "warranty_claims"))):
        silver = merger.merge(batch, batch_id)
    return silver


def nightly_refresh(
    spark: SparkSession, source_dir: str, since: str = "2024-12-31T00:00:00Z", lake_root: str | None = None
) -> DataFrame:
    """Apply the sale lines and claims that arrived from ``since`` on to the stored Silver and Gold tables.

    The tables are built from all earlier arrivals if there are none yet.
    Returns per table the keys inserted, changed and removed, and its rows.
    """
    from tillroll.plans.nightly import NightlyLake

    root = os.path.join(_root(spark, source_dir, lake_root), "nightly")
    products, stores = _fixed_dimensions(spark, source_dir, root)
    lake = NightlyLake(spark, root, products, stores)
    facts = [read_extract(spark, source_dir, name) for name in ("sale_txns", "warranty_claims")]
    # Rows without an arrival time belong to the batch.
    earlier = F.coalesce(F.col("loaded_at") < F.lit(since).cast("timestamp"), F.lit(False))
    lake.build(*[df.filter(earlier) for df in facts])
    return lake.refresh(*[df.filter(~earlier) for df in facts], batch=since.replace(":", ""))


def _stream_root(spark: SparkSession, source_dir: str, lake_root: str | None) -> str:
    return os.path.join(_root(spark, source_dir, lake_root), "stream")


def sales_stream_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stream the sale-line extract into Bronze exactly once; returns the Bronze table."""
    from tillroll.streaming.ingest import ingest_stream

    root = _stream_root(spark, source_dir, lake_root)
    return ingest_stream(
        spark,
        source_dir,
        "sale_txns",
        os.path.join(root, "bronze", "sale_txns"),
        os.path.join(root, "checkpoints", "sales_stream_ingest"),
    )


def claims_stream_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stream the claim extract into Bronze exactly once; returns the Bronze table."""
    from tillroll.streaming.ingest import ingest_stream

    root = _stream_root(spark, source_dir, lake_root)
    return ingest_stream(
        spark,
        source_dir,
        "warranty_claims",
        os.path.join(root, "bronze", "warranty_claims"),
        os.path.join(root, "checkpoints", "claims_stream_ingest"),
    )


def silver_sales_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep Silver sales current from the stream of sale lines; returns the table."""
    from tillroll.streaming.silver import run_sales_stream

    root = os.path.join(_stream_root(spark, source_dir, lake_root), "silver_sales")
    products, stores = _fixed_dimensions(spark, source_dir, root)
    return run_sales_stream(
        spark, source_dir, root, products, stores, os.path.join(root, "checkpoints", "silver_sales_stream")
    )


def daily_revenue_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep revenue per sale date current from the stream of sale lines; returns the table."""
    from tillroll.streaming.silver import run_sales_stream

    root = os.path.join(_stream_root(spark, source_dir, lake_root), "daily_revenue")
    products, stores = _fixed_dimensions(spark, source_dir, root)
    run_sales_stream(
        spark,
        source_dir,
        root,
        products,
        stores,
        os.path.join(root, "checkpoints", "daily_revenue_stream"),
        daily_table="daily_revenue",
    )
    return spark.read.parquet(os.path.join(root, "gold", "daily_revenue"))


def early_failure_alerts_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Keep an alert for every early failure while sale lines and claims stream in; returns the table."""
    from tillroll.streaming.alerts import run_alert_stream

    root = os.path.join(_stream_root(spark, source_dir, lake_root), "alerts")
    products, stores = _fixed_dimensions(spark, source_dir, root)
    return run_alert_stream(spark, source_dir, root, products, stores, os.path.join(root, "checkpoints", "alerts"))


# Approximate, trend and model reports -------------------------------------------
def approx_median_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median line revenue per category, with exact line counts."""
    from tillroll.plans import approx

    lake = _gold(spark, source_dir)
    return approx.approx_median_line_revenue(lake.gold_lines, lake.gold_products)


def approx_line_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of line revenue."""
    from tillroll.plans import approx

    return approx.approx_line_revenue_quantiles(_gold(spark, source_dir).gold_lines)


def approx_days_to_claim_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to claim per category."""
    from tillroll.plans import approx

    lake = _gold_with_claims(spark, source_dir)
    return approx.approx_days_to_claim_quantiles(lake.gold_warranty, lake.gold_products)


def approx_distinct_products_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct products sold per store, with exact line counts."""
    from tillroll.plans import approx

    return approx.approx_distinct_products_by_store(_gold(spark, source_dir).gold_lines)


def store_revenue_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores beyond Tukey's fences of store revenue within their region."""
    from tillroll.plans import trends

    return trends.store_revenue_outliers(_gold(spark, source_dir).gold_stores)


def demand_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue rises more than three deviations above the preceding four weeks."""
    from tillroll.plans import trends

    return trends.demand_spikes(_gold(spark, source_dir).gold_lines)


def promotion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each promotion in the calendar against that of ordinary days around it."""
    from tillroll.plans import trends
    from tillroll.plans.standardize import standardize

    calendar = trends.promotion_calendar(standardize(read_extract(spark, source_dir, "promotions"), "promotions"))
    return trends.promotion_impact(_gold(spark, source_dir).gold_lines, calendar)


def inferred_promotion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lift of unusually busy days over ordinary days, per year and overall, without a calendar."""
    from tillroll.plans import trends

    return trends.inferred_promotion_impact(_gold(spark, source_dir).gold_lines)


def revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Daily revenue forecast for ``horizon`` days from a trend and calendar model."""
    from tillroll.plans import forecasting

    return forecasting.revenue_forecast(_gold(spark, source_dir).gold_lines, horizon)


def early_failure_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early-failure probability of every dated line from a model trained on earlier lines."""
    from tillroll.plans import prediction
    from tillroll.plans.standardize import standardize

    lake = _gold_with_claims(spark, source_dir)
    checks = prediction.first_start(standardize(read_extract(spark, source_dir, "device_checks"), "device_checks"))
    return prediction.early_failure_prediction(lake.gold_lines, lake.gold_products, lake.gold_stores, lake.gold_warranty, checks)


def category_claim_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines, claim rows, claims, early failures and claims per 100 lines per category."""
    lake = _gold_with_claims(spark, source_dir)
    return analyses.category_claim_rate(lake.gold_lines, lake.gold_warranty, lake.gold_products)


def store_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and returned, return lines and the return rate per store."""
    return analyses.store_return_rate(_gold(spark, source_dir).gold_lines)


# Baskets, claims over time and load checks ------------------------------------------
def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought together and how much more often than by chance."""
    from tillroll.plans import assortment

    return assortment.product_bundles(_gold(spark, source_dir).gold_lines)


def product_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products observed and sold, units and revenue by months since launch."""
    from tillroll.plans import assortment

    lake = _gold(spark, source_dir)
    return assortment.product_lifecycle(lake.gold_lines, lake.gold_products)


def _watched(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillroll.plans import warranty_models

    lake = _gold_with_claims(spark, source_dir)
    return warranty_models.watched_lines(lake.gold_lines, lake.gold_products, lake.gold_warranty).checkpoint()


def warranty_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sold lines claimed within a number of days, per category."""
    from tillroll.plans import warranty_models

    return warranty_models.warranty_survival(_watched(spark, source_dir))


def warranty_reserve(spark: SparkSession, source_dir: str, horizon_days: int = 365) -> DataFrame:
    """First claims that sold lines will still bring within ``horizon_days``, per category."""
    from tillroll.plans import warranty_models

    return warranty_models.warranty_reserve(_watched(spark, source_dir), horizon_days)


def recall_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and months of sale with more early failures than chance explains."""
    from tillroll.plans import warranty_models

    lake = _gold_with_claims(spark, source_dir)
    return warranty_models.recall_signals(lake.gold_lines, lake.gold_warranty)


def month_close_restatement(spark: SparkSession, source_dir: str, close_days: int = 3) -> DataFrame:
    """Revenue per month as known at its close and now, with the lines that differ."""
    from tillroll.plans import history

    lake = _lake(spark, source_dir)
    return history.month_close_restatement(lake.std_sales, lake.silver_products, lake.silver_stores, close_days)


def claim_status_history(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return every claim's periods of unchanged date, sale and status."""
    from tillroll.plans import history

    lake = _lake(spark, source_dir)
    df = history.claim_status_history(lake.std_claims, lake.silver_warranty)
    return _write(spark, source_dir, lake_root, "history", "warranty", df)


def load_quality_watch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per day of arrival and column, with an alarm if they are no chance."""
    from tillroll.plans.load_watch import load_quality_watch as _watch

    lake = _lake(spark, source_dir)
    return _watch({"sales": lake.std_sales, "warranty": lake.std_claims})


def gold_analyses(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Answer the six analyses from stored Gold, built first if there is none that fits the extracts, and store them."""
    root = _root(spark, source_dir, lake_root)
    if not _refresh.fitting_refresh(spark, source_dir, root):
        _refresh.full_refresh(spark, source_dir, root)
    return _refresh.store_analyses(StoredLake(spark, source_dir, _refresh.current_refresh(spark, root)), root)
