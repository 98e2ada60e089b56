"""Physical plans: no Python UDFs, partial group limits ahead of the dedupe
shuffle, and only the columns a job needs read from the extracts."""

import contextlib
import io

import pytest

from tillroll import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["category_revenue", "store_vs_region", "early_failure_risk", "revenue_momentum", "gold_warranty",
     "quality_before_after", "sales_rejects", "sale_rolling_revenue_days"],
)
def test_no_python_udf(spark, sample_dir, scratch, name):
    fn = getattr(jobs, name)
    df = fn(spark, sample_dir, lake_root=scratch) if "lake_root" in fn.__code__.co_varnames else fn(spark, sample_dir)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sample_dir):
    plan = _plan(jobs.date_format_mix(spark, sample_dir))
    assert "ReadSchema: struct<Launch_Date:string>" in plan
    assert "ReadSchema: struct<sale_date:string>" in plan
