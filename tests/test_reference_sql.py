"""Every query with reference SQL returns the same rows as DuckDB running that
SQL over the same raw extracts: the smallest sample and the copy with NULLs,
repeated rows and repeated keys."""

import os

import pytest

from oracle import compare, duckdb_rows
from tillroll import jobs
from tillroll.plans.reference_sql import available, reference_sql

SOURCES = ("sf0.001", "odd")


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, source, name):
    src = os.path.join(data_dir, source)
    if not os.path.isdir(src):
        pytest.skip(f"no {source} tables")
    df = getattr(jobs, name)(spark, src)
    rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duckdb_rows(src, reference_sql(name))
    problems = compare(rows, df.columns, duck_cols, duck_rows)
    assert not problems, "\n".join(problems)
