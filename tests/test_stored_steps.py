"""Jobs that read the sale lines several times clean them once."""

import pytest

from tillroll import jobs


@pytest.mark.parametrize("job", [jobs.product_claim_rate, jobs.quality_before_after])
def test_raw_lines_are_not_read_again(spark, sample_dir, job):
    assert "sale_txns" not in job(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("sale_txns" in f for f in job(spark, sample_dir).inputFiles())
