"""Crawl-log and run jobs compared with their reference SQL."""

import pytest

from table_compare import assert_same, duck, sf_dir
from pagetables import jobs
from pagetables.operators import runs

CASES = [
    (jobs.run_timings_from_log, runs.RUN_TIMINGS_FROM_LOG_SQL),
    (jobs.fetch_failures_by_url, runs.FETCH_FAILURES_BY_URL_SQL),
    (jobs.run_outcome_summary, runs.RUN_OUTCOME_SUMMARY_SQL),
    (jobs.run_reconciliation, runs.RUN_RECONCILIATION_SQL),
    (jobs.stopped_run_resume_points, runs.STOPPED_RUN_RESUME_POINTS_SQL),
    (jobs.run_diff, runs.RUN_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same(job(spark, d), duck(d), sql)
