"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from caseload.plans.index import discover_jobs, load_job_sql
from caseload.session import SLICE_ROWS, session_setting
from tests.support.rows import assert_matches_sql, get_executed_plan

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_job_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases_and_skewed_data(
    spark, odd_tables, name
):
    with (
        session_setting(spark, SLICE_ROWS, "300"),
        session_setting(spark, "spark.sql.session.timeZone", "Europe/Paris"),
    ):
        result = JOBS_WITH_SQL[name](spark, odd_tables)
        assert_matches_sql(result, load_job_sql(JOBS_WITH_SQL[name]), odd_tables)
    assert not any(
        node in get_executed_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
