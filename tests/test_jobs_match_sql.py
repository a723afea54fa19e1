"""Tests that every batch job with reference SQL matches it, on both small- and large-table code paths."""

import pytest

from cohortwise.catalog import discover_jobs
from tests.support import assert_same_rows, run_sql, get_reference_sql

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if get_reference_sql(job) and not name.startswith("stream_")
}

# Together, these jobs cover every sliced window, salted join and distributed summary.
JOBS_WITH_LARGE_TABLE_PATHS = [
    "advise_requests",
    "advise_requests_as_of",
    "advise_within_school",
    "cluster_outliers",
    "decision_history",
    "describe_dataset",
    "fact_inheritance",
    "intake_profile_shift",
    "preprocessor_apply",
    "roster_incremental_load",
    "roster_quarantine",
    "roster_row_numbers",
    "roster_typed_fields",
    "silhouette_exact",
    "students_upsert",
    "urgency_rank",
]


def assert_matches_sql(spark, job_name: str, data_dir: str) -> None:
    expected = run_sql(get_reference_sql(JOBS[job_name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[job_name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_TABLE_PATHS)
def test_matches_sql_on_large_table_paths(spark, odd_dir, as_if_large, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["advise_cohort", "cluster_summary", "concept_rollup", "roster_advise"]
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)
