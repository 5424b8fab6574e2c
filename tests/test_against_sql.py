"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from lapsewatch.cli import discover_jobs
from lapsewatch.plain_sql import load_sql, list_statement_names
from tests.comparing import assert_same_table, run_sql

JOBS = discover_jobs()

# Streaming jobs are compared in their own tests, across multiple micro-batches and a restart.
BATCH_JOBS = [
    name
    for name in JOBS
    if name in list_statement_names() and not name.startswith("stream")
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        JOBS[name](spark, data_dir).toArrow(), run_sql(load_sql(name), data_dir)
    )


def test_feature_table_schema_and_values_match_reference_sql(mart, data_dir):
    assert len(mart.columns) == 107
    assert_same_table(mart.toArrow(), run_sql(load_sql("feature_table"), data_dir))
