"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from postlens.plans import backfill, daily, duckdb_statements, queries, streams
from tests.helpers import assert_same_rows, data_dir

JOBS = {name: getattr(queries, name, None) or getattr(streams, name, None) or getattr(backfill, name, None)
        or getattr(daily, name)
        for name in duckdb_statements.available()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement_on_dirty_tables(spark, data_root, name):
    folder = data_dir("odd")
    assert_same_rows(JOBS[name](spark, folder), duckdb_statements.statement(name), folder)
