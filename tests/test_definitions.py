"""Test each job against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from citytraits import duckdb_sql
from tests.compare import assert_matches_sql
from tests.runs import JOBS, get_selected_jobs

JOBS_REQUIRING_OTHER_INPUT = {
    "timeline_fetch_remote",
    "personality_scoring_remote",
    "raw_lines_ingest",
}


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def tables(request, runs) -> Path:
    data_dir = request.getfixturevalue(request.param)
    for job in get_selected_jobs(request):
        runs.start(job, data_dir)
    return data_dir


@pytest.mark.parametrize("job", duckdb_sql.names())
def test_job_matches_reference_sql(runs, tables, job):
    assert_matches_sql(runs.result(job, tables), job, tables)


@pytest.mark.parametrize(
    "job", sorted(JOBS.keys() - duckdb_sql.names() - JOBS_REQUIRING_OTHER_INPUT)
)
def test_job_without_sql_returns_rows_with_no_unexpected_nulls(runs, tables, job):
    result = runs.result(job, tables)
    nullable_columns = {"actual", "city"}
    assert (result.num_rows == 0) == tables.name.startswith("empty")
    assert not [
        name
        for name in result.column_names
        if result[name].null_count and name not in nullable_columns
    ]
