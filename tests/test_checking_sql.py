"""Each job with a checking statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from crease.operators import checking_sql
from crease.plans import jobs, stream_jobs
from tests.compare import diff, duckdb_rows, rows_of_spark

STATEMENTS = checking_sql()


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_checking_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of_spark(df)
    assert got == expected, diff(got, expected)
