"""Tests that job output matches the reference SQL run in DuckDB."""

import duckdb
import pytest

from spendloom.llm import jobs, jobs_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
    ],
    ids=["near_duplicate_groups", "repeated_passages", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, sample, job, sql):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'")
    actual = job(spark, sample)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
