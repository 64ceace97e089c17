"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from factorframe.jobs import (
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    files,
    files_sql,
    matrix,
    matrix_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.support.tables import assert_same_rows

SQL_MODULES = {
    matrix: matrix_sql,
    files: files_sql,
    factors: factors_sql,
    evaluation: evaluation_sql,
    serving: serving_sql,
    streams: streams_sql,
}
JOB_SQL_CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in SQL_MODULES.items()
    for name, job in vars(job_module).items()
    if name.islower() and hasattr(sql_module, name.upper())
]


def assert_job_matches_sql(spark, tables, job, sql):
    result_df = job(spark, tables.path)
    expected = tables.arrow(sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_reference_sql(spark, tables, job, sql):
    assert_job_matches_sql(spark, tables, job, sql)


@pytest.mark.parametrize(("job", "sql"), JOB_SQL_CASES)
def test_job_matches_reference_sql_on_empty_input(spark, empty, job, sql):
    assert_job_matches_sql(spark, empty, job, sql)
