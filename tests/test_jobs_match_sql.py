"""Test that every job with an SQL definition returns the same result as that query."""

import pytest

from tests.support import SQL_DEFINITIONS, assert_same_rows

SQL_TEST_CASES = [
    pytest.param(sql, id=name, marks=pytest.mark.job(name))
    for name, sql in SQL_DEFINITIONS.items()
]


@pytest.mark.parametrize("sql", SQL_TEST_CASES)
def test_job_matches_reference_sql(tables, outcome, sql):
    assert outcome.columns == tables.columns(sql)
    assert_same_rows(outcome.rows, tables.sql(sql))
