"""Every job with reference SQL returns exactly the rows DuckDB computes from the SQL."""

from __future__ import annotations

import pytest

from starmart.oracle_compare import compare, duckdb_connection
from starmart.plans.catalog import JOBS
from starmart.plans.reference_sql import reference_sql

SQL = reference_sql()


def test_every_reference_sql_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    result = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in result.collect()]
    expected = duckdb_connection(data_dir).execute(SQL[name]).fetchall()
    diff = compare(rows, expected)
    assert diff is None, diff
