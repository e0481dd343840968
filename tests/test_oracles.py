"""Every job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

import os

import pytest

from rfmlens.catalog import JOBS
from rfmlens.compare import diff, duckdb_views

WITH_SQL = sorted(name for name, job in JOBS.items() if job.sql is not None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_views(path)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    n_spark, n_sql, only_spark, only_sql = diff(JOBS[name].run(spark, path), con, JOBS[name].sql)
    assert (only_spark, only_sql) == ([], []), f"{name}: {n_spark} rows vs {n_sql}"
