"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fieldspark.plans import farm_jobs, fraud_jobs, reference_sql
from helpers import assert_same_rows, duckdb_result

JOBS = {**{n: getattr(fraud_jobs, n) for n in dir(fraud_jobs)},
        **{n: getattr(farm_jobs, n) for n in dir(farm_jobs)}}


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, sf001, name):
    actual = JOBS[name](spark, sf001)
    expected = duckdb_result(sf001, reference_sql.load(name))
    assert list(expected.columns) == actual.columns
    assert_same_rows(actual, expected)
