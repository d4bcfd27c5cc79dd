"""Plan shapes: JVM-side expressions only, pruned scans, no cartesian joins."""

from __future__ import annotations

import pytest

from fieldspark.plans import farm, farm_jobs, fraud_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [farm_jobs.stg_sensor, farm_jobs.stg_crop, farm_jobs.stg_pest,
                                 farm_jobs.int_crop_pest, farm_jobs.yield_by_crop_and_pest,
                                 fraud_jobs.txn_duplicate_labels, fraud_jobs.txn_duplicate_rows,
                                 fraud_jobs.txn_label_encode, fraud_jobs.txn_monthly_activity])
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = fraud_jobs.txn_by_country(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<country_code:string>" in plan or "struct<country_code:string>" in plan


def test_minute_aggregate_has_one_shuffle(spark, sf001):
    plan = physical(farm_jobs.stg_sensor(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [farm_jobs.stg_sensor, farm_jobs.stg_soil, farm_jobs.stg_weather])
def test_means_use_no_integer_division_of_decimals(spark, sf001, job):
    """It strips trailing zeros one by one and would take longer than the rest of the job."""
    assert " div " not in physical(job(spark, sf001))


def test_field_conditions_use_no_integer_division_of_decimals(spark, sf001):
    """The fact averages twice, per sensor and per minute."""
    fact = farm.fact_sensor(*[stage(spark, sf001) for stage in (farm_jobs.stg_sensor, farm_jobs.stg_weather, farm_jobs.stg_soil)])
    assert " div " not in physical(fact)
