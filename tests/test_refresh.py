"""Refreshing single days gives what a full build gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldspark.plans import farm, farm_jobs, farm_refresh
from fieldspark.sources.partitions import PartitionedStore
from fieldspark.sources.raw import read_feed
from helpers import assert_same_rows


def files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


@pytest.fixture()
def summer(spark, sf001, scratch) -> str:
    """The feeds from June 2024 on, and the readings without a time."""
    for name, pattern in (("sensor_raw", "2024-0[678]"), ("weather_raw", "^ *0?[678]/.*/2024"), ("soil_raw", "^ *0?[678]/.*/2024")):
        feed = read_feed(spark, sf001, name)
        feed.where(F.col("ts").isNull() | F.col("ts").rlike(pattern)).write.parquet(f"{scratch}/feeds/{name}.parquet")
    return f"{scratch}/feeds"


def test_refreshed_tables_equal_a_full_build(spark, summer, scratch, monkeypatch):
    scratch = f"{scratch}/tables"
    tables = farm_refresh.field_conditions(spark, summer, scratch)
    tables.refresh(until="2024-08-01 00:00:00")
    old = {name: {r.ts: r for r in tables.table(name).collect()} for name in farm_refresh.TABLES}
    stored_before = files(scratch)

    def stopped(*args):
        raise RuntimeError("stopped before the commit")
    with monkeypatch.context() as m:
        m.setattr(PartitionedStore, "commit", stopped)
        with pytest.raises(RuntimeError):
            tables.refresh()
    assert {r.ts: r for r in tables.table("fact_sensor").collect()} == old["fact_sensor"]

    report = tables.refresh().collect()
    full = {"dim_date": farm.dim_date(farm_jobs.stg_sensor(spark, summer)), "fact_sensor": farm_jobs.fact_sensor(spark, summer)}
    for name, df in full.items():
        assert_same_rows(tables.table(name), df)
        touched = {r.day: r for r in report if r.table_name == name}
        new = {r.ts: r for r in df.collect()}
        for ts in old[name].keys() | new.keys():
            if old[name].get(ts) != new.get(ts):
                assert (ts.date() if ts else None) in touched
        for day, r in touched.items():
            assert (r.rows_before, r.rows_after) == tuple(sum((t.date() if t else None) == day for t in rows) for rows in (old[name], new))
    days = {r.day for r in report}
    assert len(report) == 2 * len(days) and 0 < len(days) < len({t.date() for t in old["dim_date"] if t})
    assert all(files(scratch)[path] == at for path, at in stored_before.items())
    assert tables.refresh().count() == 0  # nothing new
    assert_same_rows(tables.table("fact_sensor"), full["fact_sensor"])
