"""Whole jobs over small feeds written as tables.  All feed rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fieldspark.operators.joins import missing_keys
from fieldspark.operators.quality import QualityCheckError
from fieldspark.plans import farm_jobs
from fieldspark.plans.feeds import feed_check, rejected_rows
from fieldspark.sources.raw import feed_schema

KEY = '""sensor_3_##**L1**""'
GOOD = {
    "sensor_raw": ('"S1"', '"2023-01-01 00:00:05"', "10", "50", "30", "100", "90", dt.datetime(2023, 1, 1)),
    "weather_raw": ("1/1/2023 0:00", "Claar", "2.0", "0.10"),
    "soil_raw": ("1/1/2023 0:00", "1", "2", "3", "4", "5", "6"),
    "crop_raw": ("1/1/2023 0:00", "Cron", "10", "Seedling", "Aphids"),
    "pest_raw": ("1/1/2023 0:00", "Aphiods", "Aphids: infestation deteced. Act.", "Hihg"),
    "irrigation_raw": (KEY, "1/1/2023 0:00", "Driip", "Wel", "5"),
    "location_raw": (KEY, "Field", "1.5", "2.5", "10.25", "North"),
}


def write_feeds(spark, folder, **extra):
    for name, row in GOOD.items():
        spark.createDataFrame([row, *extra.get(name, [])], feed_schema(name)).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def changed(name, column, value):
    row = list(GOOD[name])
    row[feed_schema(name).fieldNames().index(column)] = value
    return tuple(row)


BAD = [("sensor_raw", "temperature", "warm"), ("sensor_raw", "ts", '"noon"'), ("sensor_raw", "sensor_id", '"S12345678"'),
       ("crop_raw", "crop_yield", "much"), ("crop_raw", "ts", "13/13/2023 0:00"), ("crop_raw", "pest_issue", "x" * 17),
       ("weather_raw", "wind_speed", "99999"), ("irrigation_raw", "irrigation_duration_min", "long"),
       ("location_raw", "region", "x" * 17), ("pest_raw", "pest_severity", "Very High")]
READERS = {"sensor_raw": [farm_jobs.dim_date, farm_jobs.fact_sensor, farm_jobs.sensor_minutes_by_sensor],
           "crop_raw": [farm_jobs.dim_crop, farm_jobs.fact_yield], "weather_raw": [farm_jobs.dim_weather],
           "irrigation_raw": [farm_jobs.dim_location, farm_jobs.irrigation_by_region],
           "location_raw": [farm_jobs.dim_location], "pest_raw": [farm_jobs.dim_pest]}


@pytest.mark.parametrize("name,column,value", BAD)
def test_a_bad_value_fails_every_reader_of_the_feed(spark, scratch, name, column, value):
    folder = write_feeds(spark, scratch, **{name: [changed(name, column, value)]})
    for job in READERS[name]:
        with pytest.raises(Exception, match=f"{name}.{column} does not fit"):
            job(spark, folder).collect()


def test_feed_check_counts_and_sets_aside_bad_rows(spark):
    rows = [GOOD["crop_raw"], changed("crop_raw", "crop_yield", "much"), changed("crop_raw", "ts", None),
            changed("crop_raw", "crop_type", " NA "), ("x", "y" * 17, "1", "Seedling", "None")]
    raw = spark.createDataFrame(rows, feed_schema("crop_raw"))
    got = {r.column_name: (r.checked_rows, r.null_rows, r.rejected_rows) for r in feed_check(raw, "crop_raw").collect()}
    assert got == {"ts": (4, 1, 1), "crop_type": (4, 0, 1), "crop_yield": (4, 0, 1), "growth_stage": (4, 0, 0),
                   "pest_issue": (4, 0, 0)}
    aside = [(tuple(r)[:-1], r.failing_column) for r in rejected_rows(raw, "crop_raw").collect()]
    assert sorted(aside) == sorted([(rows[1], "crop_yield"), (rows[4], "ts"), (rows[4], "crop_type")])


def test_missing_keys_counts_rows_once(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "k int")
    dimension = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert tuple(missing_keys(fact, dimension, ["k"]).first()) == (6, 1, 3, 2)
    assert tuple(missing_keys(fact.where("k = 1"), dimension, ["k"]).first()) == (2, 0, 0, 0)
    assert tuple(missing_keys(fact.where("k > 9"), dimension, ["k"]).first()) == (0, 0, 0, 0)


def test_warehouse_build_checks_and_reports(spark, scratch):
    folder = write_feeds(spark, scratch)
    counts = {r.table_name: r.row_count for r in farm_jobs.farm_warehouse_build(spark, folder).collect()}
    assert counts == {name: 1 for name in farm_jobs.STAR_TABLES}
    report = farm_jobs.run_quality_checks(spark, folder).collect()
    assert len(report) == 35 and {r.status for r in report} == {"pass"}
    assert [tuple(r) for r in farm_jobs.yield_by_weather(spark, folder).collect()] == [
        ("Corn", "Clear", 10, 1, 10.0, 50.0, 30.0)]
    assert tuple(farm_jobs.yield_by_crop_and_pest(spark, folder).first()) == ("Corn", "Seedling", "Aphids", "High", 10, 1)
    assert tuple(farm_jobs.irrigation_by_region(spark, folder).first()) == ("North", "Drip", 5, 1)
    assert tuple(farm_jobs.conditions_by_weather(spark, folder).first()) == ("Clear", 1, 10.0, 50.0)
    assert tuple(farm_jobs.conditions_by_hour(spark, folder).first()) == (0, 1, 100.0, 30.0)
    previews = farm_jobs.farm_smoke_build(spark, folder).collect()
    assert len({r.model_name for r in previews}) == 16
    assert {r.value for r in previews if (r.model_name, r.column_name) == ("stg_location", "latitude")} == {"1.500000000"}


def test_failed_check_stops_the_run_after_storing_the_report(spark, scratch):
    folder = write_feeds(spark, scratch, crop_raw=[changed("crop_raw", "growth_stage", "Budding")])
    with pytest.raises(QualityCheckError, match="growth_stage"):
        farm_jobs.run_quality_checks(spark, folder)
    stored = farm_jobs.warehouse_store(spark, folder, "quality").read("farm_quality_report")
    assert stored.where("status = 'error'").count() == 1
    values = {(r.table_name, r.value) for r in farm_jobs.accepted_value_violations(spark, folder).collect()}
    assert values == {("dim_crop", "Budding")}


def test_stopped_build_is_never_read_and_a_rerun_replaces_it(spark, scratch):
    folder = write_feeds(spark, scratch)
    store, first = farm_jobs.build_warehouse(spark, folder)
    store.write("dim_crop", spark.createDataFrame([(9, "half", "done")], "crop_id int, crop_type string, "
                                                                         "growth_stage string"), "9999-stopped")
    assert store.latest_run("dim_crop") == first and store.read("dim_crop").first().crop_type == "Corn"
    _, second = farm_jobs.build_warehouse(spark, folder)
    assert store.latest_run("dim_crop") == second != first
