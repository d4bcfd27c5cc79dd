"""Staging and star-schema semantics on small hand-built feeds.

All feed rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldspark.operators.quality import Rule, quality_report
from fieldspark.plans import farm
from fieldspark.sources.raw import feed_schema


def feed(spark, name, rows):
    return spark.createDataFrame(rows, feed_schema(name))


def test_crop_trims_before_na_and_ranks_pairs(spark):
    raw = feed(spark, "crop_raw", [
        ("1/5/2023 3:07", "Cron", "10.005", "Seedling", "None"),
        ("01/05/2023 03:07", "Corn", "1.00", "Seedling", "None"),
        ("1/5/2023 3:07", " NA ", "5", "Seedling", "None"),
        ("1/5/2023 3:07", "Barley", "2", "Vegatative", "Aphidds"),
        (None, "Barley", "2", "Vegetative", "Aphids"),
    ])
    rows = {(r.crop_type, r.ts): r for r in farm.stg_crop(raw).collect()}
    assert len(rows) == 3
    corn = rows[("Corn", dt.datetime(2023, 1, 5, 3, 7))]
    assert corn.total_crop_yield == Decimal("11.01") and corn.crop_id == 2
    barley = rows[("Barley", dt.datetime(2023, 1, 5, 3, 7))]
    assert (barley.crop_id, barley.growth_stage, barley.pest_issue) == (1, "Vegetative", "Aphids")
    assert rows[("Barley", None)].total_crop_yield == Decimal("2.00")


def test_weather_keeps_padded_na_and_ranks_repaired_conditions(spark):
    raw = feed(spark, "weather_raw", [
        ("1/1/2023 0:00", "Rain", "1.0", "0.10"),
        ("1/1/2023 0:00", "Claar", "2.0", "0.20"),
        ("1/1/2023 0:00", "Clear", "4.0", "0.40"),
        ("1/1/2023 0:01", " NA ", "1.0", "0.00"),
        ("1/1/2023 0:01", "NA", "1.0", "0.00"),
    ])
    out = {r.weather_condition: r for r in farm.stg_weather(raw).collect()}
    assert out["NA"].weather_id == 2 and out["Clear"].weather_id == 1 and out["Rain"].weather_id == 3
    assert out["Clear"].avg_wind_speed == Decimal("3.000000")


def test_weather_padded_na_measure_fails(spark):
    raw = feed(spark, "weather_raw", [("1/1/2023 0:00", "Rain", " NA ", "0.10")])
    with pytest.raises(Exception):
        farm.stg_weather(raw).collect()


def test_sensor_over_long_id_and_overflow_fail(spark):
    long_id = feed(spark, "sensor_raw", [('"S12345678"', '"2023-01-01 00:00:00"', "1", "1", "1", "1", "1",
                                          dt.datetime(2023, 1, 1))])
    with pytest.raises(Exception):
        farm.stg_sensor(long_id).collect()
    overflow = feed(spark, "sensor_raw", [('"S1"', '"2023-01-01 00:00:00"', "1", "1", "1", "100000", "1",
                                           dt.datetime(2023, 1, 1))])
    with pytest.raises(Exception):
        farm.stg_sensor(overflow).collect()


def _sensor_rows(rows):
    return [(f'"{s}"', f'"{t}"' if t else None, v, "50.0", "30.0", "100", "90.0", dt.datetime(2023, 1, 1))
            for s, t, v in rows]


def test_fact_sensor_is_unweighted_and_skips_null_minutes(spark):
    sensor = farm.stg_sensor(feed(spark, "sensor_raw", _sensor_rows([
        ("A", "2023-01-01 00:00:05", "10"), ("A", "2023-01-01 00:00:15", "10"),
        ("A", "2023-01-01 00:00:45", "10"), ("B", "2023-01-01 00:00:30", "30"),
        ("A", None, "20")])))
    weather = farm.stg_weather(feed(spark, "weather_raw", [("1/1/2023 0:00", "Rain", "1.25", "0.10"),
                                                           ("1/1/2023 0:00", "Fog", "1.0", "0.10")]))
    soil = farm.stg_soil(feed(spark, "soil_raw", [("1/1/2023 0:00", "1.005", "2", "3", "4", "5", "6")]))
    fact = farm.fact_sensor(sensor, weather, soil).collect()
    assert len(fact) == 1
    row = fact[0]
    assert row.avg_temperature == Decimal("20.00") and row.weather_id == 1
    assert row.avg_wind_speed == Decimal("1.15") and row.avg_soil_comp == Decimal("1.01")
    assert farm.dim_date(sensor).where(F.col("ts").isNull()).count() == 1


def test_irrigation_rounds_each_duration_then_sums(spark):
    raw = feed(spark, "irrigation_raw", [
        ('""sensor_7""', "1/1/2023 0:00", "Driip", "Wel", "1.5"),
        ('""sensor_7""', "1/1/2023 0:00", "Drip", "Well", "1.5"),
    ])
    rows = farm.stg_irrigation(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.sensor_id, r.location_id, r.irrigation_id, r.total_irrigation_duration_min) == ("7", "", "1", Decimal("4"))


def test_location_dimension_repeats_per_irrigation_row(spark):
    loc = farm.stg_location(feed(spark, "location_raw", [
        ('""sensor_3_##**L1**""', None, "1.5", "2.5", "10.25", "North"),
        ('""sensor_4_##**L1**""', "Far", "1.5", "2.5", "10.25", "South")]))
    irr = farm.stg_irrigation(feed(spark, "irrigation_raw", [
        ('""sensor_3_##**L1**""', f"1/1/2023 0:0{i}", "Drip", "Well", "1") for i in range(3)]))
    dim = farm.dim_location(loc, irr).collect()
    assert len(dim) == 3 and {r.sensor_id for r in dim} == {"3"} and dim[0].location_name is None


def test_crop_pest_pairs_repeat_yield(spark):
    crop = farm.stg_crop(feed(spark, "crop_raw", [("1/1/2023 0:00", "Corn", "10", "Seedling", "Aphids")]))
    pest = farm.stg_pest(feed(spark, "pest_raw", [
        ("1/1/2023 0:00", "Aphids", "Aphids: infestation deteced. Act.", "Low"),
        ("1/1/2023 0:00", "Aphiods", "Aphids: high infestation riskkk. Act.", "Hihg"),
        ("1/1/2023 0:00", "Slugs", "Slugs: no colon here", "Low")]))
    pairs = farm.int_crop_pest(crop, pest).collect()
    assert len(pairs) == 2 and all(p.total_crop_yield == Decimal("10.00") for p in pairs)
    findings = {r.pest_description for r in pest.collect()}
    assert findings == {"Infestation Detected", "High Infestation Risk", "No Colon Here"}


def test_quality_counts(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), (None,)], "c string")
    rules = [Rule("t", "c", "unique", "error"), Rule("t", "c", "not_null", "warn"),
             Rule("t", "c", "accepted_values", "error", ("y",))]
    got = {r.rule: (r.failures, r.status) for r in quality_report({"t": df}, rules).collect()}
    assert got == {"unique": (1, "error"), "not_null": (2, "warn"), "accepted_values": (1, "error")}
