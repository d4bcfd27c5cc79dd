"""Farm sensor warehouse: staging, intermediate, dimensions and facts.

Each staging function takes a raw feed (all-text columns), cleans and types
its rows as :mod:`~fieldspark.plans.feeds` declares, aggregates them per minute
and attaches the data-dependent id.

Ids depend on the data (a new category renumbers later ones), so
dimensions and facts must be built from the same staging frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.functions.decimal import rounded_quotient
from fieldspark.functions.time import calendar_parts, truncate_to_minute
from fieldspark.operators.aggregates import minute_avg
from fieldspark.operators.joins import join_keep_left, join_time_category
from fieldspark.operators.keys import add_rank_key
from fieldspark.operators.ranges import range_totals, seconds
from fieldspark.plans.feeds import typed_rows


# ---------------------------------------------------------------- staging

def stg_sensor(raw: DataFrame) -> DataFrame:
    """Average the raw sensor feed to one row per minute and sensor.

    Measures are cast to their declared scale (soil moisture unrounded),
    then averaged exactly and rounded half away from zero to six places.
    A NULL time forms its own group.
    """
    return sensor_minute_means(clean_sensor_readings(raw))


def clean_sensor_readings(raw: DataFrame) -> DataFrame:
    """Typed sensor readings with their time cut to the minute."""
    return typed_rows(raw, "sensor_raw").withColumn("ts", truncate_to_minute(F.col("ts")))


SENSOR_SCALES = {"temperature": 1, "humidity": 1, "soil_moisture": 8,
                 "light_intensity": 0, "battery_level": 1}


def sensor_minute_means(clean: DataFrame) -> DataFrame:
    """Per (ts, sensor_id) exact means of typed sensor readings."""
    return minute_avg(clean, ["ts", "sensor_id"], {m: F.col(m) for m in SENSOR_SCALES}, SENSOR_SCALES)


SOIL_SCALES = {"soil_comp": 2, "soil_moisture": 8, "soil_ph": 2, "nitrogen_level": 2,
               "phosphorus_level": 2, "organic_matter": 2}


def stg_soil(raw: DataFrame) -> DataFrame:
    """Average the raw soil probe feed to one row per minute."""
    return minute_avg(typed_rows(raw, "soil_raw"), ["ts"], {m: F.col(m) for m in SOIL_SCALES}, SOIL_SCALES)


def stg_weather(raw: DataFrame) -> DataFrame:
    """Average wind and rain per minute and repaired condition, with ids."""
    clean = typed_rows(raw, "weather_raw")
    means = minute_avg(clean, ["ts", "weather_condition"],
                       {"wind_speed": F.col("wind_speed"), "precipitation": F.col("precipitation")},
                       {"wind_speed": 1, "precipitation": 2})
    out = add_rank_key(means, clean, ["weather_condition"], "weather_id")
    return out.select("ts", "weather_condition", "weather_id", "avg_wind_speed", "avg_precipitation")


def stg_crop(raw: DataFrame) -> DataFrame:
    """Total yield per minute, crop, stage and pest issue, with crop ids.

    Unlike in the other feeds, a padded ``' NA '`` is dropped too.
    """
    clean = typed_rows(raw, "crop_raw")
    totals = (clean.groupBy("ts", "crop_type", "growth_stage", "pest_issue")
                   .agg(F.sum("crop_yield").alias("total_crop_yield")))
    out = add_rank_key(totals, clean, ["crop_type", "growth_stage"], "crop_id")
    return out.select("ts", "crop_id", "crop_type", "growth_stage", "pest_issue", "total_crop_yield")


def stg_irrigation(raw: DataFrame) -> DataFrame:
    """Total irrigation minutes per minute, sensor, location, method and
    source.  Each duration is rounded to a whole number before summing;
    ``irrigation_id`` ranks (method, source) and is stored as text."""
    clean = typed_rows(raw, "irrigation_raw")
    totals = (clean.groupBy("ts", "sensor_id", "location_id", "irrigation_method", "water_source")
                   .agg(F.sum("irrigation_duration_min").alias("total_irrigation_duration_min")))
    out = add_rank_key(totals, clean, ["irrigation_method", "water_source"], "irrigation_id")
    return out.select("ts", "sensor_id", "location_id",
                      F.col("irrigation_id").cast("string").alias("irrigation_id"),
                      "irrigation_method", "water_source", "total_irrigation_duration_min")


def stg_location(raw: DataFrame) -> DataFrame:
    """Typed sensor placements, one row per surviving raw row (repeats
    kept, no spelling repair).  A narrow projection: no shuffle."""
    return typed_rows(raw, "location_raw")


def stg_pest(raw: DataFrame) -> DataFrame:
    """Distinct (minute, finding, severity, pest type) rows with pest ids.

    The finding is extracted from the free-text note before misspellings
    are repaired.
    """
    clean = typed_rows(raw, "pest_raw")
    out = add_rank_key(clean.distinct(), clean, ["pest_type", "pest_description", "pest_severity"], "pest_id")
    return out.select("ts", "pest_description", "pest_severity", "pest_type", "pest_id")


# ---------------------------------------------------- intermediate and core

def int_crop_pest(crop: DataFrame, pest: DataFrame) -> DataFrame:
    """Pair each crop row with each pest finding of the same minute whose
    pest type equals the crop's pest issue.

    A crop row matching k findings appears k times with its full yield;
    crop rows without a match are absent.
    """
    return join_time_category(
        crop, pest, "ts", "pest_issue", "pest_type",
        ["ts", "crop_id", "crop_type", "growth_stage", "total_crop_yield"], ["pest_id"])


def dim_crop(crop: DataFrame) -> DataFrame:
    """Each crop type and growth stage pair with its id."""
    return crop.select("crop_id", "crop_type", "growth_stage").distinct()


def dim_pest(pest: DataFrame) -> DataFrame:
    """Each pest type, severity and finding with its id."""
    return pest.select("pest_id", "pest_type", "pest_severity", "pest_description").distinct()


def dim_weather(weather: DataFrame) -> DataFrame:
    """Each repaired weather condition with its id."""
    return weather.select("weather_id", "weather_condition").distinct()


def dim_date(sensor: DataFrame) -> DataFrame:
    """Calendar parts of every minute seen in the cleaned sensor feed
    (a NULL minute gives one row of NULL parts)."""
    minutes = sensor.select("ts").distinct()
    parts = calendar_parts(F.col("ts"))
    return minutes.select("ts", *[c.alias(n) for n, c in parts.items()])


def dim_location(location: DataFrame, irrigation: DataFrame) -> DataFrame:
    """Sensor placements that have irrigation, repeated once per matching
    irrigation row."""
    return join_keep_left(location, irrigation, ["sensor_id", "location_id"])


def fact_irrigation(irrigation: DataFrame) -> DataFrame:
    """Irrigation totals per minute and sensor, as staged."""
    return irrigation.select("ts", "sensor_id", "location_id", "irrigation_id",
                             "irrigation_method", "water_source", "total_irrigation_duration_min")


def fact_yield(crop_pest: DataFrame) -> DataFrame:
    """Yield per minute, crop and matching pest finding.  A yield matched
    to several findings appears once per finding, so summing this table
    over-counts yield."""
    return crop_pest.select("ts", "crop_id", "pest_id", "total_crop_yield")


SENSOR_FACT_MEASURES = ["temperature", "humidity", "soil_moisture", "light_intensity", "battery_level"]
SOIL_FACT_MEASURES = ["soil_comp", "soil_ph", "nitrogen_level", "phosphorus_level", "organic_matter"]
FACT_SENSOR_COLUMNS = (["ts"] + [f"avg_{m}" for m in SENSOR_FACT_MEASURES]
                       + [f"avg_{m}" for m in SOIL_FACT_MEASURES]
                       + ["weather_id", "avg_wind_speed", "avg_precipitation"])


def _unweighted_minute_mean(df: DataFrame, cols: list[str],
                            extra: dict | None = None) -> DataFrame:
    """Mean of 6-place means per minute, each group member counting once,
    rounded half away from zero to two places.  ``extra`` adds other
    aggregates by name."""
    extra = extra or {}
    aggs = [c.alias(n) for n, c in extra.items()]
    for c in cols:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    partial = df.where(F.col("ts").isNotNull()).groupBy("ts").agg(*aggs)
    return partial.select(
        "ts", *extra,
        *[rounded_quotient(f"_s_{c}", f"_n_{c}", 6, 2, 10).alias(c) for c in cols])


def minute_conditions(sensor: DataFrame, weather: DataFrame, soil: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The conditions that each feed reports per minute, as the fact holds them.

    Sensor and weather measures are unweighted means over the minute's
    staged rows (each sensor or condition counts once); ``weather_id`` is
    the smallest id of the minute; soil values are the minute's staged
    means.  Everything is rounded half away from zero to two places.
    """
    sensor_tb = _unweighted_minute_mean(sensor, [f"avg_{m}" for m in SENSOR_FACT_MEASURES])
    weather_tb = _unweighted_minute_mean(
        weather, ["avg_wind_speed", "avg_precipitation"],
        extra={"weather_id": F.min("weather_id")})
    soil_tb = soil.where(F.col("ts").isNotNull()).select(
        "ts", *[F.col(f"avg_{m}").cast("decimal(10,2)").alias(f"avg_{m}") for m in SOIL_FACT_MEASURES])
    return sensor_tb, weather_tb, soil_tb


def fact_sensor(sensor: DataFrame, weather: DataFrame, soil: DataFrame) -> DataFrame:
    """One row of field conditions per minute present in all three feeds.

    All three sides are aggregated by minute before the join, so the joins
    reuse the aggregation's partitioning.
    """
    sensor_tb, weather_tb, soil_tb = minute_conditions(sensor, weather, soil)
    joined = sensor_tb.join(weather_tb, "ts", "inner").join(soil_tb, "ts", "inner")
    return joined.select(*FACT_SENSOR_COLUMNS)


def _last_report(minutes: DataFrame, reports: DataFrame, name: str, max_age: int) -> DataFrame:
    """Join to each minute the latest report that is at most ``max_age`` seconds old."""
    timed = reports.withColumn("_report_at", seconds(F.col("ts"))).withColumnRenamed("ts", f"{name}_ts")
    found = range_totals(minutes.withColumn("at", seconds(F.col("ts"))), timed.withColumn("at", F.col("_report_at")), [],
                         {"report": (-max_age, 0)})
    return found.join(timed, found["latest_report"] == timed["_report_at"], "left").select(
        *minutes.columns, *[c for c in timed.columns if c != "_report_at"])


def filled_conditions(sensor: DataFrame, weather: DataFrame, soil: DataFrame, max_age: int) -> DataFrame:
    """Field conditions of every minute with sensor readings, with the last known
    weather and soil report up to ``max_age`` seconds old.

    Unlike the fact, which needs all three feeds in the same minute, no minute is
    lost; ``weather_ts`` and ``soil_ts`` tell how old a report is.
    """
    sensor_tb, weather_tb, soil_tb = minute_conditions(sensor, weather, soil)
    return _last_report(_last_report(sensor_tb, weather_tb, "weather", max_age), soil_tb, "soil", max_age).select(
        "ts", *[f"avg_{m}" for m in SENSOR_FACT_MEASURES], "weather_ts", "weather_id", "avg_wind_speed",
        "avg_precipitation", "soil_ts", *[f"avg_{m}" for m in SOIL_FACT_MEASURES])


def irrigation_response(irrigation: DataFrame, sensor: DataFrame, window: int) -> DataFrame:
    """Per irrigation method, the mean soil moisture at the irrigated sensor over
    ``window`` seconds before and after.

    Readings of the very minute count for neither side.  Only irrigations with
    readings on both sides enter the means, each once.
    """
    events = irrigation.where("ts is not null").select(
        "irrigation_method", F.concat(F.lit("S"), F.col("sensor_id")).alias("sensor_id"), seconds(F.col("ts")).alias("at"))
    readings = sensor.where("ts is not null").select("sensor_id", seconds(F.col("ts")).alias("at"), "avg_soil_moisture")
    around = range_totals(events, readings, ["sensor_id"], {"before": (-window, -1), "after": (1, window)},
                          value="avg_soil_moisture")
    measured = (F.col("n_before") > 0) & (F.col("n_after") > 0)

    def mean(side: str) -> Column:
        return F.avg(F.when(measured, F.col(f"total_{side}").cast("double") / F.col(f"n_{side}"))).alias(f"mean_{side}")

    return around.groupBy("irrigation_method").agg(
        F.count(F.lit(1)).alias("irrigations"), F.count_if(measured).alias("measured"), mean("before"), mean("after"))


def preview(df: DataFrame, n: int = 200, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (all columns by default).

    A top-k (``TakeOrderedAndProject``): each task keeps its own best
    ``n`` rows, so no full sort is needed.
    """
    order = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
