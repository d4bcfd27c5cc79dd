"""Runnable farm warehouse jobs.

Every job takes a session and the folder holding the raw feeds
(``<name>.parquet``) and returns a DataFrame.  Jobs that store tables write
them into a :class:`~fieldspark.sources.tables.TableStore` under the
cluster's shared folder and return what was stored.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark.functions.text import strip_quotes
from fieldspark.functions.time import parse_iso_leniently
from fieldspark.operators.cleaning import fill_null_strings
from fieldspark.operators.joins import missing_keys
from fieldspark.operators.neighbours import nearest_others
from fieldspark.operators.quality import (Rule, accepted_value_violations as _violations,
                                          quality_report, raise_on_errors)
from fieldspark.operators.spelling import nearest_accepted
from fieldspark.plans import farm
from fieldspark.plans.feeds import feed_check, rejected_rows
from fieldspark.session import job_folder, new_run_id, qualified
from fieldspark.sources.raw import FARM_FEEDS, read_feed
from fieldspark.sources.tables import TableStore, materialize_view, stored

# Accepted category values of the star schema, exact and case-sensitive.
CROP_TYPES = ("Barley", "Corn", "Cotton", "Potato", "Rice", "Soybean", "Sugarcane", "Tomato", "Wheat")
GROWTH_STAGES = ("Flowering", "Fruiting", "Harvesting", "Seedling", "Vegetative")
REGIONS = ("Central", "East", "North", "South", "West")
IRRIGATION_METHODS = ("Drip", "Flood", "Other", "Sprinkler")
WATER_SOURCES = ("Lake", "Other", "Pond", "River", "Well")
PEST_TYPES = ("Aphids", "Caterpillars", "Fungus", "Mites", "Other", "Slugs", "Whiteflies")
PEST_SEVERITIES = ("High", "Low", "Medium")
WEATHER_CONDITIONS = ("Clear", "Cloudy", "Fog", "Mist", "Partly Cloudy", "Rain", "Snow", "Thunderstorm")


def _rules() -> list[Rule]:
    e, w = "error", "warn"
    r = []
    r += [Rule("dim_crop", "crop_id", "unique", e), Rule("dim_crop", "crop_id", "not_null", e),
          Rule("dim_crop", "crop_type", "not_null", w), Rule("dim_crop", "crop_type", "accepted_values", w, CROP_TYPES),
          Rule("dim_crop", "growth_stage", "not_null", w),
          Rule("dim_crop", "growth_stage", "accepted_values", e, GROWTH_STAGES)]
    r += [Rule("dim_location", "sensor_id", "not_null", e), Rule("dim_location", "location_id", "not_null", e),
          Rule("dim_location", "region", "not_null", w), Rule("dim_location", "region", "accepted_values", e, REGIONS)]
    r += [Rule("fact_irrigation", "irrigation_method", "not_null", w),
          Rule("fact_irrigation", "irrigation_method", "accepted_values", w, IRRIGATION_METHODS),
          Rule("fact_irrigation", "water_source", "not_null", w),
          Rule("fact_irrigation", "water_source", "accepted_values", w, WATER_SOURCES)]
    r += [Rule("dim_pest", "pest_id", "unique", e), Rule("dim_pest", "pest_id", "not_null", e),
          Rule("dim_pest", "pest_type", "not_null", w), Rule("dim_pest", "pest_type", "accepted_values", w, PEST_TYPES),
          Rule("dim_pest", "pest_severity", "not_null", w),
          Rule("dim_pest", "pest_severity", "accepted_values", e, PEST_SEVERITIES),
          Rule("dim_pest", "pest_description", "not_null", w)]
    r += [Rule("fact_yield", "crop_id", "not_null", w), Rule("fact_yield", "pest_id", "not_null", w)]
    r += [Rule("dim_date", "ts", "unique", e), Rule("dim_date", "ts", "not_null", e)]
    r += [Rule("dim_date", c, "not_null", w)
          for c in ("hour", "minute", "month", "year", "day_of_week", "week_of_year")]
    r += [Rule("dim_weather", "weather_id", "unique", e), Rule("dim_weather", "weather_id", "not_null", e),
          Rule("dim_weather", "weather_condition", "not_null", w),
          Rule("dim_weather", "weather_condition", "accepted_values", w, WEATHER_CONDITIONS)]
    return r


# The 35 declared checks of the star schema.
FARM_RULES: list[Rule] = _rules()

STAR_TABLES = ["dim_crop", "dim_pest", "dim_weather", "dim_date", "dim_location",
               "fact_irrigation", "fact_yield", "fact_sensor"]


# ------------------------------------------------------------------ inputs

def load_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven raw farm feeds with all-text schemas."""
    return {name: read_feed(spark, tables_dir, name) for name in FARM_FEEDS}


def warehouse_store(spark: SparkSession, tables_dir: str, area: str = "warehouse") -> TableStore:
    """The store for tables built from one input folder."""
    digest = hashlib.md5(qualified(spark, tables_dir).encode()).hexdigest()[:12]
    return TableStore(spark, job_folder(spark, area, digest))


def stage_all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All seven staging frames, each built once."""
    raw = load_feeds(spark, tables_dir)
    return {
        "stg_sensor": farm.stg_sensor(raw["sensor_raw"]),
        "stg_weather": farm.stg_weather(raw["weather_raw"]),
        "stg_soil": farm.stg_soil(raw["soil_raw"]),
        "stg_crop": farm.stg_crop(raw["crop_raw"]),
        "stg_pest": farm.stg_pest(raw["pest_raw"]),
        "stg_irrigation": farm.stg_irrigation(raw["irrigation_raw"]),
        "stg_location": farm.stg_location(raw["location_raw"]),
    }


def star_schema(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions and three facts from one set of staging frames."""
    crop_pest = farm.int_crop_pest(stg["stg_crop"], stg["stg_pest"])
    return {
        "dim_crop": farm.dim_crop(stg["stg_crop"]),
        "dim_pest": farm.dim_pest(stg["stg_pest"]),
        "dim_weather": farm.dim_weather(stg["stg_weather"]),
        "dim_date": farm.dim_date(stg["stg_sensor"]),
        "dim_location": farm.dim_location(stg["stg_location"], stg["stg_irrigation"]),
        "fact_irrigation": farm.fact_irrigation(stg["stg_irrigation"]),
        "fact_yield": farm.fact_yield(crop_pest),
        "fact_sensor": farm.fact_sensor(stg["stg_sensor"], stg["stg_weather"], stg["stg_soil"]),
    }


# ------------------------------------------------------------ staging jobs

def stg_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_sensor(read_feed(spark, tables_dir, "sensor_raw"))


def stg_soil(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_soil(read_feed(spark, tables_dir, "soil_raw"))


def stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_weather(read_feed(spark, tables_dir, "weather_raw"))


def stg_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_crop(read_feed(spark, tables_dir, "crop_raw"))


def stg_irrigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_irrigation(read_feed(spark, tables_dir, "irrigation_raw"))


def stg_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_location(read_feed(spark, tables_dir, "location_raw"))


def stg_pest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.stg_pest(read_feed(spark, tables_dir, "pest_raw"))


def int_crop_pest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.int_crop_pest(stg_crop(spark, tables_dir), stg_pest(spark, tables_dir))


# -------------------------------------------------- stored tables, one each

def _store_one(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = warehouse_store(spark, tables_dir, "tables")
    run_id = store.publish({name: df})
    return store.read(name, run_id)


def dim_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_crop", farm.dim_crop(stg_crop(spark, tables_dir)))


def dim_pest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_pest", farm.dim_pest(stg_pest(spark, tables_dir)))


def dim_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_weather", farm.dim_weather(stg_weather(spark, tables_dir)))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_date", farm.dim_date(stg_sensor(spark, tables_dir)))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "dim_location",
                      farm.dim_location(stg_location(spark, tables_dir), stg_irrigation(spark, tables_dir)))


def fact_irrigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "fact_irrigation",
                      farm.fact_irrigation(stg_irrigation(spark, tables_dir)))


def fact_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_one(spark, tables_dir, "fact_yield",
                      farm.fact_yield(int_crop_pest(spark, tables_dir)))


def fact_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = farm.fact_sensor(stg_sensor(spark, tables_dir), stg_weather(spark, tables_dir),
                            stg_soil(spark, tables_dir))
    return _store_one(spark, tables_dir, "fact_sensor", fact)


def fact_sensor_preview(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Smoke-run build: the field conditions fact over the whole input,
    stored as its first ``n`` rows in column order."""
    fact = farm.fact_sensor(stg_sensor(spark, tables_dir), stg_weather(spark, tables_dir),
                            stg_soil(spark, tables_dir))
    stored = _store_one(spark, tables_dir, "fact_sensor_preview", farm.preview(fact, n))
    return stored.orderBy("ts")


# ------------------------------------------------------------- full build

def build_warehouse(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                    run_id: str | None = None) -> tuple[TableStore, str]:
    """Build and store the eight star-schema tables from one set of staging
    frames, committed together.

    The staging frames are persisted for the build because several tables
    read each of them; a run that stops before its commit is never read,
    and a rerun replaces all eight tables together.
    """
    store = store or warehouse_store(spark, tables_dir)
    stg = stage_all(spark, tables_dir)
    persisted = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in stg.items()}
    try:
        run_id = store.publish(star_schema(persisted), run_id or new_run_id())
    finally:
        for v in persisted.values():
            v.unpersist()
    return store, run_id


def farm_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema; one row per stored table with its row count."""
    store, run_id = build_warehouse(spark, tables_dir)
    counts = [store.read(name, run_id).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stored_tables(store: TableStore, run_id: str) -> dict[str, DataFrame]:
    return {name: store.read(name, run_id) for name in STAR_TABLES}


def run_quality_checks(spark: SparkSession, tables_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Build the warehouse, run the 35 checks on the stored tables, store
    the report, and (when ``fail_on_error``) raise
    :class:`~fieldspark.operators.quality.QualityCheckError` after reporting
    if any error-severity check fails."""
    store, run_id = build_warehouse(spark, tables_dir)
    report = quality_report(stored_tables(store, run_id), FARM_RULES)
    report_store = warehouse_store(spark, tables_dir, "quality")
    report_run = report_store.publish({"farm_quality_report": report})
    stored = report_store.read("farm_quality_report", report_run)
    if fail_on_error:
        raise_on_errors([r.asDict() for r in stored.where(F.col("status") == "error").collect()])
    return stored


def farm_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored quality report of a fresh build (the run is not failed,
    so the report of a failing build can be inspected)."""
    return run_quality_checks(spark, tables_dir, fail_on_error=False)


def accepted_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value outside its accepted list in the star schema, with how
    many table rows hold it."""
    irrigation = stored(stg_irrigation(spark, tables_dir))
    return _violations({
        "dim_crop": farm.dim_crop(stg_crop(spark, tables_dir)),
        "dim_location": farm.dim_location(stg_location(spark, tables_dir), irrigation),
        "fact_irrigation": farm.fact_irrigation(irrigation),
        "dim_pest": stored(farm.dim_pest(stg_pest(spark, tables_dir))),
        "dim_weather": farm.dim_weather(stg_weather(spark, tables_dir)),
    }, FARM_RULES)


# Keys by which facts refer to dimensions.
FACT_LINKS = [
    ("fact_yield", "dim_crop", ["crop_id"]), ("fact_yield", "dim_pest", ["pest_id"]),
    ("fact_yield", "dim_date", ["ts"]), ("fact_irrigation", "dim_date", ["ts"]),
    ("fact_irrigation", "dim_location", ["sensor_id", "location_id"]),
    ("fact_sensor", "dim_date", ["ts"]), ("fact_sensor", "dim_weather", ["weather_id"]),
]


def farm_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link of a fact to a dimension, the fact rows whose key is missing
    from the dimension, on freshly built tables."""
    store, run_id = build_warehouse(spark, tables_dir)
    tables = stored_tables(store, run_id)
    return reduce(DataFrame.unionByName, [
        missing_keys(tables[fact], tables[dimension], keys).select(
            F.lit(fact).alias("fact_table"), F.lit(dimension).alias("dimension_table"), "*")
        for fact, dimension, keys in FACT_LINKS])


# ------------------------------------------------------------ feed checks

def farm_feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values of every feed that do not fit their declared types, and
    store the rows that hold them as ``rejected_<feed>``; never fails on them."""
    raw = load_feeds(spark, tables_dir)
    warehouse_store(spark, tables_dir, "rejected").publish(
        {f"rejected_{name}": rejected_rows(df, name) for name, df in raw.items()})
    return reduce(DataFrame.unionByName, [feed_check(df, name) for name, df in raw.items()])


# Categories of the raw feeds and the values they may hold.
ACCEPTED_CATEGORIES = {
    ("crop_raw", "crop_type"): CROP_TYPES, ("crop_raw", "growth_stage"): GROWTH_STAGES,
    ("crop_raw", "pest_issue"): (*PEST_TYPES, "None"), ("pest_raw", "pest_type"): PEST_TYPES,
    ("pest_raw", "pest_severity"): PEST_SEVERITIES, ("irrigation_raw", "irrigation_method"): IRRIGATION_METHODS,
    ("irrigation_raw", "water_source"): WATER_SOURCES, ("location_raw", "region"): REGIONS,
    ("weather_raw", "weather_condition"): WEATHER_CONDITIONS,
}


def category_spelling_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose the right spelling for each unknown category in the raw feeds, to
    keep the repair lists of staging up to date."""
    keys = ["table_name", "column_name"]
    accepted = spark.createDataFrame([(*key, v) for key, values in ACCEPTED_CATEGORIES.items() for v in values],
                                     "table_name string, column_name string, value string")

    def unknown(feed: str) -> DataFrame:
        columns = [c for name, c in ACCEPTED_CATEGORIES if name == feed]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("value")) for c in columns]))
        return read_feed(spark, tables_dir, feed).select(F.lit(feed).alias("table_name"), cells.alias("c")).select("table_name", "c.*")

    held = reduce(DataFrame.unionByName, [unknown(feed) for feed in dict.fromkeys(name for name, _ in ACCEPTED_CATEGORIES)])
    counts = held.where("value is not null and value not in ('', 'NA')").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows"))
    return nearest_accepted(stored(counts.join(accepted, [*keys, "value"], "left_anti")), accepted, keys)


def sensor_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The nearest other sensors of each placed sensor, whose readings can check its
    own or stand in for them."""
    placed = stg_location(spark, tables_dir).where(
        "sensor_id != '' and latitude between -90 and 90 and longitude between -180 and 180")
    return nearest_others(placed, "sensor_id", k)


# ------------------------------------------------------------- smoke build

def preview_cells(df: DataFrame, model: str) -> DataFrame:
    """A small table as one row per row and column, in column order."""
    position = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]))
    return df.withColumn("_row", position).select(
        F.lit(model).alias("model_name"), F.col("_row").alias("row_number"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in df.columns])).alias("c")).select("model_name", "row_number", "c.*")


def farm_smoke_build(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Build all models over the whole input and show the first ``n`` rows of each.

    The previews of dimensions and facts are stored as tables, those of the
    staging and intermediate models are published as views.
    """
    staged = {name: stored(df) for name, df in stage_all(spark, tables_dir).items()}
    models = {**staged, "int_crop_pest": farm.int_crop_pest(staged["stg_crop"], staged["stg_pest"])}
    views = {name: materialize_view(stored(farm.preview(df, n)), name) for name, df in models.items()}
    store = warehouse_store(spark, tables_dir, "previews")
    run_id = store.publish({name: farm.preview(df, n) for name, df in star_schema(staged).items()})
    previews = {**views, **stored_tables(store, run_id)}
    return reduce(DataFrame.unionByName, [preview_cells(df, name) for name, df in previews.items()])


# ----------------------------------------------------------------- reports

def yield_by_crop_and_pest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stored yield per crop type, stage, pest type and severity.

    Sums are over fact rows as stored, so a yield matched to several
    findings counts once per finding.
    """
    crop, pest = stored(stg_crop(spark, tables_dir)), stored(stg_pest(spark, tables_dir))
    fact = farm.fact_yield(farm.int_crop_pest(crop, pest))
    crops, pests = farm.dim_crop(crop), farm.dim_pest(pest)
    joined = fact.join(crops, "crop_id").join(pests, "pest_id")
    return (joined.groupBy("crop_type", "growth_stage", "pest_type", "pest_severity")
                  .agg(F.sum("total_crop_yield").cast("decimal(30,2)").alias("total_yield"),
                       F.count(F.lit(1)).alias("fact_rows")))


def irrigation_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total irrigation minutes per region and method.

    Joins the fact to the distinct placements (sensor, location, region)
    of the location dimension; the distinct placements are those staged
    placements that have irrigation, found with a semi join instead of
    materialising the dimension's one-row-per-irrigation repeats.
    """
    stg_irr = stored(stg_irrigation(spark, tables_dir))
    placements = (stg_location(spark, tables_dir)
                  .join(stg_irr.select("sensor_id", "location_id").distinct(),
                        ["sensor_id", "location_id"], "left_semi")
                  .select("sensor_id", "location_id", "region").distinct())
    joined = farm.fact_irrigation(stg_irr).join(placements, ["sensor_id", "location_id"])
    return (joined.groupBy("region", "irrigation_method")
                  .agg(F.sum("total_irrigation_duration_min").cast("decimal(25,0)").alias("total_duration_min"),
                       F.count(F.lit(1)).alias("events")))


def _conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The field conditions fact with the name of its weather condition."""
    weather = stored(stg_weather(spark, tables_dir))
    fact = farm.fact_sensor(stg_sensor(spark, tables_dir), weather, stg_soil(spark, tables_dir))
    return fact.join(farm.dim_weather(weather), "weather_id")


def conditions_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average temperature and humidity per weather condition over the
    minutes of the field conditions fact."""
    return (_conditions(spark, tables_dir).groupBy("weather_condition")
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.avg(F.col("avg_temperature").cast("double")).alias("mean_temperature"),
                 F.avg(F.col("avg_humidity").cast("double")).alias("mean_humidity")))


def conditions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average light and soil moisture per hour of day over the field
    conditions fact."""
    fact = farm.fact_sensor(stg_sensor(spark, tables_dir), stg_weather(spark, tables_dir),
                            stg_soil(spark, tables_dir))
    return (fact.groupBy(F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.avg(F.col("avg_light_intensity").cast("double")).alias("mean_light_intensity"),
                 F.avg(F.col("avg_soil_moisture").cast("double")).alias("mean_soil_moisture")))


def yield_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop yields with the field conditions of the same minute, per crop type
    and weather condition.

    Yields are summed per minute and crop before the join, so each yield and
    each minute's conditions count once.
    """
    yields = (stg_crop(spark, tables_dir).groupBy("ts", "crop_type")
              .agg(F.sum("total_crop_yield").alias("crop_yield")))
    means = [F.avg(F.col(f"avg_{m}").cast("double")).alias(f"mean_{m}")
             for m in ("temperature", "humidity", "soil_moisture")]
    return (yields.join(_conditions(spark, tables_dir), "ts").groupBy("crop_type", "weather_condition")
            .agg(F.sum("crop_yield").cast("decimal(30,2)").alias("total_yield"),
                 F.count(F.lit(1)).alias("minutes"), *means))


def field_conditions_filled(spark: SparkSession, tables_dir: str, max_age_hours: int = 6) -> DataFrame:
    """Field conditions of every minute with sensor readings, taking the last
    known weather and soil report where none came in that minute."""
    return farm.filled_conditions(stg_sensor(spark, tables_dir), stored(stg_weather(spark, tables_dir)),
                                  stored(stg_soil(spark, tables_dir)), max_age_hours * 3600)


def irrigation_response(spark: SparkSession, tables_dir: str, window_hours: int = 48) -> DataFrame:
    """Whether watering works: soil moisture before and after, per method."""
    return farm.irrigation_response(stg_irrigation(spark, tables_dir), stg_sensor(spark, tables_dir), window_hours * 3600)


def sensor_minutes_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes reported and first and last minute per sensor."""
    return (stg_sensor(spark, tables_dir).groupBy("sensor_id")
            .agg(F.count("ts").alias("minutes"), F.min("ts").alias("first_minute"),
                 F.max("ts").alias("last_minute")))


def late_readings(raw: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Raw sensor rows that reached the loader more than ``lateness`` after
    they were taken (repeats included; unparseable or NULL times skipped)."""
    reading_time = parse_iso_leniently(strip_quotes(F.col("ts")))
    rows = raw.select(strip_quotes(F.col("sensor_id")).alias("sensor_id"),
                      reading_time.alias("reading_time"), "received_at")
    late = rows.where(F.col("reading_time").isNotNull() & (
        F.col("received_at") > F.col("reading_time") + F.make_dt_interval(mins=F.lit(lateness_minutes))))
    return late.select("sensor_id", "reading_time", "received_at",
                       F.timestamp_diff("SECOND", F.col("reading_time"), F.col("received_at"))
                        .cast("bigint").alias("delay_seconds"))


def sensor_late_arrivals(spark: SparkSession, tables_dir: str, lateness_minutes: int = 60) -> DataFrame:
    return late_readings(read_feed(spark, tables_dir, "sensor_raw"), lateness_minutes)


def feed_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and exact ``'NA'`` texts per column of the seven feeds;
    one scan and one aggregate per feed."""
    frames = []
    for name, df in load_feeds(spark, tables_dir).items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            is_text = dict(df.dtypes)[c] == "string"
            aggs.append(F.count_if(F.col(c) == F.lit("NA")).alias(f"a_{c}") if is_text
                        else F.lit(0).cast("bigint").alias(f"a_{c}"))
        counts = df.agg(*aggs)
        stacked = counts.select("rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("bigint").alias("null_rows"),
                     F.col(f"a_{c}").cast("bigint").alias("na_rows")) for c in df.columns])).alias("s"))
        frames.append(stacked.select(F.lit(name).alias("table_name"), "s.column_name",
                                     F.col("rows").cast("bigint").alias("rows"), "s.null_rows", "s.na_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def location_fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw placement feed with every NULL text replaced by ''."""
    return fill_null_strings(read_feed(spark, tables_dir, "location_raw"))
