"""Incremental jobs over the raw feeds.

Each job streams a raw table from its folder, keeps its aggregate up to
date, and returns the current result once every available record has been
processed.  Their final results equal the batch jobs' results over the
same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark.functions.text import strip_quotes
from fieldspark.functions.time import parse_iso_leniently
from fieldspark.operators.aggregates import finish_means, mean_partials
from fieldspark.operators.ranges import DAY, seconds
from fieldspark.plans import farm
from fieldspark.sources.raw import TXN_SCHEMA, feed_schema
from fieldspark.sources.tables import materialize_table
from fieldspark.streaming.incremental import read_table_stream, run_to_completion, stream_paths

SENSOR_READING_COLUMNS = ["sensor_id", "ts", "temperature", "humidity", "soil_moisture",
                          "light_intensity", "battery_level"]


def sensor_minute_aggregate(raw_stream: DataFrame) -> DataFrame:
    """Per (minute, sensor) exact means of a stream of raw readings, with
    the same cleaning, casts and rounding as the batch staging job."""
    clean = farm.clean_sensor_readings(raw_stream)
    partial = clean.groupBy("ts", "sensor_id").agg(*mean_partials(
        {m: F.col(m) for m in farm.SENSOR_SCALES}))
    return finish_means(partial, ["ts", "sensor_id"], farm.SENSOR_SCALES)


def reading_copies(raw_stream: DataFrame) -> DataFrame:
    """Distinct raw readings (columns as stored; NULL equals NULL) with the
    first time each was received and its number of copies."""
    return (raw_stream.groupBy(*SENSOR_READING_COLUMNS)
            .agg(F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("copies")))


def country_counts(txn_stream: DataFrame) -> DataFrame:
    """Records per non-NULL country code."""
    return (txn_stream.where(F.col("country_code").isNotNull()).groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("transactions")))


def sensor_activity(raw_stream: DataFrame, limit: int) -> DataFrame:
    """First and last reading of each sensor in each stretch of ``limit`` seconds.

    No silence longer than the limit fits into a stretch, so these two times are all
    that is kept of any number of readings, and late ones update them in any order.
    """
    readings = raw_stream.select(strip_quotes(F.col("sensor_id")).alias("sensor_id"),
                                 parse_iso_leniently(strip_quotes(F.col("ts"))).alias("at")).where("sensor_id is not null and at is not null")
    return readings.groupBy("sensor_id", F.floor(seconds(F.col("at")) / limit).alias("stretch")).agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def silences(activity: DataFrame, limit: int) -> DataFrame:
    """Times between successive readings of a sensor that are more than ``limit``
    seconds apart; the last one is open where the sensor is silent still."""
    latest = activity.agg(F.max("last_at").alias("latest"))
    following = F.lead("first_at").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    gaps = activity.withColumn("silent_until", following).join(F.broadcast(latest)).select(
        "sensor_id", F.col("last_at").alias("silent_from"), "silent_until",
        (seconds(F.coalesce("silent_until", "latest")) - seconds(F.col("last_at"))).alias("silent_seconds"))
    return gaps.where(F.col("silent_seconds") > limit)


def sensor_silences(spark: SparkSession, tables_dir: str, limit_days: int = 7) -> DataFrame:
    """When each sensor fell silent, and which are silent still, as readings arrive.

    The stored table of silences is replaced after each run of the stream."""
    limit = limit_days * DAY
    paths = stream_paths(spark, f"sensor_silences_{limit}", tables_dir)
    raw = read_table_stream(spark, tables_dir, "sensor_raw", feed_schema("sensor_raw"))
    activity = run_to_completion(spark, sensor_activity(raw, limit), paths, ["sensor_id", "stretch"])
    return materialize_table(silences(activity, limit), paths.table, "silences")


def sensor_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table_stream(spark, tables_dir, "sensor_raw", feed_schema("sensor_raw"))
    return run_to_completion(spark, sensor_minute_aggregate(raw),
                             stream_paths(spark, "sensor_minute_stream", tables_dir), ["ts", "sensor_id"])


def sensor_reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table_stream(spark, tables_dir, "sensor_raw", feed_schema("sensor_raw"))
    return run_to_completion(spark, reading_copies(raw),
                             stream_paths(spark, "sensor_reading_dedup", tables_dir), SENSOR_READING_COLUMNS)


def country_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_table_stream(spark, tables_dir, "txn_raw", TXN_SCHEMA)
    return run_to_completion(spark, country_counts(txns),
                             stream_paths(spark, "country_counts_stream", tables_dir), ["country_code"])
