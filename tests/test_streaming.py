"""Incremental jobs give the batch result, also across a restart.

The readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fieldspark.plans import farm
from fieldspark.sources.raw import feed_schema, read_feed
from fieldspark.streaming.incremental import read_table_stream, run_to_completion, stream_paths
from fieldspark.streaming import jobs
from fieldspark.streaming.jobs import reading_copies, sensor_minute_aggregate
from fieldspark.sources.tables import TableStore
from helpers import assert_same_rows

T0 = dt.datetime(2023, 1, 1, 0, 0)


def _batch_files(spark, folder):
    rows = [
        [('"S1"', '"2023-01-01 00:00:05"', "10.04", "50", "30.25", "100", "90", T0 + dt.timedelta(seconds=10)),
         ('"S7"', '"2023-01-01 00:00:09"', "20", "50", "31", "100", "90", T0 + dt.timedelta(seconds=11))],
        [('"S1"', '"2023-01-01 00:01:05"', "11", "50", "30", "100", "90", T0 + dt.timedelta(seconds=70)),
         ('"S7"', None, "1", "1", "1", "1", "1", T0 + dt.timedelta(seconds=71))],
        # A late reading for the first minute, and an exact repeat.
        [('"S1"', '"2023-01-01 00:00:59"', "10.05", "51", "30", "101", "91", T0 + dt.timedelta(days=2)),
         ('"S1"', '"2023-01-01 00:00:59"', "10.05", "51", "30", "101", "91", T0 + dt.timedelta(days=2))],
    ]
    os.makedirs(folder, exist_ok=True)
    files = []
    for i, part in enumerate(rows):
        written = os.path.join(folder, f"written-{i}")
        spark.createDataFrame(part, feed_schema("sensor_raw")).coalesce(1).write.parquet(written)
        part_file = [f for f in os.listdir(written) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"sensor_raw-{i}.parquet")
        os.rename(os.path.join(written, part_file), target)
        files.append(target)
    return files


def test_minute_stream_resumes_and_matches_batch(spark, scratch):
    source = os.path.join(scratch, "source")
    staged = os.path.join(scratch, "staged")
    files = _batch_files(spark, staged)
    parts = os.path.join(source, "sensor_raw.parquet")  # a table of part files, as clusters write it
    os.makedirs(parts)
    paths = stream_paths(spark, "test-minute", scratch)
    for f in files[:2]:
        os.rename(f, os.path.join(parts, os.path.basename(f)))

    def run():
        raw = read_table_stream(spark, source, "sensor_raw", feed_schema("sensor_raw"), max_files_per_trigger=1)
        return run_to_completion(spark, sensor_minute_aggregate(raw), paths, ["ts", "sensor_id"])

    first = run()
    assert first.count() == 4
    os.rename(files[2], os.path.join(parts, os.path.basename(files[2])))
    final = run()
    batch = farm.stg_sensor(spark.read.schema(feed_schema("sensor_raw")).parquet(
        *[os.path.join(parts, os.path.basename(f)) for f in files]))
    assert_same_rows(final, batch)
    stored = TableStore(spark, paths.table).read("current")
    assert stored.count() == stored.select("ts", "sensor_id").distinct().count() == final.count()
    s1 = [r for r in final.collect() if r.sensor_id == "S1" and r.ts == T0][0]
    assert str(s1.avg_temperature) == "10.066667"


def test_reading_dedup_stream_counts_copies(spark, scratch):
    source = os.path.join(scratch, "source")
    staged = _batch_files(spark, os.path.join(scratch, "staged"))
    parts = os.path.join(source, "sensor_raw.parquet")
    os.makedirs(parts)
    for f in staged:
        os.rename(f, os.path.join(parts, os.path.basename(f)))
    raw = read_table_stream(spark, source, "sensor_raw", feed_schema("sensor_raw"), max_files_per_trigger=1)
    out = run_to_completion(spark, reading_copies(raw), stream_paths(spark, "test-dedup", scratch),
                            ["sensor_id", "ts", "temperature", "humidity", "soil_moisture",
                             "light_intensity", "battery_level"])
    copies = sorted(r.copies for r in out.collect())
    assert copies == [1, 1, 1, 1, 2]


def test_silences_match_sorted_readings(spark, scratch, sf001):
    """The stream is stopped after the first part file and goes on with the rest."""
    raw = read_feed(spark, sf001, "sensor_raw")
    early = F.col("received_at") < F.lit("2023-09-01").cast("timestamp_ntz")
    folder = f"{scratch}/sensor_raw.parquet"
    raw.where(early).coalesce(1).write.parquet(folder)
    first = jobs.sensor_silences(spark, scratch).count()
    raw.where(~early).coalesce(2).write.mode("append").parquet(folder)
    got = {tuple(r) for r in jobs.sensor_silences(spark, scratch).collect()}
    times = {}
    for r in raw.select("sensor_id", "ts").collect():
        if r.sensor_id is not None and r.ts is not None:
            times.setdefault(r.sensor_id.replace('"', "").strip(" "), set()).add(dt.datetime.fromisoformat(r.ts.replace('"', "").strip(" ")))
    latest, want = max(map(max, times.values())), set()
    for sensor, at in times.items():
        at = [*sorted(at), None]
        for a, b in zip(at, at[1:]):
            if (b or latest) - a > dt.timedelta(days=7):
                want.add((sensor, a, b, int(((b or latest) - a).total_seconds())))
    assert first > 0 and got == want
