"""Keep the date dimension and the field conditions fact up to date, day by day.

Late readings change the averages of minutes that are stored already.  Sums and
counts per minute and sensor are therefore stored too, split by day like the two
tables: new readings are added to those of the days they touch, and only these
days are computed and replaced.  The result equals a full build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark.operators.aggregates import finish_means, mean_partials
from fieldspark.plans import farm, farm_jobs
from fieldspark.session import job_folder, new_run_id
from fieldspark.sources.partitions import PART, PartitionedStore
from fieldspark.sources.raw import read_feed
from fieldspark.sources.tables import stored

TABLES = ("dim_date", "fact_sensor")
NO_DAY = "none"  # the partition of readings without a time


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.coalesce(F.date_format("ts", "yyyy-MM-dd"), F.lit(NO_DAY)))


def _minute_sums(readings: DataFrame) -> DataFrame:
    return readings.groupBy("ts", "sensor_id").agg(*mean_partials({m: F.col(m) for m in farm.SENSOR_SCALES}))


def _schemas(weather: DataFrame, soil: DataFrame, sums: DataFrame) -> dict[str, T.StructType]:
    """Schemas of the stored tables, from plans that are never run."""
    means = finish_means(sums, ["ts", "sensor_id"], farm.SENSOR_SCALES)
    return {"sensor_sums": _by_day(sums).schema, "dim_date": _by_day(farm.dim_date(means)).schema,
            "fact_sensor": _by_day(farm.fact_sensor(means, weather, soil)).schema}


class FieldConditions:
    """The two stored tables over one warehouse folder."""

    def __init__(self, store: PartitionedStore, weather: DataFrame, soil: DataFrame, raw: DataFrame):
        self.store, self.weather, self.soil, self.raw = store, weather, soil, raw
        self.schemas = _schemas(weather, soil, _minute_sums(farm.clean_sensor_readings(raw)))

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, self.schemas[name]).drop(PART)

    def refresh(self, until: str | None = None) -> DataFrame:
        """Take in the readings received since the last refresh (and before ``until``).

        Returns one row per table and touched day with its rows before and after.
        Readings count as new by ``received_at``, which the loader never sets back.
        """
        spark, since = self.store.spark, self.store.state()

        def stamp(text: str) -> Column:
            return F.lit(text).cast("timestamp_ntz")

        fresh = self.raw
        if since is not None:
            fresh = fresh.where(F.col("received_at") >= stamp(since))
        if until is not None:
            fresh = fresh.where(F.col("received_at") < stamp(until))
        run_id = new_run_id()
        added = stored(_by_day(_minute_sums(farm.clean_sensor_readings(fresh))))
        days = [r[PART] for r in added.select(PART).distinct().collect()]
        if not days:
            return spark.createDataFrame([], "table_name string, day date, rows_before bigint, rows_after bigint")
        before = {name: self.store.read(name, self.schemas[name], days) for name in ("sensor_sums", *TABLES)}
        columns = self.schemas["sensor_sums"]
        sums = before["sensor_sums"].unionByName(added).groupBy("ts", "sensor_id", PART).agg(*[
            F.sum(f.name).cast(f.dataType).alias(f.name) for f in columns if f.name.startswith("_")]).select(columns.fieldNames())
        written = {"sensor_sums": self.store.write("sensor_sums", sums, run_id)}
        means = finish_means(written["sensor_sums"], ["ts", "sensor_id"], farm.SENSOR_SCALES)
        written["dim_date"] = self.store.write("dim_date", _by_day(farm.dim_date(means)), run_id)
        written["fact_sensor"] = self.store.write("fact_sensor", _by_day(farm.fact_sensor(means, self.weather, self.soil)), run_id)

        def rows_by_day(df: DataFrame) -> dict[str, int]:
            return {r[PART]: r["count"] for r in df.groupBy(PART).count().collect()}

        counts = {name: (rows_by_day(before[name]), rows_by_day(written[name])) for name in TABLES}
        last = fresh.agg(F.max("received_at") + F.expr("interval 1 microsecond")).first()[0]
        self.store.commit(run_id, {"sensor_sums": days, **{name: list(after) for name, (_, after) in counts.items()}},
                          days, until or str(last))
        report = [(name, None if day == NO_DAY else day, *[c.get(day, 0) for c in counts[name]])
                  for name in TABLES for day in days]
        return spark.createDataFrame(report, "table_name string, day string, rows_before bigint, rows_after bigint").withColumn(
            "day", F.col("day").cast("date"))


def field_conditions(spark: SparkSession, tables_dir: str, root: str) -> FieldConditions:
    """The stored tables below ``root``, fed by the raw feeds of a folder."""
    return FieldConditions(PartitionedStore(spark, root), stored(farm_jobs.stg_weather(spark, tables_dir)),
                           stored(farm_jobs.stg_soil(spark, tables_dir)), read_feed(spark, tables_dir, "sensor_raw"))


def farm_late_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2024-08-01 00:00:00") -> DataFrame:
    """Store both tables as of ``cutoff``, then bring them up to date with the readings
    received since, replacing only the days that these touch."""
    tables = field_conditions(spark, tables_dir, job_folder(spark, "late-refresh", new_run_id()))
    tables.refresh(until=cutoff)
    return tables.refresh()
