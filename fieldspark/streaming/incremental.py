"""Keep aggregates up to date as records arrive.

Each stream is a stateful ``groupBy`` aggregation in update mode: Spark
combines partial aggregates per micro-batch before the state shuffle (so
a hot key costs one partial row per task), keeps the running totals in
its state store (RocksDB), and emits the changed groups of each batch.
There is no watermark: a late record updates its group whatever its
delay, as the batch result requires.

``foreachBatch`` appends each batch's changed rows under its batch id.
The current table holds the newest row of each group: :func:`compact` adds
the batches that came since it was last written, so a read does not grow with
the stream's age.  Rows of a batch that is retried after a failure are
identical, so a retry cannot double count.
Source progress and state live in the checkpoint folder, so a stopped
stream resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark.session import job_folder, new_run_id, qualified
from fieldspark.sources.raw import table_path
from fieldspark.sources.tables import TableStore, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "_batch_id"


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    updates: str
    table: str


def stream_paths(spark: SparkSession, name: str, source_dir: str) -> StreamPaths:
    """Checkpoint and table folders of a named stream over one source."""
    digest = hashlib.md5(qualified(spark, source_dir).encode()).hexdigest()[:12]
    root = job_folder(spark, "streams", name, digest)
    return StreamPaths(*[os.path.join(root, part) for part in ("checkpoint", "updates", "table")])


def read_table_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a folder: the part files of ``<name>.parquet`` where
    that is a folder, picked up as they land, else that single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        source_dir = table_path(source_dir, name)
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_update_stream(aggregated: DataFrame, paths: StreamPaths, available_now: bool = True,
                        processing_time: str | None = None, query_name: str | None = None):
    """Start writing the changed groups of each micro-batch to the table."""
    spark = aggregated.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(paths.updates))

    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compact(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: T.StructType) -> DataFrame:
    """Fold the batches written since the last call into the stored current
    table, one row per group, and return it.

    The run id of a current table starts with the newest batch in it, so only
    later batches are read.  ``max_by`` is a partial aggregate, so a group
    updated in many batches is reduced map-side.
    """
    store = TableStore(spark, paths.table)
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    current, done = spark.createDataFrame([], full), -1
    try:
        run_id = store.latest_run("current")
        current, done = store.read("current", run_id), int(run_id.split("-")[0])
    except FileNotFoundError:
        pass  # nothing compacted yet
    if path_exists(spark, paths.updates):
        updates = spark.read.schema(full).parquet(paths.updates).where(F.col(BATCH_COLUMN) > done)
        newest = updates.agg(F.max(BATCH_COLUMN)).first()[0]
        if newest is not None:
            values = [c for c in full.fieldNames() if c not in keys]
            merged = (current.unionByName(updates).groupBy(*keys)
                      .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
                      .select(*keys, "_v.*").select(*full.fieldNames()))
            current = store.read("current", store.publish({"current": merged}, f"{newest:015d}-{new_run_id()}"))
    return current.select(*schema.fieldNames())


def run_to_completion(spark: SparkSession, aggregated: DataFrame, paths: StreamPaths,
                      keys: list[str]) -> DataFrame:
    """Process every record available now, then return the current table."""
    start_update_stream(aggregated, paths, available_now=True).awaitTermination()
    return compact(spark, paths, keys, aggregated.schema)
