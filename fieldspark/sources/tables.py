"""Stored tables with whole-table replacement.

A store is a folder.  Each publication writes every table of a run into
its own ``<table>/run=<run_id>`` folder and then records a commit for the
run.  Readers always take the newest committed run that holds the table,
so a run that stops half way is never seen, a rerun replaces the tables
whole, and tables published together (the warehouse's dimensions and
facts) always come from the same run.  Nothing is deleted: earlier runs
stay readable until an operator removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.session import job_folder, new_run_id

_COMMITS = "_commits"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result to a fresh folder below the shared folder
    and read it back.

    Later steps then neither repeat its work nor depend on its lineage when an
    executor is lost, and Spark knows its size in bytes when it plans joins.
    """
    path = job_folder(df.sparkSession, "intermediate", new_run_id())
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """A folder of tables replaced whole by each committed run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table_path(self, name: str, run_id: str) -> str:
        return os.path.join(self.root, name, f"run={run_id}")

    def write(self, name: str, df: DataFrame, run_id: str) -> str:
        """Write one table of a run; the run is invisible until committed."""
        path = self.table_path(name, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, run_id: str, names: list[str]) -> None:
        """Record that every named table of the run is complete."""
        record = self.spark.createDataFrame(
            [(run_id, list(names))], "run_id string, tables array<string>")
        record.coalesce(1).write.mode("errorifexists").json(
            os.path.join(self.root, _COMMITS, f"run={run_id}"))

    def publish(self, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
        """Write all tables, then commit them together; returns the run id."""
        run_id = run_id or new_run_id()
        for name, df in tables.items():
            self.write(name, df, run_id)
        self.commit(run_id, list(tables))
        return run_id

    def latest_run(self, name: str) -> str:
        """Newest committed run that holds the table; FileNotFoundError without one."""
        if not path_exists(self.spark, os.path.join(self.root, _COMMITS)):
            raise FileNotFoundError(f"no committed run in {self.root}")
        commits = self.spark.read.schema("run_id string, tables array<string>").json(
            os.path.join(self.root, _COMMITS, "run=*"))
        row = (commits.where(F.array_contains("tables", name))
               .agg(F.max("run_id").alias("run_id")).first())
        if row is None or row.run_id is None:
            raise FileNotFoundError(f"no committed run of table {name!r} in {self.root}")
        return row.run_id

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read the newest committed version of a table (or a given run)."""
        run_id = run_id or self.latest_run(name)
        return self.spark.read.parquet(self.table_path(name, run_id))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store a result by full refresh and return the stored table."""
    store = TableStore(df.sparkSession, root)
    run_id = store.publish({name: df})
    return store.read(name, run_id)
