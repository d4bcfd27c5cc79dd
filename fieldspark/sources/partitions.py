"""Stored tables that are replaced partition by partition.

A run writes only the partitions that it replaces, into folders of its own.  Its
commit record then lists, for every table and partition, the run that holds it;
readers follow the newest record.  So a run that stops half way is never seen, the
tables of a run change together, and partitions that it does not name are neither
read nor written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark.sources.tables import path_exists

PART = "part"
_RECORD = "table_name string, part string, run_id string, state string"


class PartitionedStore:
    """Tables below ``root``, split by a text column ``part``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _record(self) -> list:
        """The newest commit record: one row per table and partition."""
        folder = os.path.join(self.root, "_commits")
        if not path_exists(self.spark, folder):
            return []
        records = self.spark.read.schema(f"{_RECORD}, run string").json(folder)  # ``run`` is the folder's name
        newest = records.agg(F.max("run")).first()[0]
        return records.where(F.col("run") == newest).collect() if newest else []

    def state(self) -> str | None:
        """What the last committed run noted about its input."""
        return next((r.state for r in self._record()), None)

    def write(self, name: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write a run's partitions of one table and read them back; readers see them
        once the run is committed."""
        path = os.path.join(self.root, name, f"run={run_id}")
        # One file for a small partition, several for a large one, instead of one from every task.
        df.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, run_id: str, written: dict[str, list[str]], replaced: list[str], state: str) -> None:
        """Replace the named partitions of the written tables together; ``written``
        lists those of them that have rows in each table."""
        kept = [(r.table_name, r.part, r.run_id, state) for r in self._record()
                if r.table_name not in written or r.part not in replaced]
        new = [(name, part, run_id, state) for name, parts in written.items() for part in parts]
        (self.spark.createDataFrame(kept + new, _RECORD).coalesce(1).write.mode("errorifexists")
         .json(os.path.join(self.root, "_commits", f"run={run_id}")))

    def read(self, name: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its partitions only."""
        held = {}
        for r in self._record():
            if r.table_name == name and (parts is None or r.part in parts):
                held.setdefault(r.run_id, []).append(r.part)
        rows = self.spark.createDataFrame([], schema)
        for run_id, own in held.items():
            path = os.path.join(self.root, name, f"run={run_id}")
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(path).where(F.col(PART).isin(own)))
        return rows


