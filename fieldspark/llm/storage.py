"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldspark.session import new_run_id, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet into the shared folder and read it back.

    This cuts the lineage, so that a lost executor never recomputes earlier
    stages, and gives Spark the true size of the table, by which it chooses
    between broadcast and shuffle joins.
    """
    spark: SparkSession = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/fieldspark-llm/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a data folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
