"""Raw inputs with declared schemas.

The seven farm feeds arrive as text exactly as the field loggers send
them, so every column is read as a nullable string (except the loader's
``received_at`` stamp on the sensor feed).  Declaring the schema keeps
Spark from inferring anything and lets the scan prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldspark.sources.csv import parse_csv_records

# Column names of the seven raw farm feeds, in stored order.
FARM_FEEDS: dict[str, list[str]] = {
    "sensor_raw": ["sensor_id", "ts", "temperature", "humidity", "soil_moisture",
                   "light_intensity", "battery_level", "received_at"],
    "weather_raw": ["ts", "weather_condition", "wind_speed", "precipitation"],
    "soil_raw": ["ts", "soil_comp", "soil_moisture", "soil_ph", "nitrogen_level",
                 "phosphorus_level", "organic_matter"],
    "crop_raw": ["ts", "crop_type", "crop_yield", "growth_stage", "pest_issue"],
    "pest_raw": ["ts", "pest_type", "pest_description", "pest_severity"],
    "irrigation_raw": ["sensor_id", "ts", "irrigation_method", "water_source",
                       "irrigation_duration_min"],
    "location_raw": ["sensor_id", "location_name", "latitude", "longitude",
                     "elevation", "region"],
}

# Columns of the raw feeds that are not text.
_TYPED_COLUMNS = {("sensor_raw", "received_at"): T.TimestampNTZType()}


def feed_schema(name: str) -> T.StructType:
    """All-text schema of a raw farm feed."""
    return T.StructType([
        T.StructField(c, _TYPED_COLUMNS.get((name, c), T.StringType()), True)
        for c in FARM_FEEDS[name]
    ])


# Declared schema of the raw payment records.
TXN_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), True),
    T.StructField("transaction_id", T.LongType(), True),
    T.StructField("transaction_date_and_time", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("merchant_id", T.LongType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("ip_address", T.StringType(), True),
    T.StructField("user_email_domain", T.StringType(), True),
    T.StructField("user_age", T.IntegerType(), True),
    T.StructField("merchant_business_age", T.IntegerType(), True),
    T.StructField("merchant_reputation_score", T.DoubleType(), True),
    T.StructField("user_credit_score", T.IntegerType(), True),
    *[T.StructField(c, T.StringType(), True) for c in (
        "payment_method", "country_code", "transaction_type", "device_type",
        "browser_type", "operating_system", "merchant_category", "user_occupation",
        "user_gender", "user_account_status", "transaction_status",
        "transaction_time_of_day", "user_device_location", "transaction_currency",
        "transaction_purpose", "transaction_authentication_method")],
    T.StructField("fraudulent_flag", T.IntegerType(), True),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table below a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the seven raw farm feeds with its all-text schema."""
    if name not in FARM_FEEDS:
        raise KeyError(f"unknown farm feed {name!r}")
    return spark.read.schema(feed_schema(name)).parquet(table_path(base_dir, name))


def read_txn(spark: SparkSession, base_dir: str, name: str = "txn_raw") -> DataFrame:
    """Read the raw payment records with their declared schema."""
    return spark.read.schema(TXN_SCHEMA).parquet(table_path(base_dir, name))


def read_exported_payments(spark: SparkSession, base_dir: str, name: str = "txn_export_raw") -> DataFrame:
    """Read newly exported payments: a record number and one CSV record a row."""
    lines = spark.read.schema("record_no bigint, line string").parquet(table_path(base_dir, name))
    return parse_csv_records(lines, "line", T.StructType(TXN_SCHEMA.fields[1:]))
