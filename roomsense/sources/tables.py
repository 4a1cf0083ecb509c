"""Reading the landed Parquet tables.

Tables live as ``<data_dir>/<name>.parquet``.  Reads are lazy and declare no
columns, so Catalyst prunes each scan to the columns a job uses and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "air_readings"
LANDED_FILES = "landed_files"
WEATHER = "weather_hourly"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings, one row per landed log line (repeats included)."""
    return read_table(spark, data_dir, READINGS)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly outdoor weather per site."""
    return read_table(spark, data_dir, WEATHER)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files found in the landing area with their bytes."""
    return read_table(spark, data_dir, LANDED_FILES)
