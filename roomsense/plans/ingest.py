"""Ingest jobs: landed files and archives -> typed readings table, plus audits,
CSV export and a folder-per-floor layout of the readings."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.rooms import floor_prefix, room_number
from roomsense.schema import READINGS_SCHEMA, READING_COLUMNS
from roomsense.session import fresh_path
from roomsense.sources.archives import unpack_archives
from roomsense.sources.export import read_csv, write_csv
from roomsense.sources.logs import audit_logs, log_files, parse_logs
from roomsense.sources.store import write_table
from roomsense.sources.tables import read_landed_files, read_readings

log = logging.getLogger(__name__)


def unpack_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack_archives(read_landed_files(spark, data_dir))


def ingest(landed: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed readings of every log in ``landed`` and the unreadable archives."""
    logs, bad = log_files(landed, members)
    return parse_logs(logs), bad


def ingest_sensor_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses all landed logs, reports unreadable archives (written beside the
    table and logged) and writes the readings table as Parquet.  Archives are
    unpacked once: the member table is persisted (spilling to disk) for the two
    writes and released after them."""
    landed = read_landed_files(spark, data_dir)
    members = unpack_archives(landed, keep_landed_at=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readings, bad = ingest(landed, members)
        errors = write_table(bad, "ingest_errors")
        skipped = errors.count()
        if skipped:
            log.warning("skipped %d unreadable archives, listed in %s", skipped, errors.inputFiles()[0].rpartition("/")[0])
        return write_table(readings, "readings")
    finally:
        members.unpersist()


def ingest_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    logs, _ = log_files(read_landed_files(spark, data_dir))
    return audit_logs(logs)


def export_table_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the readings as CSV and returns the folder read back."""
    path = fresh_path(spark, "readings_csv")
    write_csv(read_readings(spark, data_dir).select(*READING_COLUMNS), path)
    return read_csv(spark, path, READINGS_SCHEMA)


def split_by_floor_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of rooms with a floor prefix, written one folder per prefix."""
    df = read_readings(spark, data_dir).withColumn("room_number", room_number("device_id"))
    df = df.withColumn("floor_prefix", floor_prefix("room_number")).where(F.col("floor_prefix").isNotNull())
    path = fresh_path(spark, "readings_by_floor")
    df.select(*READING_COLUMNS, "room_number", "floor_prefix").write.partitionBy("floor_prefix").parquet(path)
    schema = T.StructType(
        READINGS_SCHEMA.fields + [T.StructField("room_number", T.StringType()), T.StructField("floor_prefix", T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

SPLIT_BY_FLOOR_PREFIX_SQL = """
WITH r AS (SELECT *, split_part(device_id, '-', -1) AS room_number FROM air_readings)
SELECT *, CASE WHEN starts_with(room_number, 'eu') THEN 'eu'
               WHEN regexp_matches(room_number, '^e[0-9]') THEN substr(room_number, 1, 2) END AS floor_prefix
FROM r WHERE starts_with(room_number, 'eu') OR regexp_matches(room_number, '^e[0-9]')
"""

EXPORT_TABLE_CSV_SQL = "SELECT * FROM air_readings"
