"""Incremental jobs: keep stored tables current as readings and files land.

* :func:`upsert_readings` merges a batch of newly landed readings into the
  deduplicated readings store, partitioned by day; only the days a batch
  touches are rewritten.
* ``roomsense.plans.live`` keeps the validity state, clean hourly table and CO2
  episodes current from the same store, recomputing only the rooms' days that a
  batch can change.
* :func:`ingest_new_files` ingests landed files not yet recorded in a ledger; a
  run's readings become visible only once its ledger entry is written, so a run
  stopped midway leaves nothing visible and its files are taken again next run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import cleaning
from roomsense.plans.cleaning import COMPLETE_COLUMNS
from roomsense.plans.ingest import ingest
from roomsense.schema import READING_COLUMNS
from roomsense.sources.archives import unpack_archives
from roomsense.sources.merge import complete_tables, merge_upsert, read_merged

DAY_COL = "day"


def upsert_readings(
    spark: SparkSession, store_path: str, batch: DataFrame,
    derive: Callable[[DataFrame, list[str]], DataFrame] | None = None, counts: dict | None = None,
    columns: Sequence[str] = COMPLETE_COLUMNS,
) -> None:
    """Merges raw readings ``batch`` into the store by ``(room_number, date_time)``:
    a new row replaces the stored one only if its ``(src_file, src_line)`` is
    smaller.  ``derive`` may store more columns, computed from the merged rows of each room
    and day; ``counts`` are the batch's rows per day, if known.  Only ``columns`` are stored."""
    rows = cleaning.complete_readings(batch).select(*columns, F.to_date("date_time").alias(DAY_COL))
    order = [F.col("src_file"), F.col("src_line")]
    keys = ["room_number", "date_time"]
    merge_upsert(spark, store_path, rows, keys, DAY_COL, order, ["room_number"], derive, counts)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_merged(spark, store_path).select(*COMPLETE_COLUMNS)


def ingest_new_files(spark: SparkSession, landed: DataFrame, state_dir: str) -> int:
    """One ingest run over the landing area ``landed``: parses the files whose
    path no completed run has taken, writes their readings, and then their paths.
    Returns the number of files taken.

    A run counts once its list of paths is written to the end; that is one step, so a
    run stopped before it leaves nothing visible, and one stopped after it is complete.
    Archives that could not be read are in the list with their ``error``."""
    done = _completed(spark, state_dir, "paths")
    taken = landed.join(done.select("path"), "path", "left_anti") if done else landed
    n = taken.count()
    if n == 0:
        return 0
    run = uuid.uuid4().hex
    # Both writes need the archives' members; they are unpacked for the first one only.
    members = unpack_archives(taken, keep_landed_at=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        readings, failed = ingest(taken, members)
        readings.write.parquet(f"{state_dir}/readings/{run}")
        errors = failed.groupBy(F.col("archive_path").alias("path")).agg(F.first("error").alias("error"))
        taken.select("path").join(errors, "path", "left").write.parquet(f"{state_dir}/paths/{run}")
    finally:
        members.unpersist()
    return n


def taken_files(spark: SparkSession, state_dir: str, runs: Sequence[str] | None = None) -> DataFrame:
    """``path`` of every file taken by completed runs (or just by ``runs``), with the ``error``
    of archives that could not be read."""
    runs = complete_tables(spark, f"{state_dir}/paths") if runs is None else runs
    return spark.read.schema("path string, error string").parquet(*[f"{state_dir}/paths/{run}" for run in runs])


def _completed(spark: SparkSession, state_dir: str, table: str) -> DataFrame | None:
    """What completed runs have written to ``table``: ``readings`` or ``paths``."""
    runs = complete_tables(spark, f"{state_dir}/paths")
    return spark.read.parquet(*[f"{state_dir}/{table}/{run}" for run in runs]) if runs else None


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """The readings of completed runs; None before the first."""
    found = _completed(spark, state_dir, "readings")
    return found.select(*READING_COLUMNS) if found else None
