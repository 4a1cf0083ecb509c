"""The nightly run: take in newly landed files and bring the dashboard's tables up to date.

All state lies under one folder.  :func:`nightly_refresh` ingests the files that no run has
taken yet, and then applies every ingested run that has not been applied:

* ``clean``: the clean hourly table, recomputed for the days that the new readings can
  change (see :mod:`roomsense.plans.live`);
* ``overview`` and ``history``: building-wide hourly means and the temperature history,
  for the same days;
* ``counts``: readings and CO2 colours per room and ingested run, summed into
  ``room_datapoints`` and ``band_report``.

Each step gives the same tables when it is repeated, and a run is recorded as applied only
after the last one.  So a night that was stopped anywhere is made up for by the next, and no
reading is counted twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.rooms import room_number
from roomsense.operators.bands import band_counts
from roomsense.plans import live
from roomsense.plans.bands import BAND_COLUMNS
from roomsense.plans.incremental import DAY_COL, ingest_new_files, taken_files
from roomsense.plans.reports import hourly_overview
from roomsense.sources.merge import complete_tables, merged_exists, read_merged, replace_rows

log = logging.getLogger(__name__)

COUNTS = ["green", "yellow", "red", "red_blinking", "n", "datapoints", "rows"]
# The columns of each stored table that the dashboard reads.
TABLES = {
    "overview": ["date_time", "CO2", "VOC", "tmp", "hum"],
    "history": ["room_number", "date_time", "tmp"],
    "room_datapoints": ["room_number", "datapoints", "rows"],
    "band_report": ["room_number", *BAND_COLUMNS],
}


def nightly_refresh(spark: SparkSession, landed: DataFrame, state_dir: str) -> int:
    """One night's run over the landing area ``landed``, old files included.  Returns the
    number of files taken.  Archives that cannot be read are logged and stay listed in
    :func:`unreadable_archives`."""
    taken = ingest_new_files(spark, landed, state_dir)
    applied = {name.split("-")[0] for name in complete_tables(spark, f"{state_dir}/applied")}
    runs = [run for run in complete_tables(spark, f"{state_dir}/paths") if run not in applied]
    if runs:
        _apply(spark, state_dir, runs)
        for run in runs:
            spark.range(1).coalesce(1).write.parquet(f"{state_dir}/applied/{run}-{uuid.uuid4().hex[:8]}")
    return taken


def _apply(spark: SparkSession, state_dir: str, runs: list[str]) -> None:
    failed = taken_files(spark, state_dir, runs).where("error is not null").count()
    if failed:
        log.warning("%d landed archives could not be read", failed)
    ingested = [spark.read.parquet(f"{state_dir}/readings/{run}").withColumn("run", F.lit(run)) for run in runs]
    readings = ingested[0]
    for more in ingested[1:]:
        readings = readings.unionByName(more)
    readings = readings.where("device_id is not null")

    def update_hours(changed: DataFrame, rehoured: DataFrame) -> None:
        days = changed.select(DAY_COL).distinct()
        valid = live.valid_beside(spark, f"{state_dir}/store", f"{state_dir}/valid", changed)
        _replace(spark, f"{state_dir}/overview", hourly_overview(valid), days, [DAY_COL])
        months = [r[0] for r in rehoured.select(live.month_of(DAY_COL)).distinct().collect()]
        clean = read_merged(spark, f"{state_dir}/clean/hours", live.MONTH_COL, months)
        history = clean.join(rehoured, live.ROOM_DAY, "left_semi").select(*TABLES["history"])
        _replace(spark, f"{state_dir}/history", history, rehoured, live.ROOM_DAY)

    live.refresh_clean_hourly(
        spark, f"{state_dir}/store", f"{state_dir}/valid", f"{state_dir}/clean", readings.drop("run"), update_hours
    )
    _update_counts(spark, state_dir, readings, runs)


def _replace(spark: SparkSession, path: str, hours: DataFrame, days: DataFrame, keys: list[str]) -> None:
    """Replaces the hours of ``days`` in a table that is stored by month."""
    hours = hours.withColumn(DAY_COL, F.to_date("date_time")).withColumn(live.MONTH_COL, live.month_of("date_time"))
    replace_rows(spark, path, hours, days.withColumn(live.MONTH_COL, live.month_of(DAY_COL)), keys, live.MONTH_COL)


def _update_counts(spark: SparkSession, state_dir: str, readings: DataFrame, runs: list[str]) -> None:
    """Stores the new runs' counts per room, and the two reports that sum those of all runs."""
    counts = readings.groupBy(room_number("device_id").alias("room_number"), "run").agg(
        *band_counts(), F.count("date_time").alias("datapoints"), F.count(F.lit(1)).alias("rows")
    )
    named = spark.createDataFrame([(run,) for run in runs], "run string")
    replace_rows(spark, f"{state_dir}/counts", counts, named, ["run"], "run")
    totals = read_merged(spark, f"{state_dir}/counts").groupBy("room_number").agg(*[F.sum(c).alias(c) for c in COUNTS])
    rates = {f"{band}_rate": F.try_divide(band, "n") for band in ("yellow", "red", "red_blinking")}
    # Both reports have one row per room, so each is one partition, replaced as a whole.
    whole = spark.createDataFrame([(0,)], "part int")
    for name, rows in (("room_datapoints", totals), ("band_report", totals.where("n > 0").withColumns(rates))):
        replace_rows(spark, f"{state_dir}/{name}", rows.select(*TABLES[name], F.lit(0).alias("part")), whole, ["part"], "part")


def read_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A stored table as of the last night: ``clean`` or one of :data:`TABLES`."""
    if name == "clean":
        return live.read_clean(spark, f"{state_dir}/clean")
    return read_merged(spark, f"{state_dir}/{name}").select(*TABLES[name])


def unreadable_archives(spark: SparkSession, state_dir: str) -> DataFrame:
    """Path and error of every landed archive that could not be read."""
    return taken_files(spark, state_dir).where("error is not null")


def rooms_at_a_glance(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per room from the stored tables: its readings, the shares of raised CO2, the
    number of its clean hours, and the last of them with its temperature."""
    rooms = read_table(spark, state_dir, "room_datapoints").select("room_number", F.col("rows").alias("readings"))
    bands = read_table(spark, state_dir, "band_report")
    out = rooms.join(bands.select("room_number", "yellow_rate", "red_rate", "red_blinking_rate"), "room_number", "left")
    if not merged_exists(spark, f"{state_dir}/clean/days"):  # no complete reading so far
        none = {"last_hour": F.lit(None).cast("timestamp_ntz"), "last_tmp": F.lit(None).cast("double")}
        return out.withColumns({"clean_hours": F.lit(0).cast("long")} | none)
    hours = live.read_clean_days(spark, f"{state_dir}/clean").groupBy("room_number").agg(
        F.sum("hours").alias("clean_hours"), F.max("last_hour").alias("last")
    )
    return out.join(hours, "room_number", "left").select(
        *out.columns, F.coalesce("clean_hours", F.lit(0).cast("long")).alias("clean_hours"),
        F.col("last.date_time").alias("last_hour"), F.col("last.tmp").alias("last_tmp"),
    )
