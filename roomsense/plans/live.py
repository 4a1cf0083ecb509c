"""Keeping cleaned tables current as readings land, recomputing only the rooms' days
that a batch can change.

The validity rules look one surviving row back, and an hour's differences one hour back.
So a late reading changes its own room and day, and after it only those days whose first
row now has another predecessor.  The readings store keeps with each row what its own day
says of it.  Two small tables, with one row per room and day, hold what each day passes on
and what it was given:

* for the **valid readings**, each day's first and last rows and the measures a sensor
  last showed (see :func:`roomsense.operators.cleaning.carry_over`);
* beside the **clean hourly** table, each day's number of hours and its last one.

A batch merges its readings into the store and summarises the days it touched anew.  Days
that are then given something else than before are judged again too; all others stay.  The
small tables are written last, so a batch that was stopped anywhere can simply be repeated.

**CO2 episodes** are recomputed from midnight before a room's earliest new reading, or from
the start of an episode still open within 30 minutes of it; a run cannot reach back further.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.rooms import room_number
from roomsense.functions.timecols import day_start
from roomsense.operators import cleaning, series
from roomsense.operators.episodes import EPISODE_GAP_SECONDS, co2_episodes
from roomsense.operators.neighbors import SEGMENT_COL
from roomsense.operators.resample import hourly_room_means
from roomsense.plans.cleaning import CLEAN_COLUMNS
from roomsense.plans.incremental import DAY_COL, upsert_readings
from roomsense.schema import VALID_COLUMNS
from roomsense.session import work_dir
from roomsense.sources.merge import merge_upsert, merged_exists, read_merged, replace_from, replace_rows
from roomsense.sources.store import scratch_table

# Hourly and episode tables are small per day, so they are partitioned by month.
MONTH_COL = "period"
ROOM_DAY = ["room_number", DAY_COL]


def month_of(c) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def change_starts(rows: DataFrame) -> DataFrame:
    """Per room of a batch: ``_from``, midnight of its earliest reading's day.
    The table (one row per touched room) is checkpointed: it is read several
    times, and a cache would stay pinned for the life of a stream."""
    work_dir(rows.sparkSession)
    return rows.groupBy("room_number").agg(day_start(F.min("date_time")).alias("_from")).checkpoint(eager=True)


def _bounds(starts: DataFrame) -> tuple[dt.date, dt.date] | None:
    row = starts.agg(F.min("_from").alias("lo"), F.max("_from").alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"].date(), row["hi"].date()


def _with_known(spark: SparkSession, path: str, fresh: DataFrame) -> DataFrame:
    """Day summaries ``fresh`` and the stored ones of the same rooms' other days."""
    if not merged_exists(spark, path):
        return fresh
    known = read_merged(spark, path).drop(MONTH_COL).join(fresh.select("room_number").distinct(), "room_number", "left_semi")
    return fresh.unionByName(known.join(fresh.select(*ROOM_DAY), ROOM_DAY, "left_anti"), allowMissingColumns=True)


def _store_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    days = days.withColumn(MONTH_COL, month_of(DAY_COL))
    replace_rows(spark, path, days, days, ROOM_DAY, MONTH_COL)


def changed_days(spark: SparkSession, store_path: str, days_path: str, batch: DataFrame) -> DataFrame:
    """Merges ``batch`` into the readings store and returns the summaries of the room-days
    whose valid readings it may change: those it has readings of, and later ones that are
    given another predecessor."""
    # Days that only have incomplete rows may be among them; they change nothing.
    timed = batch.where(F.col("device_id").isNotNull() & F.col("date_time").isNotNull())
    timed = timed.select(room_number("device_id").alias("room_number"), F.to_date("date_time").alias(DAY_COL))
    touched = scratch_table(timed.groupBy(*ROOM_DAY).agg(F.count(F.lit(1)).alias("_touched")), "touched_days")
    counts = {r[0]: r[1] for r in touched.groupBy(DAY_COL).agg(F.sum("_touched")).collect()}
    if not counts:
        return touched
    upsert_readings(spark, store_path, batch, cleaning.mark_within_days, counts, VALID_COLUMNS)
    found = cleaning.summarise_days(_days_of_all(spark, store_path, touched)).withColumnRenamed(SEGMENT_COL, DAY_COL)
    # A touched day may have lost its last plausible reading, so each one gets a summary.
    fresh = scratch_table(touched.select(*ROOM_DAY).join(found, ROOM_DAY, "left"), "day_summaries")
    days = _with_known(spark, days_path, fresh)
    if "_carried" in days.columns:
        days = days.withColumnsRenamed({"_first_shown": "_was_first", "_carried": "_was_carried"})
        same = F.col("_first_shown").eqNullSafe(F.col("_was_first")) & F.col("_carried").eqNullSafe(F.col("_was_carried"))
    else:
        same = F.lit(False)
    given = cleaning.carry_over(days.withColumnRenamed(DAY_COL, SEGMENT_COL)).withColumnRenamed(SEGMENT_COL, DAY_COL)
    given = given.join(touched, ROOM_DAY, "left")
    changed = given.where(F.col("_touched").isNotNull() | ~same)
    return scratch_table(changed.drop("_touched", "_was_first", "_was_carried"), "changed_days")


def _days_of_all(spark: SparkSession, store_path: str, days: DataFrame) -> DataFrame:
    """The stored readings of all rooms on ``days``, as marked when they were merged."""
    wanted = [r[0] for r in days.select(DAY_COL).distinct().collect()]
    return read_merged(spark, store_path, DAY_COL, wanted).withColumnRenamed(DAY_COL, SEGMENT_COL)


def _valid(spark: SparkSession, store_path: str, given: DataFrame) -> DataFrame:
    """The valid readings of the room-days in ``given``."""
    stored = _days_of_all(spark, store_path, given)
    valid = cleaning.judge_readings(stored, given.withColumnRenamed(DAY_COL, SEGMENT_COL), "inner")
    return valid.withColumn(DAY_COL, F.to_date("date_time"))


def valid_beside(spark: SparkSession, store_path: str, state_path: str, changed: DataFrame) -> DataFrame:
    """The valid readings of all rooms on the days of ``changed``, while a batch is applied by
    :func:`refresh_clean_hourly`."""
    given = changed.select(*ROOM_DAY, "_first_shown", "_carried")
    if merged_exists(spark, f"{state_path}/given"):
        months = [r[0] for r in changed.select(month_of(DAY_COL)).distinct().collect()]
        known = read_merged(spark, f"{state_path}/given", MONTH_COL, months).join(changed.select(DAY_COL).distinct(), DAY_COL, "left_semi")
        given = given.unionByName(known.join(changed.select(*ROOM_DAY), ROOM_DAY, "left_anti").select(*given.columns))
    return _valid(spark, store_path, given)


def _update_hourly(spark: SparkSession, store_path: str, clean_path: str, changed: DataFrame) -> DataFrame:
    """Recomputes the clean hours of ``changed`` days, and the differences of the days after
    them whose first hour now follows another one.  Returns all these days."""
    hours = hourly_room_means(_valid(spark, store_path, changed)).withColumn(DAY_COL, F.to_date("date_time"))
    hours = scratch_table(hours, "changed_hours")
    ends = hours.groupBy(*ROOM_DAY).agg(
        F.count(F.lit(1)).alias("hours"), F.max_by(F.struct("date_time", "tmp"), "date_time").alias("last_hour")
    )
    fresh = changed.select(*ROOM_DAY).join(ends, ROOM_DAY, "left").withColumn("_changed", F.lit(True))
    fresh = scratch_table(fresh, "changed_day_ends")
    days = _with_known(spark, f"{clean_path}/days", fresh)
    if "hour_before" not in days.columns:
        days = days.withColumn("hour_before", F.lit(None).cast(fresh.schema["last_hour"].dataType))
    earlier = Window.partitionBy("room_number").orderBy(DAY_COL).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_now", F.last("last_hour", ignorenulls=True).over(earlier))
    days = days.where(F.col("_changed").isNotNull() | ~F.col("_now").eqNullSafe(F.col("hour_before")))
    days = scratch_table(days.withColumn("hour_before", F.col("_now")).drop("_now"), "rehoured_days")

    hourly = hours
    following = days.where(F.col("_changed").isNull())
    months = [r[0] for r in following.select(month_of(DAY_COL)).distinct().collect()]
    if months:  # their means stay as they are stored
        stored = read_merged(spark, f"{clean_path}/hours", MONTH_COL, months).join(following.select(*ROOM_DAY), ROOM_DAY, "left_semi")
        hourly = hours.unionByName(stored.select(*hours.columns))
    days = days.drop("_changed")
    within = Window.partitionBy(*ROOM_DAY).orderBy("date_time")
    before = F.coalesce(F.lag(F.struct("date_time", "tmp")).over(within), "hour_before")
    follows = hourly.join(days.select(*ROOM_DAY, "hour_before"), ROOM_DAY).withColumn("_before", before)
    follows = follows.withColumns({"prev1_date_time": F.col("_before.date_time"), "prev1_tmp": F.col("_before.tmp")})
    clean = series.add_calendar_and_color(series.add_deltas(follows)).select(*CLEAN_COLUMNS, DAY_COL)
    replaced = days.select(*ROOM_DAY, month_of(DAY_COL).alias(MONTH_COL))
    replace_rows(spark, f"{clean_path}/hours", clean.withColumn(MONTH_COL, month_of(DAY_COL)), replaced, ROOM_DAY, MONTH_COL)
    _store_days(spark, f"{clean_path}/days", days)
    return days.select(*ROOM_DAY)


def refresh_valid_state(spark: SparkSession, store_path: str, state_path: str, batch: DataFrame) -> None:
    """Brings the readings store and the valid readings up to date with ``batch``."""
    changed = changed_days(spark, store_path, f"{state_path}/days", batch)
    if not changed.isEmpty():
        replace_rows(spark, f"{state_path}/readings", _valid(spark, store_path, changed), changed, ROOM_DAY, DAY_COL)
        _store_days(spark, f"{state_path}/days", changed)


def read_valid(spark: SparkSession, state_path: str) -> DataFrame:
    return read_merged(spark, f"{state_path}/readings").select(*VALID_COLUMNS)


def refresh_clean_hourly(
    spark: SparkSession, store_path: str, state_path: str, clean_path: str, batch: DataFrame,
    also: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Brings the readings store and the clean hourly table up to date with ``batch``.  Valid
    readings are taken from the store and not kept a second time.  ``also`` may update further
    tables: it is given the room-days whose valid readings may have changed (see
    :func:`valid_beside`) and those whose clean hours may have, and is called again if the
    batch is repeated."""
    changed = changed_days(spark, store_path, f"{state_path}/given", batch)
    if changed.isEmpty():
        return
    rehoured = _update_hourly(spark, store_path, clean_path, changed)
    if also:
        also(changed, rehoured)
    _store_days(spark, f"{state_path}/given", changed)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return read_merged(spark, f"{clean_path}/hours").select(*CLEAN_COLUMNS)


def read_clean_days(spark: SparkSession, clean_path: str) -> DataFrame:
    """Per room and day, how many clean ``hours`` it has and the last of them."""
    return read_merged(spark, f"{clean_path}/days").select(*ROOM_DAY, "hours", "last_hour")


def refresh_episodes(spark: SparkSession, store_path: str, episodes_path: str, updates: DataFrame) -> None:
    """Merges readings ``updates`` (room, time, CO2, source; one per room and
    time) into the episode store and recomputes the touched rooms' episodes from
    the first point a new reading can affect."""
    rows = updates.withColumn(DAY_COL, F.to_date("date_time"))
    merge_upsert(spark, store_path, rows, ["room_number", "date_time"], DAY_COL, [F.col("src_file"), F.col("src_line")])
    starts = change_starts(rows)
    if merged_exists(spark, episodes_path):
        # An episode still running within the gap of the change day can be
        # extended or split: recompute from its start.
        open_eps = read_merged(spark, episodes_path).join(starts, "room_number")
        reach = F.timestamp_add("SECOND", F.lit(EPISODE_GAP_SECONDS), F.col("end"))
        open_eps = open_eps.where(reach >= F.col("_from")).groupBy("room_number").agg(F.min("start").alias("_ep"))
        starts = starts.join(open_eps, "room_number", "left").select(
            "room_number", F.least("_from", F.coalesce("_ep", "_from")).alias("_from")
        )
    starts = starts.checkpoint(eager=True)
    bounds = _bounds(starts)
    if bounds is None:
        return
    lo_day, _ = bounds
    stored = read_merged(spark, store_path).where(F.col(DAY_COL) >= F.lit(lo_day))
    fresh = stored.join(starts, "room_number").where(F.col("date_time") >= F.col("_from")).drop("_from")
    eps = co2_episodes(fresh).withColumn(MONTH_COL, month_of("start"))
    replace_from(spark, episodes_path, eps, starts, "room_number", "start", MONTH_COL, _month_start(lo_day))


def read_episodes(spark: SparkSession, episodes_path: str) -> DataFrame:
    return read_merged(spark, episodes_path).select(
        "room_number", "start", "end", "readings", "max_co2"
    )
