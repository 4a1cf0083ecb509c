"""Runs of high CO2 per room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.timecols import seconds_between
from roomsense.operators.neighbors import with_neighbors, with_running_last

# CO2 level of a blinking-red reading, and the largest gap inside one episode.
EPISODE_CO2 = 1600.0
EPISODE_GAP_SECONDS = 30 * 60


def co2_episodes(readings: DataFrame, level: float = EPISODE_CO2, max_gap_sec: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Maximal runs of a room's consecutive readings (one per room and time) all
    at or above ``level``, each less than ``max_gap_sec`` after the one before:
    start, end, readings and peak CO2."""
    base = readings.select("room_number", "date_time", "CO2").withColumn("_high", F.col("CO2") >= level)
    prev = with_neighbors(base, ["room_number"], "date_time", ["date_time", "_high"])
    continues = F.coalesce(
        F.col("prev1__high") & (seconds_between(F.col("prev1_date_time"), F.col("date_time")) < max_gap_sec),
        F.lit(False),
    )
    starts = prev.where("_high").withColumn("_start", F.when(~continues, F.col("date_time")))
    tagged = with_running_last(starts, ["room_number"], "date_time", "_start", "episode")
    return tagged.groupBy("room_number", "episode").agg(
        F.min("date_time").alias("start"),
        F.max("date_time").alias("end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("CO2").alias("max_co2"),
    ).drop("episode")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Readings with a time and CO2, one per room and time (smallest source)."""
    w = Window.partitionBy("room_number", "date_time").orderBy("src_file", "src_line")
    return readings.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
