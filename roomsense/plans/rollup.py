"""One table for every dashboard view: the indoor climate by hour, day and week, for each
room, floor, building and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.rooms import floor_label
from roomsense.functions.timecols import day_start, hour_start, week_end
from roomsense.plans.cleaning import VALID_READINGS_CTE, valid
from roomsense.sources.store import write_table

MEASURES = ["CO2", "VOC", "tmp", "hum"]


def climate_rollup(readings: DataFrame) -> DataFrame:
    """Lowest, mean and highest value of each measure per step, level, place and period.

    ``readings`` are valid ones, which have every measure.  Each counts the same, so a
    building's mean is not that of its rooms' means.  Readings are summed up by room and
    hour once, and everything else is added up from there."""
    hourly = readings.groupBy("room_number", "building_name", hour_start("date_time").alias("hour")).agg(
        F.count("*").alias("readings"),
        *[f(m).alias(f"{m}_{name}") for m in MEASURES for name, f in (("min", F.min), ("sum", F.sum), ("max", F.max))],
    )
    steps = {"hour": F.col("hour"), "day": day_start("hour"), "week": week_end("hour").cast("timestamp_ntz")}
    levels = {"room": F.col("room_number"), "floor": floor_label("room_number"), "building": F.col("building_name"), "all": F.lit("all")}
    views = [
        F.struct(F.lit(step).alias("step"), F.lit(level).alias("level"), place.alias("place"), period.alias("period"))
        for step, period in steps.items()
        for level, place in levels.items()
    ]
    values = []
    for m in MEASURES:
        mean = F.sum(f"{m}_sum") / F.sum("readings")
        values += [F.min(f"{m}_min").alias(f"{m}_min"), mean.alias(f"{m}_mean"), F.max(f"{m}_max").alias(f"{m}_max")]
    viewed = hourly.select("*", F.inline(F.array(*views)))
    return viewed.groupBy("step", "level", "place", "period").agg(F.sum("readings").alias("readings"), *values)


def climate_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table behind the dashboard's views."""
    return write_table(climate_rollup(valid(spark, data_dir)), "climate_rollup")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

_PERIODS = {
    "hour": "date_trunc('hour', date_time)",
    "day": "CAST(date_trunc('day', date_time) AS TIMESTAMP)",
    "week": "CAST(date_trunc('week', date_time) AS TIMESTAMP) + INTERVAL 6 DAY",
}
_PLACES = {
    "room": "room_number",
    "floor": "CASE WHEN starts_with(room_number, 'eu') THEN 'Etage EU' ELSE 'Etage ' || substr(room_number, 2, 1) END",
    "building": "building_name",
    "all": "'all'",
}
CLIMATE_ROLLUP_SQL = f"WITH {VALID_READINGS_CTE}" + "\nUNION ALL\n".join(
    f"""
SELECT '{step}' AS step, '{level}' AS level, {place} AS place, {period} AS period, count(*) AS readings,
       {", ".join(f"min({m}) AS {m}_min, avg({m}) AS {m}_mean, max({m}) AS {m}_max" for m in MEASURES)}
FROM v GROUP BY ALL"""
    for step, period in _PERIODS.items()
    for level, place in _PLACES.items()
)
