"""Weather jobs: delivery gaps, a site's window of hours, and how indoor
temperature follows the outdoor one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.rooms import room_number, site
from roomsense.functions.timecols import hour_start, seconds_between
from roomsense.operators.profile import pearson
from roomsense.operators.resample import hourly_room_means
from roomsense.plans.cleaning import HOURLY_ROOM_MEANS_CTE, VALID_READINGS_CTE, valid
from roomsense.schema import WEATHER_COLUMNS
from roomsense.sources.store import scratch_table
from roomsense.sources.tables import read_readings, read_weather

WEATHER_VALUES = ["out_tmp", "out_hum", "precip_mm", "wind_kmh", "pressure_hpa"]


def weather_window(weather: DataFrame, location: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of one site with ``start <= time <= end``; pushed into the scan."""
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return weather.where((F.col("location") == location) & F.col("time").between(lo, hi)).select(*WEATHER_COLUMNS)


def weather_window_job(
    spark: SparkSession,
    data_dir: str,
    location: str = "mlr",
    start: dt.datetime = dt.datetime(2024, 3, 1, 0, 0, 0),
    end: dt.datetime = dt.datetime(2024, 3, 31, 23, 0, 0),
) -> DataFrame:
    return weather_window(read_weather(spark, data_dir), location, start, end)


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Per site: first and last hour, hours present, hours missing in between,
    surplus rows and hours delivered with differing values (nulls equal)."""
    per_hour = weather.groupBy("location", "time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*WEATHER_VALUES)).alias("versions"),
    )
    out = per_hour.groupBy("location").agg(
        F.min("time").alias("first_hour"),
        F.max("time").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.sum("copies").alias("_rows"),
        F.count_if(F.col("versions") > 1).alias("revised_hours"),
    )
    span = F.floor(seconds_between("first_hour", "last_hour") / 3600).cast("long") + 1
    return out.select(
        "location", "first_hour", "last_hour", "hours_present",
        (span - F.col("hours_present")).alias("hours_missing"),
        (F.col("_rows") - F.col("hours_present")).alias("repeated_rows"),
        "revised_hours",
    )


def weather_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_gaps(read_weather(spark, data_dir))


def room_sites(readings: DataFrame) -> DataFrame:
    """Each room's site: the smallest site code among its sensors."""
    return readings.groupBy(room_number("device_id").alias("room_number")).agg(
        F.min(site("device_id")).alias("site")
    )


def outdoor_hourly(weather: DataFrame, columns=("out_tmp",)) -> DataFrame:
    """One row per site and hour: mean of each value's non-null deliveries."""
    return weather.groupBy("location", "time").agg(*[F.avg(c).alias(c) for c in columns])


def weather_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: hours with both indoor and outdoor temperature, and their
    correlation."""
    hourly = hourly_room_means(valid(spark, data_dir), ["tmp"])
    sites = room_sites(read_readings(spark, data_dir))
    outdoor = outdoor_hourly(read_weather(spark, data_dir))
    joined = hourly.join(sites, "room_number", "left").join(
        outdoor,
        (F.col("site") == F.col("location")) & (F.col("date_time") == F.col("time")),
        "left",
    )
    both = F.col("tmp").isNotNull() & F.col("out_tmp").isNotNull()
    return joined.groupBy("room_number").agg(
        F.count_if(both).alias("pairs"), pearson("tmp", "out_tmp").alias("r")
    )


def with_last_weather(readings: DataFrame, sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Each reading with the weather last known at its site by then: ``weather_time``,
    ``out_tmp`` and ``out_hum``, all null if none was known yet.

    ``sites`` has each room's ``site``.  Repeated deliveries for a time are averaged, and a
    time lacking one of the two means is passed over.  Readings meet weather by site and
    hour: each hour with readings lists its own weather after the last from before it.
    Only those hours are put in order, never a site's readings."""
    known = outdoor_hourly(weather, ("out_tmp", "out_hum")).dropna(subset=["time", "out_tmp", "out_hum"])
    entry = F.struct(F.col("time").alias("weather_time"), "out_tmp", "out_hum")
    reported = known.groupBy(F.col("location").alias("site"), hour_start("time").alias("hour")).agg(
        F.sort_array(F.collect_list(entry)).alias("within")  # the weather of one hour
    )
    rows = readings.join(sites, "room_number", "left").withColumn("hour", hour_start("date_time"))
    needed = rows.select("site", "hour").distinct()
    before = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.element_at("within", -1), ignorenulls=True).over(before)
    hours = needed.join(reported, ["site", "hour"], "full").withColumn("latest", latest)
    offered = F.concat(F.array("latest"), F.coalesce("within", F.array().cast(hours.schema["within"].dataType)))
    found = rows.join(hours.select("site", "hour", offered.alias("offered")), ["site", "hour"], "left")
    by_then = F.filter("offered", lambda w: w["weather_time"] <= F.col("date_time"))
    return found.withColumn("known", F.get(by_then, F.size(by_then) - 1)).select(*readings.columns, "known.*")


def readings_with_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading with the outdoor weather last known at its time."""
    rows = scratch_table(valid(spark, data_dir).select("room_number", "date_time", "tmp", "hum"), "valid-readings")
    return with_last_weather(rows, room_sites(read_readings(spark, data_dir)), read_weather(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

WEATHER_WINDOW_SQL = """
SELECT * FROM weather_hourly
WHERE location = 'mlr' AND time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:00:00'
"""

WEATHER_GAPS_SQL = """
WITH h AS (
  SELECT location, time, count(*) AS copies,
         count(DISTINCT (out_tmp, out_hum, precip_mm, wind_kmh, pressure_hpa)) AS versions
  FROM weather_hourly GROUP BY 1, 2
)
SELECT location, min(time) AS first_hour, max(time) AS last_hour, count(*) AS hours_present,
       CAST(floor((epoch(max(time)) - epoch(min(time))) / 3600) + 1 - count(*) AS BIGINT) AS hours_missing,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE versions > 1) AS revised_hours
FROM h GROUP BY 1
"""

WEATHER_CORRELATION_SQL = """
WITH """ + HOURLY_ROOM_MEANS_CTE + """,
sites AS (SELECT split_part(device_id, '-', -1) AS room_number, min(split_part(device_id, '-', 1)) AS site
          FROM air_readings GROUP BY 1),
o AS (SELECT location, time, avg(out_tmp) AS out_tmp FROM weather_hourly GROUP BY 1, 2),
j AS (SELECT h.room_number, h.tmp, o.out_tmp FROM h LEFT JOIN sites USING (room_number)
      LEFT JOIN o ON o.location = sites.site AND o.time = h.date_time)
SELECT room_number, count(*) FILTER (WHERE tmp IS NOT NULL AND out_tmp IS NOT NULL) AS pairs,
       CASE WHEN regr_sxx(tmp, out_tmp) > 0 AND regr_syy(tmp, out_tmp) > 0
            THEN regr_sxy(tmp, out_tmp) / sqrt(regr_sxx(tmp, out_tmp) * regr_syy(tmp, out_tmp)) END AS r
FROM j GROUP BY 1
"""

READINGS_WITH_WEATHER_SQL = f"""
WITH {VALID_READINGS_CTE},
sites AS (SELECT split_part(device_id, '-', -1) AS room_number, min(split_part(device_id, '-', 1)) AS site
          FROM air_readings GROUP BY 1),
o AS (SELECT location AS site, time, avg(out_tmp) AS out_tmp, avg(out_hum) AS out_hum FROM weather_hourly GROUP BY 1, 2
      HAVING avg(out_tmp) IS NOT NULL AND avg(out_hum) IS NOT NULL),
r AS (SELECT v.room_number, date_time, tmp, hum, site FROM v LEFT JOIN sites ON v.room_number = sites.room_number)
SELECT room_number, date_time, tmp, hum, o.time AS weather_time, out_tmp, out_hum
FROM r ASOF LEFT JOIN o ON r.site = o.site AND r.date_time >= o.time
"""
