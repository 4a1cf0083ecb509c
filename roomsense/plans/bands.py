"""CO2 traffic-light reports: which rooms, floors, buildings, seasons and days see
raised CO2 most often.  All are one scan and one partially aggregated group-by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.rooms import building_name, floor_label, room_number
from roomsense.functions.timecols import season
from roomsense.operators.bands import band_report
from roomsense.sources.tables import read_readings

BAND_COLUMNS = ["green", "yellow", "red", "red_blinking", "n", "yellow_rate", "red_rate", "red_blinking_rate"]


def room_band_report(readings: DataFrame) -> DataFrame:
    """Per room: colour counts and shares, ranked by yellow share (then room)."""
    out = band_report(readings, [room_number("device_id").alias("room_number")])
    return out.select("room_number", *BAND_COLUMNS).orderBy(F.desc("yellow_rate"), "room_number")


def band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_band_report(read_readings(spark, data_dir))


def floor_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_readings(spark, data_dir)
    return band_report(df, [floor_label(room_number("device_id")).alias("floor")]).select("floor", *BAND_COLUMNS)


def building_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_readings(spark, data_dir)
    key = building_name(room_number("device_id")).alias("building_name")
    return band_report(df, [key]).select("building_name", *BAND_COLUMNS)


def season_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_readings(spark, data_dir).where(F.col("date_time").isNotNull())
    return band_report(df, [season("date_time").alias("season")]).select("season", *BAND_COLUMNS)


def daily_band_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_readings(spark, data_dir).where(F.col("date_time").isNotNull())
    keys = [room_number("device_id").alias("room_number"), F.to_date("date_time").alias("day")]
    return band_report(df, keys, rates=False).select(
        "room_number", "day", "green", "yellow", "red", "red_blinking", "n"
    )


# Reference SQL (DuckDB dialect, over the table views) for the band reports.
_BAND_COUNTS_SQL = """
  count(*) FILTER (WHERE CO2 < 850) AS green,
  count(*) FILTER (WHERE CO2 >= 850 AND CO2 < 1200) AS yellow,
  count(*) FILTER (WHERE CO2 >= 1200 AND CO2 < 1600) AS red,
  count(*) FILTER (WHERE CO2 >= 1600) AS red_blinking,
  count(CO2) AS n"""

_RATES_SQL = "yellow / n AS yellow_rate, red / n AS red_rate, red_blinking / n AS red_blinking_rate"

BAND_REPORT_SQL = f"""
WITH c AS (
  SELECT split_part(device_id, '-', -1) AS room_number, {_BAND_COUNTS_SQL}
  FROM air_readings WHERE CO2 IS NOT NULL GROUP BY 1
)
SELECT room_number, green, yellow, red, red_blinking, n, {_RATES_SQL}
FROM c ORDER BY yellow_rate DESC, room_number
"""

FLOOR_BAND_REPORT_SQL = f"""
WITH r AS (SELECT split_part(device_id, '-', -1) AS room, CO2 FROM air_readings WHERE CO2 IS NOT NULL),
c AS (
  SELECT CASE WHEN starts_with(room, 'eu') THEN 'Etage EU' ELSE 'Etage ' || substr(room, 2, 1) END AS floor,
         {_BAND_COUNTS_SQL}
  FROM r GROUP BY 1
)
SELECT floor, green, yellow, red, red_blinking, n, {_RATES_SQL} FROM c
"""

# Building code: digits removed from the room token, aliased letters merged.
BUILDING_NAME_SQL = """
  CASE regexp_replace(split_part(device_id, '-', -1), '[0-9]', '', 'g')
    WHEN 'ama' THEN 'am' WHEN 'amb' THEN 'am' WHEN 'ba' THEN 'b' WHEN 'bb' THEN 'b'
    WHEN 'eu' THEN 'e' WHEN 'fa' THEN 'f' WHEN 'fu' THEN 'f'
    WHEN 'lia' THEN 'li' WHEN 'lib' THEN 'li' WHEN 'lie' THEN 'li' WHEN 'liu' THEN 'li'
    WHEN 'mu' THEN 'm'
    ELSE regexp_replace(split_part(device_id, '-', -1), '[0-9]', '', 'g') END"""

BUILDING_BAND_REPORT_SQL = f"""
WITH c AS (
  SELECT {BUILDING_NAME_SQL} AS building_name, {_BAND_COUNTS_SQL}
  FROM air_readings WHERE CO2 IS NOT NULL GROUP BY 1
)
SELECT building_name, green, yellow, red, red_blinking, n, {_RATES_SQL} FROM c
"""

SEASON_SQL = """
  CASE WHEN month(date_time) * 100 + day(date_time) BETWEEN 321 AND 620 THEN 'spring'
       WHEN month(date_time) * 100 + day(date_time) BETWEEN 621 AND 922 THEN 'summer'
       WHEN month(date_time) * 100 + day(date_time) BETWEEN 923 AND 1220 THEN 'autumn'
       ELSE 'winter' END"""

SEASON_BAND_REPORT_SQL = f"""
WITH c AS (
  SELECT {SEASON_SQL} AS season, {_BAND_COUNTS_SQL}
  FROM air_readings WHERE CO2 IS NOT NULL AND date_time IS NOT NULL GROUP BY 1
)
SELECT season, green, yellow, red, red_blinking, n, {_RATES_SQL} FROM c
"""

DAILY_BAND_TREND_SQL = f"""
SELECT split_part(device_id, '-', -1) AS room_number, CAST(date_time AS DATE) AS day, {_BAND_COUNTS_SQL}
FROM air_readings WHERE CO2 IS NOT NULL AND date_time IS NOT NULL GROUP BY 1, 2
"""
