"""Cleaning jobs: from raw readings to the clean hourly table.

``complete -> dedupe -> valid`` runs as one plan with a single shuffle by
(room, day); the hourly table is a partially aggregated group-by on top, and its
per-room deltas use windows bounded by the number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.measures import parse_decimal
from roomsense.functions.rooms import room_number
from roomsense.functions.timecols import calendar_parts
from roomsense.operators import cleaning, series
from roomsense.operators.neighbors import SEGMENT_COL
from roomsense.operators.resample import hourly_room_means
from roomsense.schema import HOURLY_MEASURES, READING_COLUMNS, VALID_COLUMNS
from roomsense.sources.store import scratch_table, write_table
from roomsense.sources.tables import read_readings

COMPLETE_COLUMNS = READING_COLUMNS + ["room_number", "building_name"]
CLEAN_COLUMNS = (
    ["date_time", "room_number", "building_name", *HOURLY_MEASURES]
    + ["time_diff_sec", "tmp_diff", "tmp_diff_per_sec", "year", "month", "dayofweek", "hour", "color"]
)
UNROLLED_COLUMNS = (
    VALID_COLUMNS[:13]
    + ["time_diff_sec", "tmp_diff", "tmp_diff_per_sec", "year", "month", "dayofweek", "hour", "color"]
)


def complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_readings(read_readings(spark, data_dir))


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings, still partitioned by (room, day)."""
    return cleaning.dedupe_readings(cleaning.partition_by_room_day(complete(spark, data_dir)))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_readings(deduped(spark, data_dir))


def clean_hourly(
    valid_rows: DataFrame, compat: bool = False, step_minutes: int = 60, window_hours: float = 0
) -> DataFrame:
    """The clean hourly table from valid readings: hourly means, deltas, calendar
    parts and CO2 colour; nothing filled or dropped.

    Other steps than an hour are possible, and ``window_hours`` smooths every measure
    by its mean over the steps in that time up to each row."""
    hourly = hourly_room_means(valid_rows, step_minutes=step_minutes)
    if window_hours * 60 > step_minutes:
        hourly = series.rolling_mean(hourly, HOURLY_MEASURES, window_hours)
    out = series.add_calendar_and_color(series.hourly_deltas(hourly, compat=compat))
    return out.select(*CLEAN_COLUMNS)


def preprocess(
    raw: DataFrame,
    roll: bool = True,
    rolling_hours: float = 1,
    forest: bool = False,
    contamination: float = 0.075,
    compat: bool = False,
    step_minutes: int = 60,
) -> DataFrame:
    """The cleaning job with its options: optional isolation-forest filtering
    before deduplication, averaging by hour or ``step_minutes`` (``roll``) with an
    optional trailing rolling mean over ``rolling_hours``, or reading-level output
    without it."""
    from roomsense.operators.isolation import isolation_filter

    rows = cleaning.complete_readings(raw, compat)
    if forest:
        # Stored, as cleaning reads its input twice and would have every row scored twice.
        rows = scratch_table(isolation_filter(rows, contamination).drop("anomaly_score"), "kept-readings")
    valid_rows = cleaning.valid_readings(cleaning.dedupe_readings(cleaning.partition_by_room_day(rows)))
    if not roll:
        out = series.add_calendar_and_color(series.reading_deltas(valid_rows, compat=compat))
        return out.select(*UNROLLED_COLUMNS)
    return clean_hourly(valid_rows, compat, step_minutes, rolling_hours)


def fill_missing_hours(clean: DataFrame) -> DataFrame:
    """The clean hourly table with every hour between a room's first and last.

    A missing hour is marked ``filled``, has no differences, and takes its measures and
    colour from the room's next row."""
    values = [c for c in CLEAN_COLUMNS if c not in ("date_time", "room_number")]
    dense = series.dense_room_hourly(clean, values)
    own = {c: F.when(F.col("filled"), 0).otherwise(F.col(c)) for c in ("time_diff_sec", "tmp_diff", "tmp_diff_per_sec")}
    return dense.withColumns(own | calendar_parts("date_time")).select(*CLEAN_COLUMNS, "filled")


def complete_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(spark, data_dir).select(*COMPLETE_COLUMNS)


def dedupe_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduped(spark, data_dir).select(*COMPLETE_COLUMNS)


def valid_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(spark, data_dir)


def reading_fault_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reading_fault_flags(deduped(spark, data_dir))


def hourly_room_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_room_means(valid(spark, data_dir))


def preprocess_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and writes the clean hourly table; returns it read back."""
    return write_table(clean_hourly(valid(spark, data_dir)), "clean_hourly")


def clean_hourly_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean hourly table without holes, for models that need regular series."""
    return fill_missing_hours(preprocess_readings_job(spark, data_dir))


def clean_smoothed_job(spark: SparkSession, data_dir: str, step_minutes: int = 15, window_hours: float = 1) -> DataFrame:
    """The clean table in quarter hours, smoothed by a trailing mean over an hour."""
    return clean_hourly(valid(spark, data_dir), step_minutes=step_minutes, window_hours=window_hours)


def preprocess_unrolled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table at reading level: valid readings with deltas, calendar parts
    and colour, WIFI kept."""
    rows = series.reading_deltas(valid(spark, data_dir))
    return series.add_calendar_and_color(rows).select(*UNROLLED_COLUMNS)


def rolling_room_mean_job(spark: SparkSession, data_dir: str, width_hours: int = 3) -> DataFrame:
    measures = ["tmp", "hum", "CO2", "VOC"]
    hourly = hourly_room_means(valid(spark, data_dir)).select("room_number", "date_time", *measures)
    return series.rolling_mean(hourly, measures, width_hours)


def dense_room_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dense_room_hourly(hourly_room_means(valid(spark, data_dir)))


def room_gap_report_job(spark: SparkSession, data_dir: str, min_hours: float = 6.0) -> DataFrame:
    return series.room_gaps(deduped(spark, data_dir).drop(SEGMENT_COL), min_hours)


def room_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, rows surviving each stage: raw, complete, deduplicated, valid and
    hourly buckets.  The deduplicated stage is written once and reused."""
    raw = read_readings(spark, data_dir)
    filled = raw.fillna(0.0, subset=["WIFI", "BLE"]).withColumn("snr", parse_decimal("snr"))
    is_complete = F.lit(True)
    for c in READING_COLUMNS:
        is_complete = is_complete & F.col(c).isNotNull()
    first = filled.groupBy(room_number("device_id").alias("room_number")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_complete).alias("complete_rows")
    )
    dd = write_table(deduped(spark, data_dir).drop(SEGMENT_COL), "deduped_readings")
    valid_rows = cleaning.valid_readings(dd)
    counts = [
        dd.groupBy("room_number").agg(F.count(F.lit(1)).alias("deduped_rows")),
        valid_rows.groupBy("room_number").agg(F.count(F.lit(1)).alias("valid_rows")),
        hourly_room_means(valid_rows, ["tmp"]).groupBy("room_number").agg(F.count(F.lit(1)).alias("hourly_rows")),
    ]
    out = first
    for c in counts:
        out = out.join(c, "room_number", "left")
    return out.fillna(0, subset=["deduped_rows", "valid_rows", "hourly_rows"]).select(
        "room_number", "raw_rows", "complete_rows", "deduped_rows", "valid_rows", "hourly_rows"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views) for the cleaning jobs.

_STRIPPED_SNR = r"regexp_replace(snr, '^\s+|\s+$', '', 'g')"
_BUILDING = """
  CASE regexp_replace(room_number, '[0-9]', '', 'g')
    WHEN 'ama' THEN 'am' WHEN 'amb' THEN 'am' WHEN 'ba' THEN 'b' WHEN 'bb' THEN 'b'
    WHEN 'eu' THEN 'e' WHEN 'fa' THEN 'f' WHEN 'fu' THEN 'f'
    WHEN 'lia' THEN 'li' WHEN 'lib' THEN 'li' WHEN 'lie' THEN 'li' WHEN 'liu' THEN 'li'
    WHEN 'mu' THEN 'm'
    ELSE regexp_replace(room_number, '[0-9]', '', 'g') END"""

COMPLETE_READINGS_SQL = f"""
WITH typed AS (
  SELECT date_time, device_id, tmp, hum, CO2, VOC, vis, IR,
         coalesce(WIFI, 0.0) AS WIFI, coalesce(BLE, 0.0) AS BLE, rssi, channel_rssi,
         CASE WHEN regexp_matches({_STRIPPED_SNR}, '^[+-]?[0-9]+(\\.[0-9]+)?$')
              THEN CAST({_STRIPPED_SNR} AS DOUBLE) END AS snr,
         gateway, channel_index, spreading_factor, bandwidth, f_cnt, src_file, src_line, landed_at,
         split_part(device_id, '-', -1) AS room_number
  FROM air_readings
)
SELECT * EXCLUDE (room_number), room_number, {_BUILDING} AS building_name
FROM typed
WHERE date_time IS NOT NULL AND device_id IS NOT NULL AND tmp IS NOT NULL AND hum IS NOT NULL
  AND CO2 IS NOT NULL AND VOC IS NOT NULL AND vis IS NOT NULL AND IR IS NOT NULL
  AND rssi IS NOT NULL AND channel_rssi IS NOT NULL AND snr IS NOT NULL AND gateway IS NOT NULL
  AND channel_index IS NOT NULL AND spreading_factor IS NOT NULL AND bandwidth IS NOT NULL
  AND f_cnt IS NOT NULL AND src_file IS NOT NULL AND src_line IS NOT NULL AND landed_at IS NOT NULL
"""

DEDUPE_READINGS_SQL = f"""
SELECT * FROM ({COMPLETE_READINGS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY room_number, date_time ORDER BY src_file, src_line) = 1
"""

VALID_READINGS_CTE = f"""
d AS ({DEDUPE_READINGS_SQL}),
s2 AS (SELECT * FROM d WHERE hum <= 100 AND tmp BETWEEN 10 AND 50 AND CO2 <> 0 AND VOC / CO2 < 10),
s3 AS (
  SELECT *, lag(CO2) OVER w AS p_co2, lag(VOC) OVER w AS p_voc, lag(date_time) OVER w AS p_t
  FROM s2 WINDOW w AS (PARTITION BY room_number ORDER BY date_time)
),
s4 AS (
  SELECT * EXCLUDE (p_co2, p_voc, p_t) FROM s3
  WHERE NOT coalesce((CO2 - p_co2 >= 1000 OR VOC - p_voc >= 1000) AND epoch(date_time) - epoch(p_t) < 60, false)
    AND CO2 <> 0 AND VOC <> 0 AND tmp <> 0 AND hum <> 0
),
s5 AS (
  SELECT *, lag(VOC) OVER w AS p_voc, lag(BLE) OVER w AS p_ble, lag(tmp) OVER w AS p_tmp
  FROM s4 WINDOW w AS (PARTITION BY room_number ORDER BY date_time)
),
v AS (
  SELECT date_time, room_number, building_name, tmp, hum, CO2, VOC, vis, IR, WIFI, BLE, rssi, snr,
         src_file, src_line, landed_at
  FROM s5 WHERE NOT coalesce(CO2 > 20000 AND VOC = p_voc AND BLE = p_ble AND tmp = p_tmp, false)
)"""

VALID_READINGS_SQL = f"WITH {VALID_READINGS_CTE} SELECT * FROM v"

READING_FAULT_FLAGS_SQL = f"""
WITH d AS ({DEDUPE_READINGS_SQL}),
p AS (
  SELECT *, lag(CO2) OVER w AS p_co2, lag(VOC) OVER w AS p_voc, lag(date_time) OVER w AS p_t,
         lag(BLE) OVER w AS p_ble, lag(tmp) OVER w AS p_tmp
  FROM d WINDOW w AS (PARTITION BY room_number ORDER BY date_time)
)
SELECT room_number, date_time,
       hum > 100 OR tmp < 10 OR tmp > 50 AS out_of_range,
       CO2 = 0 OR VOC / CO2 >= 10 AS voc_ratio,
       coalesce((CO2 - p_co2 >= 1000 OR VOC - p_voc >= 1000) AND epoch(date_time) - epoch(p_t) < 60, false) AS spike,
       CO2 = 0 OR VOC = 0 OR tmp = 0 OR hum = 0 AS zero_value,
       coalesce(CO2 > 20000 AND VOC = p_voc AND BLE = p_ble AND tmp = p_tmp, false) AS frozen
FROM p
"""

HOURLY_ROOM_MEANS_CTE = f"""{VALID_READINGS_CTE},
h AS (
  SELECT date_trunc('hour', date_time) AS date_time, room_number, arg_min(building_name, date_time) AS building_name,
         avg(tmp) AS tmp, avg(hum) AS hum, avg(CO2) AS CO2, avg(VOC) AS VOC, avg(vis) AS vis, avg(IR) AS IR,
         avg(BLE) AS BLE, avg(rssi) AS rssi, avg(snr) AS snr
  FROM v GROUP BY 1, 2
)"""

HOURLY_ROOM_MEANS_SQL = f"WITH {HOURLY_ROOM_MEANS_CTE} SELECT * FROM h"

_CALENDAR_AND_COLOR = """
  CAST(year(date_time) AS INTEGER) AS year, CAST(month(date_time) AS INTEGER) AS month,
  CAST(isodow(date_time) - 1 AS INTEGER) AS dayofweek, CAST(hour(date_time) AS INTEGER) AS hour,
  CASE WHEN CO2 < 850 THEN 'green' WHEN CO2 < 1200 THEN 'yellow' WHEN CO2 < 1600 THEN 'red'
       WHEN CO2 >= 1600 THEN 'red_blinking' END AS color"""

_DELTAS = """
  SELECT *, CASE WHEN time_diff_sec = 0 THEN 0.0 ELSE tmp_diff / time_diff_sec END AS tmp_diff_per_sec FROM (
    SELECT *, coalesce(CAST(epoch(date_time) - epoch(lag(date_time) OVER w) AS BIGINT), 0) AS time_diff_sec,
              coalesce(tmp - lag(tmp) OVER w, 0.0) AS tmp_diff
    FROM {src} WINDOW w AS (PARTITION BY room_number ORDER BY date_time))"""

PREPROCESS_READINGS_SQL = f"""
WITH {HOURLY_ROOM_MEANS_CTE},
dl AS ({_DELTAS.format(src="h")})
SELECT date_time, room_number, building_name, tmp, hum, CO2, VOC, vis, IR, BLE, rssi, snr,
       time_diff_sec, tmp_diff, tmp_diff_per_sec, {_CALENDAR_AND_COLOR}
FROM dl
"""

CLEAN_HOURLY_FILLED_SQL = f"""
WITH c AS ({PREPROCESS_READINGS_SQL}),
n AS (SELECT *, lag(date_time) OVER (PARTITION BY room_number ORDER BY date_time) AS before FROM c),
g AS (
  SELECT unnest(generate_series(coalesce(before + INTERVAL 1 HOUR, date_time), date_time, INTERVAL 1 HOUR)) AS t, * FROM n
)
SELECT t AS date_time, room_number, building_name, tmp, hum, CO2, VOC, vis, IR, BLE, rssi, snr,
       CASE WHEN t = date_time THEN time_diff_sec ELSE 0 END AS time_diff_sec,
       CASE WHEN t = date_time THEN tmp_diff ELSE 0 END AS tmp_diff,
       CASE WHEN t = date_time THEN tmp_diff_per_sec ELSE 0 END AS tmp_diff_per_sec,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(isodow(t) - 1 AS INTEGER) AS dayofweek, CAST(hour(t) AS INTEGER) AS hour, color, t <> date_time AS filled
FROM g
"""

CLEAN_SMOOTHED_SQL = f"""
WITH {VALID_READINGS_CTE},
q AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, date_time) AS date_time, room_number, min(building_name) AS building_name,
         {", ".join(f"avg({m}) AS {m}" for m in HOURLY_MEASURES)}
  FROM v GROUP BY 1, 2
),
s AS (
  SELECT date_time, room_number, building_name, {", ".join(f"avg({m}) OVER w AS {m}" for m in HOURLY_MEASURES)}
  FROM q WINDOW w AS (PARTITION BY room_number ORDER BY date_time
                      RANGE BETWEEN INTERVAL 45 MINUTE PRECEDING AND CURRENT ROW)
),
dl AS ({_DELTAS.format(src="s")})
SELECT date_time, room_number, building_name, tmp, hum, CO2, VOC, vis, IR, BLE, rssi, snr,
       time_diff_sec, tmp_diff, tmp_diff_per_sec, {_CALENDAR_AND_COLOR}
FROM dl
"""

PREPROCESS_UNROLLED_SQL = f"""
WITH {VALID_READINGS_CTE},
dl AS ({_DELTAS.format(src="v")})
SELECT date_time, room_number, building_name, tmp, hum, CO2, VOC, vis, IR, WIFI, BLE, rssi, snr,
       time_diff_sec, tmp_diff, tmp_diff_per_sec, {_CALENDAR_AND_COLOR}
FROM dl
"""

ROLLING_ROOM_MEAN_SQL = f"""
WITH {HOURLY_ROOM_MEANS_CTE}
SELECT room_number, date_time,
       avg(tmp) OVER w AS tmp, avg(hum) OVER w AS hum, avg(CO2) OVER w AS CO2, avg(VOC) OVER w AS VOC
FROM h WINDOW w AS (PARTITION BY room_number ORDER BY date_time
                    RANGE BETWEEN INTERVAL '2 hours' PRECEDING AND CURRENT ROW)
"""

DENSE_ROOM_HOURLY_SQL = f"""
WITH {HOURLY_ROOM_MEANS_CTE},
grid AS (
  SELECT room_number, unnest(generate_series(min(date_time), max(date_time), INTERVAL 1 HOUR)) AS date_time
  FROM h GROUP BY room_number
)
SELECT g.room_number, g.date_time,
       coalesce(h.tmp, n.tmp) AS tmp, coalesce(h.hum, n.hum) AS hum,
       coalesce(h.CO2, n.CO2) AS CO2, coalesce(h.VOC, n.VOC) AS VOC,
       h.date_time IS NULL AS filled
FROM grid g
LEFT JOIN h ON h.room_number = g.room_number AND h.date_time = g.date_time
LEFT JOIN LATERAL (
  SELECT tmp, hum, CO2, VOC FROM h h2
  WHERE h2.room_number = g.room_number AND h2.date_time > g.date_time
  ORDER BY h2.date_time LIMIT 1
) n ON h.date_time IS NULL
"""

ROOM_GAP_REPORT_SQL = f"""
WITH d AS ({DEDUPE_READINGS_SQL}),
p AS (SELECT room_number, lag(date_time) OVER (PARTITION BY room_number ORDER BY date_time) AS gap_start,
             date_time AS gap_end FROM d)
SELECT room_number, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_sec
FROM p WHERE epoch(gap_end) - epoch(gap_start) >= 6 * 3600
"""

ROOM_QUALITY_SCORECARD_SQL = f"""
WITH {HOURLY_ROOM_MEANS_CTE},
raw AS (SELECT split_part(device_id, '-', -1) AS room_number, count(*) AS raw_rows FROM air_readings GROUP BY 1),
c AS (SELECT room_number, count(*) AS n FROM ({COMPLETE_READINGS_SQL}) GROUP BY 1),
dd AS (SELECT room_number, count(*) AS n FROM d GROUP BY 1),
vv AS (SELECT room_number, count(*) AS n FROM v GROUP BY 1),
hh AS (SELECT room_number, count(*) AS n FROM h GROUP BY 1)
SELECT raw.room_number, raw.raw_rows, coalesce(c.n, 0) AS complete_rows, coalesce(dd.n, 0) AS deduped_rows,
       coalesce(vv.n, 0) AS valid_rows, coalesce(hh.n, 0) AS hourly_rows
FROM raw LEFT JOIN c USING (room_number) LEFT JOIN dd USING (room_number)
     LEFT JOIN vv USING (room_number) LEFT JOIN hh USING (room_number)
"""
