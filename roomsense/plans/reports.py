"""Reports over raw or cleaned readings: counts, anomalies, room directory,
arrival delays, radio quality, building-wide resampling and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.measures import parse_decimal, snr_is_bad
from roomsense.functions.rooms import building_name, floor_label, room_number
from roomsense.functions.timecols import hour_start, seconds_between, week_end
from roomsense.operators import outliers, resample
from roomsense.operators.bands import band_counts
from roomsense.operators.episodes import co2_episodes, latest_readings
from roomsense.plans.cleaning import (
    HOURLY_ROOM_MEANS_CTE,
    PREPROCESS_READINGS_SQL,
    VALID_READINGS_CTE,
    hourly_room_means_job,
    preprocess_readings_job,
    valid,
)
from roomsense.plans.weather import room_sites
from roomsense.schema import POOLED_MEASURES, READING_COLUMNS, ZSCORE_MEASURES
from roomsense.sources.store import scratch_table, write_table
from roomsense.sources.tables import read_readings

# Readings that reach the dashboard later than this are "late".
LATE_SECONDS = 2 * 86_400
# Share of readings at or above this CO2 level is the hourly "high" share.
HIGH_CO2 = 1200.0
# Dashboard metric labels and the hourly-overview column each one shows.
METRIC_LABELS = {"CO2": "CO2", "VOC": "VOC", "Temperature": "tmp", "Humidity": "hum"}


def _with_room(df: DataFrame) -> DataFrame:
    return df.withColumn("room_number", room_number("device_id"))


def room_datapoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per room (all rows, and rows with a time), largest first."""
    df = _with_room(read_readings(spark, data_dir))
    out = df.groupBy("room_number").agg(
        F.count("date_time").alias("datapoints"), F.count(F.lit(1)).alias("rows")
    )
    return out.orderBy(F.desc("datapoints"), "room_number")


def zscore_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _with_room(read_readings(spark, data_dir)).select(
        "device_id", "date_time", "src_file", "src_line", "room_number", *ZSCORE_MEASURES
    )
    flagged = outliers.zscore_flags(df, ZSCORE_MEASURES)
    return flagged.select(
        "device_id", "date_time", "src_file", "src_line", "room_number",
        *[f"{m}_z" for m in ZSCORE_MEASURES], *[f"{m}_flag" for m in ZSCORE_MEASURES],
    )


def anomaly_report(readings: DataFrame) -> DataFrame:
    """Per room: readings over three deviations from the room mean, per measure,
    their total (a row may count up to four times) and total / rows.  ``readings``
    may be any table with ``room_number`` and the measures."""
    flagged = outliers.zscore_flags(readings.select("room_number", *ZSCORE_MEASURES), ZSCORE_MEASURES)
    counts = [F.count_if(F.col(f"{m}_flag")).alias(f"{m}_anomaly") for m in ZSCORE_MEASURES]
    out = flagged.groupBy("room_number").agg(*counts, F.count(F.lit(1)).alias("count"))
    total = sum((F.col(f"{m}_anomaly") for m in ZSCORE_MEASURES[1:]), F.col(f"{ZSCORE_MEASURES[0]}_anomaly"))
    out = out.withColumn("anomaly_count", total).withColumn(
        "anomaly_rate", F.col("anomaly_count") / F.col("count")
    )
    return out.select(
        "room_number", *[f"{m}_anomaly" for m in ZSCORE_MEASURES], "count", "anomaly_rate", "anomaly_count"
    )


def room_anomaly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rooms of the raw readings, those with the most anomalies first."""
    report = anomaly_report(_with_room(read_readings(spark, data_dir)))
    return report.orderBy(F.desc("anomaly_rate"), "room_number")


def room_weekly_report(readings: DataFrame) -> DataFrame:
    """Per room and week: readings, shares of the CO2 colours, anomaly rate and hours
    without a reading.

    Weeks run from the room's first reading to its last, empty ones included, and are
    named by their Sunday.  A reading counts as an anomaly once per measure that is three
    deviations from the room's mean.  Readings without a time only enter those means.
    """
    flagged = outliers.zscore_flags(_with_room(readings).select("room_number", "date_time", *ZSCORE_MEASURES), ZSCORE_MEASURES)
    flags = sum((F.col(f"{m}_flag").cast("long") for m in ZSCORE_MEASURES), F.lit(0))
    hourly = (
        flagged.where("date_time is not null")
        .groupBy("room_number", hour_start("date_time").alias("hour"))
        .agg(*band_counts(), F.count(F.lit(1)).alias("readings"), F.sum(flags).alias("anomalies"))
    )
    sums = ["yellow", "red", "red_blinking", "n", "readings", "anomalies"]
    found = hourly.groupBy(F.col("room_number").alias("room"), week_end("hour").alias("week")).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count(F.lit(1)).alias("hours"), F.min("hour").alias("first"), F.max("hour").alias("last"),
    )
    found = scratch_table(found, "room-weeks")
    spans = found.groupBy(F.col("room").alias("room_number")).agg(F.min("first").alias("start"), F.max("last").alias("end"))
    weeks = F.sequence(week_end("start"), week_end("end"), F.expr("interval 7 days"))
    every = spans.select("*", F.explode(weeks).alias("week_end"))
    opens = F.greatest("start", F.date_sub("week_end", 6).cast("timestamp_ntz"))
    closes = F.least("end", F.timestamp_add("HOUR", F.lit(23), F.col("week_end").cast("timestamp_ntz")))
    in_span = F.floor(seconds_between(opens, closes) / 3600) + 1
    same = F.col("room_number").eqNullSafe(F.col("room")) & (F.col("week_end") == F.col("week"))
    return every.join(found.drop("first", "last"), same, "left").select(
        "room_number",
        "week_end",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        *[F.try_divide(F.col(b), F.col("n")).alias(f"{b}_rate") for b in ("yellow", "red", "red_blinking")],
        F.try_divide(F.col("anomalies"), F.col("readings")).alias("anomaly_rate"),
        (in_span - F.coalesce("hours", F.lit(0))).cast("long").alias("gap_hours"),
    )


def room_weekly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the weekly room report for the dashboard and returns it."""
    return write_table(room_weekly_report(read_readings(spark, data_dir)), "room_weekly_report")


def room_deviation(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Per room, how far its hourly temperature, humidity and CO2 lie above the mean of
    the other rooms of its building, on average over the hours they share.

    ``sites`` names each room's site, since building names repeat between sites.  A
    window holds one hour of one building.
    """
    measures = ["tmp", "hum", "CO2"]
    here = Window.partitionBy("site", "building_name", "date_time")
    others = F.count(F.lit(1)).over(here) - 1
    above = {
        f"{m}_above": F.when(others > 0, F.col(m) - F.try_divide(F.sum(m).over(here) - F.col(m), others)) for m in measures
    }
    return (
        hourly.join(sites, "room_number", "left")
        .withColumns(above | {"shared": others > 0})
        .groupBy("room_number")
        .agg(
            F.min("building_name").alias("building_name"),
            F.count_if("shared").alias("shared_hours"),
            *[F.avg(c).alias(c) for c in above],
        )
    )


def room_deviation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that are warmer, damper or stuffier than their neighbours."""
    return room_deviation(hourly_room_means_job(spark, data_dir), room_sites(read_readings(spark, data_dir)))


def daily_weekly_ranges(valid_rows: DataFrame) -> DataFrame:
    """Minimum, mean and maximum of every measure per day and per week, over all rooms.

    Every day and week between the first and the last reading has a row per measure,
    null where nothing was read.  Weeks are named by their Sunday.  The readings are read
    once, into one row per day.
    """
    def parts(m: str) -> list:
        return [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]

    days = valid_rows.groupBy(F.to_date("date_time").alias("day")).agg(*[p for m in POOLED_MEASURES for p in parts(m)])
    days = scratch_table(days, "daily-ranges")
    by_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{p}_{m}").alias(p) for p in ("min", "max", "sum", "n")])
        for m in POOLED_MEASURES
    ])

    def period(step: str, day) -> F.Column:
        return F.struct(F.lit(step).alias("step"), day.alias("period"))

    found = (
        days.select(F.explode(F.array(period("day", F.col("day")), period("week", week_end("day")))).alias("of"), by_measure.alias("all"))
        .select("of.*", F.inline("all"))
        .groupBy("step", "period", "measure")
        .agg(F.min("min").alias("min"), F.try_divide(F.sum("sum"), F.sum("n")).alias("mean"), F.max("max").alias("max"))
    )
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every = F.concat(
        F.transform(F.sequence("first", "last"), lambda d: period("day", d)),
        F.transform(F.sequence(week_end("first"), week_end("last"), F.expr("interval 7 days")), lambda d: period("week", d)),
    )
    grid = span.select(F.inline(every)).select("*", F.explode(F.array(*map(F.lit, POOLED_MEASURES))).alias("measure"))
    return grid.join(found, ["step", "period", "measure"], "left").select("step", "period", "measure", "min", "mean", "max")


def daily_weekly_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_weekly_ranges(valid(spark, data_dir))


def room_directory(readings: DataFrame) -> DataFrame:
    """Rooms with floor, building, first reading and each floor's default room
    (earliest first reading, ties to the smallest room)."""
    rooms = (
        _with_room(readings.where(F.col("date_time").isNotNull()))
        .groupBy("room_number")
        .agg(F.min("date_time").alias("first_seen"))
        .withColumns({"floor": floor_label("room_number"), "building_name": building_name("room_number")})
    )
    w = Window.partitionBy("floor").orderBy("first_seen", "room_number")
    return rooms.withColumn("is_default", F.row_number().over(w) == 1).select(
        "room_number", "floor", "building_name", "first_seen", "is_default"
    )


def room_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_directory(read_readings(spark, data_dir))


def preview_readings_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` readings in time (a top-k, not a sort of the table)."""
    df = read_readings(spark, data_dir).where(F.col("date_time").isNotNull())
    return df.orderBy("date_time", "src_file", "src_line").limit(n).select(*READING_COLUMNS)


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: readings, how many landed over two days late, the
    largest delay and the late share."""
    df = read_readings(spark, data_dir).where(F.col("date_time").isNotNull())
    late = seconds_between("date_time", "landed_at")
    return (
        df.groupBy(F.to_date("landed_at").alias("landed_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late > LATE_SECONDS).alias("late_rows"),
            F.max(late).alias("max_lateness_sec"),
        )
        .withColumn("p_late", F.col("late_rows") / F.col("rows"))
    )


def gateway_signal_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway: readings, distinct sensors, mean signal, unparseable snr
    texts and the share sent at spreading factor 12."""
    df = read_readings(spark, data_dir).where(F.col("gateway").isNotNull())
    return (
        df.groupBy("gateway")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("device_id").alias("devices"),
            F.avg("rssi").alias("mean_rssi"),
            F.avg(parse_decimal("snr")).alias("mean_snr"),
            F.count_if(snr_is_bad("snr")).alias("bad_snr"),
            F.count_if(F.col("spreading_factor") == 12).alias("_sf12"),
        )
        .withColumn("sf12_share", F.col("_sf12") / F.col("rows"))
        .drop("_sf12")
    )


def resample_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.resample_pooled(valid(spark, data_dir), "day").select("date_time", *POOLED_MEASURES)


def resample_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.resample_pooled(valid(spark, data_dir), "week").select("week_end", *POOLED_MEASURES)


def resample_dense_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.resample_dense(valid(spark, data_dir))


def weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample.weekday_profile(valid(spark, data_dir)).select("dayofweek", *POOLED_MEASURES)


def hourly_co2_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and hour of day: readings, mean CO2 and the share at or above 1200."""
    df = valid(spark, data_dir)
    return (
        df.groupBy("room_number", F.hour("date_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("CO2").alias("mean_co2"),
            F.count_if(F.col("CO2") >= HIGH_CO2).alias("_high"),
        )
        .withColumn("high_share", F.col("_high") / F.col("readings"))
        .drop("_high")
    )


def hourly_overview(valid_rows: DataFrame) -> DataFrame:
    """Building-wide hourly means of CO2, VOC, temperature and humidity."""
    return valid_rows.groupBy(hour_start("date_time").alias("date_time")).agg(
        *[F.avg(m).alias(m) for m in ("CO2", "VOC", "tmp", "hum")]
    )


def hourly_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the dashboard's hourly table and returns it."""
    return write_table(hourly_overview(valid(spark, data_dir)), "hourly_overview")


def metric_series(overview: DataFrame, label: str) -> DataFrame:
    """Time and one metric of the hourly overview, chosen by dashboard label."""
    if label not in METRIC_LABELS:
        raise ValueError(f"unknown metric label {label!r}; use one of {sorted(METRIC_LABELS)}")
    return overview.select("date_time", F.col(METRIC_LABELS[label]).alias("value"))


def metric_series_job(spark: SparkSession, data_dir: str, label: str = "Temperature") -> DataFrame:
    return metric_series(hourly_overview(valid(spark, data_dir)), label)


def co2_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of blinking-red CO2 per room: start, end, readings and peak."""
    df = _with_room(read_readings(spark, data_dir)).where(
        F.col("date_time").isNotNull() & F.col("CO2").isNotNull()
    )
    return co2_episodes(latest_readings(df))


def history_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the hourly temperature history per room and returns it."""
    clean = preprocess_readings_job(spark, data_dir)
    return write_table(clean.select("room_number", "date_time", "tmp"), "history")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).


ROOM_DATAPOINTS_SQL = """
SELECT split_part(device_id, '-', -1) AS room_number, count(date_time) AS datapoints, count(*) AS rows
FROM air_readings GROUP BY 1 ORDER BY datapoints DESC, room_number
"""

_ZSCORES = """
WITH r AS (SELECT *, split_part(device_id, '-', -1) AS room_number FROM air_readings),
s AS (
  SELECT room_number,
         avg(tmp) AS m_tmp, stddev_pop(tmp) AS s_tmp, avg(hum) AS m_hum, stddev_pop(hum) AS s_hum,
         avg(CO2) AS m_co2, stddev_pop(CO2) AS s_co2, avg(VOC) AS m_voc, stddev_pop(VOC) AS s_voc
  FROM r GROUP BY 1
),
z AS (
  SELECT r.device_id, r.date_time, r.src_file, r.src_line, r.room_number,
         CASE WHEN s_tmp > 0 THEN (tmp - m_tmp) / s_tmp END AS tmp_z,
         CASE WHEN s_hum > 0 THEN (hum - m_hum) / s_hum END AS hum_z,
         CASE WHEN s_co2 > 0 THEN (CO2 - m_co2) / s_co2 END AS CO2_z,
         CASE WHEN s_voc > 0 THEN (VOC - m_voc) / s_voc END AS VOC_z
  FROM r JOIN s USING (room_number)
),
f AS (
  SELECT *, coalesce(abs(tmp_z) > 3, false) AS tmp_flag, coalesce(abs(hum_z) > 3, false) AS hum_flag,
         coalesce(abs(CO2_z) > 3, false) AS CO2_flag, coalesce(abs(VOC_z) > 3, false) AS VOC_flag
  FROM z
)"""

ZSCORE_FLAGS_SQL = f"{_ZSCORES} SELECT * FROM f"

ROOM_ANOMALY_REPORT_SQL = f"""{_ZSCORES},
c AS (
  SELECT room_number, count(*) FILTER (WHERE tmp_flag) AS tmp_anomaly, count(*) FILTER (WHERE hum_flag) AS hum_anomaly,
         count(*) FILTER (WHERE CO2_flag) AS CO2_anomaly, count(*) FILTER (WHERE VOC_flag) AS VOC_anomaly,
         count(*) AS count
  FROM f GROUP BY 1
)
SELECT room_number, tmp_anomaly, hum_anomaly, CO2_anomaly, VOC_anomaly, count,
       (tmp_anomaly + hum_anomaly + CO2_anomaly + VOC_anomaly) / count AS anomaly_rate,
       tmp_anomaly + hum_anomaly + CO2_anomaly + VOC_anomaly AS anomaly_count
FROM c
"""

ROOM_DIRECTORY_SQL = """
WITH r AS (
  SELECT split_part(device_id, '-', -1) AS room_number, min(date_time) AS first_seen
  FROM air_readings WHERE date_time IS NOT NULL GROUP BY 1
),
k AS (
  SELECT room_number,
         CASE WHEN starts_with(room_number, 'eu') THEN 'Etage EU' ELSE 'Etage ' || substr(room_number, 2, 1) END AS floor,
         CASE regexp_replace(room_number, '[0-9]', '', 'g')
           WHEN 'ama' THEN 'am' WHEN 'amb' THEN 'am' WHEN 'ba' THEN 'b' WHEN 'bb' THEN 'b'
           WHEN 'eu' THEN 'e' WHEN 'fa' THEN 'f' WHEN 'fu' THEN 'f'
           WHEN 'lia' THEN 'li' WHEN 'lib' THEN 'li' WHEN 'lie' THEN 'li' WHEN 'liu' THEN 'li'
           WHEN 'mu' THEN 'm'
           ELSE regexp_replace(room_number, '[0-9]', '', 'g') END AS building_name,
         first_seen
  FROM r
)
SELECT *, row_number() OVER (PARTITION BY floor ORDER BY first_seen, room_number) = 1 AS is_default FROM k
"""

PREVIEW_READINGS_SQL = """
SELECT * FROM air_readings WHERE date_time IS NOT NULL ORDER BY date_time, src_file, src_line LIMIT 5
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT CAST(landed_at AS DATE) AS landed_day, CAST(epoch(landed_at) - epoch(date_time) AS BIGINT) AS late
  FROM air_readings WHERE date_time IS NOT NULL
)
SELECT landed_day, count(*) AS rows, count(*) FILTER (WHERE late > 172800) AS late_rows,
       max(late) AS max_lateness_sec, count(*) FILTER (WHERE late > 172800) / count(*) AS p_late
FROM l GROUP BY 1
"""

_SNR_TEXT = r"regexp_replace(snr, '^\s+|\s+$', '', 'g')"

GATEWAY_SIGNAL_SUMMARY_SQL = f"""
SELECT gateway, count(*) AS rows, count(DISTINCT device_id) AS devices, avg(rssi) AS mean_rssi,
       avg(CASE WHEN regexp_matches({_SNR_TEXT}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({_SNR_TEXT} AS DOUBLE) END) AS mean_snr,
       count(*) FILTER (WHERE snr IS NOT NULL AND NOT regexp_matches({_SNR_TEXT}, '^[+-]?[0-9]+(\\.[0-9]+)?$')) AS bad_snr,
       count(*) FILTER (WHERE spreading_factor = 12) / count(*) AS sf12_share
FROM air_readings WHERE gateway IS NOT NULL GROUP BY 1
"""

_POOLED = ", ".join(f"avg({m}) AS {m}" for m in POOLED_MEASURES)

RESAMPLE_DAILY_SQL = f"WITH {VALID_READINGS_CTE} SELECT date_trunc('day', date_time) AS date_time, {_POOLED} FROM v GROUP BY 1"

RESAMPLE_WEEKLY_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT CAST(date_time AS DATE) + CAST(7 - isodow(date_time) AS INTEGER) AS week_end, {_POOLED} FROM v GROUP BY 1"""

RESAMPLE_DENSE_SQL = f"""WITH {VALID_READINGS_CTE},
a AS (SELECT date_trunc('hour', date_time) AS date_time, {_POOLED} FROM v GROUP BY 1),
g AS (SELECT unnest(generate_series(min(date_time), max(date_time), INTERVAL 1 HOUR)) AS date_time FROM a)
SELECT g.date_time, {", ".join(f"a.{m}" for m in POOLED_MEASURES)} FROM g LEFT JOIN a USING (date_time)"""

WEEKDAY_PROFILE_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT CAST(isodow(date_time) - 1 AS INTEGER) AS dayofweek, {_POOLED} FROM v GROUP BY 1"""

HOURLY_CO2_PROFILE_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT room_number, CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS readings, avg(CO2) AS mean_co2,
       count(*) FILTER (WHERE CO2 >= 1200) / count(*) AS high_share
FROM v GROUP BY 1, 2"""

HOURLY_OVERVIEW_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT date_trunc('hour', date_time) AS date_time, avg(CO2) AS CO2, avg(VOC) AS VOC, avg(tmp) AS tmp, avg(hum) AS hum
FROM v GROUP BY 1"""

METRIC_SERIES_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT date_trunc('hour', date_time) AS date_time, avg(tmp) AS value FROM v GROUP BY 1"""

HISTORY_TABLE_SQL = f"SELECT room_number, date_time, tmp FROM ({PREPROCESS_READINGS_SQL})"

CO2_EPISODES_SQL = """
WITH r AS (
  SELECT split_part(device_id, '-', -1) AS room_number, date_time, CO2 FROM air_readings
  WHERE date_time IS NOT NULL AND CO2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY split_part(device_id, '-', -1), date_time ORDER BY src_file, src_line) = 1
),
p AS (
  SELECT *, CO2 >= 1600 AS high, lag(CO2 >= 1600) OVER w AS prev_high, lag(date_time) OVER w AS prev_t
  FROM r WINDOW w AS (PARTITION BY room_number ORDER BY date_time)
),
s AS (
  SELECT *, CASE WHEN coalesce(prev_high AND epoch(date_time) - epoch(prev_t) < 1800, false) THEN 0 ELSE 1 END AS is_start
  FROM p WHERE high
),
e AS (SELECT *, sum(is_start) OVER (PARTITION BY room_number ORDER BY date_time) AS episode FROM s)
SELECT room_number, min(date_time) AS start, max(date_time) AS "end", count(*) AS readings, max(CO2) AS max_co2
FROM e GROUP BY room_number, episode
"""

ROOM_WEEKLY_REPORT_SQL = f"""{_ZSCORES.replace("r.room_number,", "r.room_number, r.CO2,")},
k AS (
  SELECT room_number, date_trunc('hour', date_time) AS hour, CO2,
         CAST(tmp_flag AS INTEGER) + CAST(hum_flag AS INTEGER) + CAST(CO2_flag AS INTEGER) + CAST(VOC_flag AS INTEGER) AS flags
  FROM f WHERE date_time IS NOT NULL
),
w AS (
  SELECT room_number, CAST(hour AS DATE) + CAST(7 - isodow(hour) AS INTEGER) AS week_end, count(*) AS readings, count(CO2) AS n,
         count(*) FILTER (WHERE CO2 >= 850 AND CO2 < 1200) AS yellow, count(*) FILTER (WHERE CO2 >= 1200 AND CO2 < 1600) AS red,
         count(*) FILTER (WHERE CO2 >= 1600) AS red_blinking, sum(flags) AS flags
  FROM k GROUP BY 1, 2
),
g AS (
  SELECT room_number, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM k GROUP BY 1
),
h AS (
  SELECT room_number, CAST(hour AS DATE) + CAST(7 - isodow(hour) AS INTEGER) AS week_end,
         count(*) FILTER (WHERE NOT EXISTS (FROM k WHERE k.room_number = g.room_number AND k.hour = g.hour)) AS gap_hours
  FROM g GROUP BY 1, 2
)
SELECT room_number, week_end, coalesce(readings, 0) AS readings, yellow / n AS yellow_rate, red / n AS red_rate,
       red_blinking / n AS red_blinking_rate, flags / readings AS anomaly_rate, gap_hours
FROM h LEFT JOIN w USING (room_number, week_end)
"""

ROOM_DEVIATION_REPORT_SQL = f"""
WITH {HOURLY_ROOM_MEANS_CTE},
s AS (SELECT split_part(device_id, '-', -1) AS room_number, min(split_part(device_id, '-', 1)) AS site FROM air_readings GROUP BY 1),
r AS (SELECT h.*, site FROM h JOIN s USING (room_number)),
o AS (
  SELECT a.room_number, a.date_time, any_value(a.tmp) - avg(b.tmp) AS tmp, any_value(a.hum) - avg(b.hum) AS hum,
         any_value(a.CO2) - avg(b.CO2) AS CO2
  FROM r a JOIN r b ON a.site = b.site AND a.building_name = b.building_name AND a.date_time = b.date_time
                    AND a.room_number <> b.room_number
  GROUP BY 1, 2
)
SELECT r.room_number, min(r.building_name) AS building_name, count(o.date_time) AS shared_hours,
       avg(o.tmp) AS tmp_above, avg(o.hum) AS hum_above, avg(o.CO2) AS CO2_above
FROM r LEFT JOIN o USING (room_number, date_time) GROUP BY 1
"""

DAILY_WEEKLY_RANGES_SQL = f"""
WITH {VALID_READINGS_CTE},
long AS (UNPIVOT (SELECT date_time, {", ".join(POOLED_MEASURES)} FROM v) ON {", ".join(POOLED_MEASURES)} INTO NAME measure VALUE x),
dated AS (
  SELECT 'day' AS step, CAST(date_time AS DATE) AS period, measure, x FROM long
  UNION ALL
  SELECT 'week', CAST(date_time AS DATE) + CAST(7 - isodow(date_time) AS INTEGER), measure, x FROM long
),
g AS (
  SELECT step, CAST(unnest(generate_series(min(period), max(period), CASE step WHEN 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END)) AS DATE) AS period
  FROM dated GROUP BY step
),
m AS (SELECT DISTINCT measure FROM dated)
SELECT step, period, measure, min(x) AS min, avg(x) AS mean, max(x) AS max
FROM g CROSS JOIN m LEFT JOIN dated USING (step, period, measure) GROUP BY 1, 2, 3
"""
