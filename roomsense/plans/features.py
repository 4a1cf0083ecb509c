"""Model features from the clean hourly table: season, temperature lags,
cyclical calendar encodings, outdoor weather and season one-hot columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.timecols import cyclical_encoding, season
from roomsense.operators.encoding import one_hot
from roomsense.operators.series import lag_features
from roomsense.plans.cleaning import PREPROCESS_READINGS_SQL, preprocess_readings_job
from roomsense.plans.weather import outdoor_hourly, room_sites
from roomsense.sources.store import write_table
from roomsense.sources.tables import read_readings, read_weather

SEASONS = ["autumn", "spring", "summer", "winter"]
CYCLICAL = ["hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos"]
FEATURE_COLUMNS = [
    "date_time", "tmp", "hum", "room_number", "tmp_diff", "season", "tmp_lag_1", "tmp_lag_2", *CYCLICAL,
]
SEASON_COLUMNS = [f"season_{s}" for s in SEASONS]
# Share of each room's series (in time order) used for training.
TRAIN_SHARE = 0.8


def build_features(clean: DataFrame, n_lags: int = 2, compat_season: bool = False) -> DataFrame:
    """Season, ``tmp_lag_1..n`` (rows earlier in the room's series, whatever the
    gap) and sine/cosine calendar encodings; rows lacking a lag are dropped."""
    out = lag_features(clean, "tmp", n_lags)
    out = out.withColumn("season", season("date_time", compat_season)).withColumns(cyclical_encoding("date_time"))
    out = out.dropna(subset=[f"tmp_lag_{i}" for i in range(1, n_lags + 1)])
    lags = [f"tmp_lag_{i}" for i in range(1, n_lags + 1)]
    return out.select("date_time", "tmp", "hum", "room_number", "tmp_diff", "season", *lags, *CYCLICAL)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(preprocess_readings_job(spark, data_dir))


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the features table and returns it."""
    return write_table(features(spark, data_dir), "features")


def with_weather(feats: DataFrame, readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Each feature row joined to every weather row of its room's site at the
    same hour (unmatched rows dropped, repeated hours repeat the row), plus the
    season one-hot columns."""
    sites = room_sites(readings)
    w = weather.select(F.col("location").alias("site"), F.col("time").alias("date_time"), "out_tmp", "out_hum")
    joined = feats.join(sites, "room_number").join(w, ["site", "date_time"])
    return one_hot(joined, "season", SEASONS).select(*FEATURE_COLUMNS, "out_tmp", "out_hum", *SEASON_COLUMNS)


def build_weather_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the weather-enriched features table and returns it."""
    out = with_weather(build_features_job(spark, data_dir), read_readings(spark, data_dir), read_weather(spark, data_dir))
    return write_table(out, "weather_features")


def sliding_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples: the two previous hourly temperatures of a room as inputs,
    the current one as label."""
    feats = lag_features(preprocess_readings_job(spark, data_dir), "tmp", 2).dropna(subset=["tmp_lag_1", "tmp_lag_2"])
    return feats.select(
        "room_number", "date_time", F.array("tmp_lag_2", "tmp_lag_1").alias("inputs"), F.col("tmp").alias("label")
    )


def chronological_split(df: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``split``: a room's first ``floor(train_share * n) + 1`` rows in time
    order are 'train', the rest 'test'.  Rows are hourly, so the per-room window
    is bounded by the room's number of hours."""
    w = Window.partitionBy("room_number").orderBy("date_time")
    n = F.count(F.lit(1)).over(Window.partitionBy("room_number"))
    cut = F.floor(F.lit(train_share) * n) + 1
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chronological_split(build_features_job(spark, data_dir)).select("room_number", "date_time", "split")


def variant_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with a weather match: outdoor values are the means of the
    site-hour's non-null deliveries; rows missing either are dropped."""
    feats = build_features_job(spark, data_dir)
    sites = room_sites(read_readings(spark, data_dir))
    outdoor = outdoor_hourly(read_weather(spark, data_dir), ("out_tmp", "out_hum")).select(
        F.col("location").alias("site"), F.col("time").alias("date_time"), "out_tmp", "out_hum"
    )
    joined = feats.join(sites, "room_number").join(outdoor, ["site", "date_time"])
    joined = joined.dropna(subset=["out_tmp", "out_hum"])
    return one_hot(joined, "season", SEASONS).select(*FEATURE_COLUMNS, "out_tmp", "out_hum", *SEASON_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

_SEASON = """
  CASE WHEN month(date_time) * 100 + day(date_time) BETWEEN 321 AND 620 THEN 'spring'
       WHEN month(date_time) * 100 + day(date_time) BETWEEN 621 AND 922 THEN 'summer'
       WHEN month(date_time) * 100 + day(date_time) BETWEEN 923 AND 1220 THEN 'autumn'
       ELSE 'winter' END"""

_CYCLICAL = """
  sin(2 * pi() * hour(date_time) / 24) AS hour_sin, cos(2 * pi() * hour(date_time) / 24) AS hour_cos,
  sin(2 * pi() * (isodow(date_time) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(date_time) - 1) / 7) AS day_of_week_cos,
  sin(2 * pi() * month(date_time) / 12) AS month_sin, cos(2 * pi() * month(date_time) / 12) AS month_cos"""

BUILD_FEATURES_SQL = f"""
WITH c AS ({PREPROCESS_READINGS_SQL}),
l AS (SELECT *, lag(tmp, 1) OVER w AS tmp_lag_1, lag(tmp, 2) OVER w AS tmp_lag_2
      FROM c WINDOW w AS (PARTITION BY room_number ORDER BY date_time))
SELECT date_time, tmp, hum, room_number, tmp_diff, {_SEASON} AS season, tmp_lag_1, tmp_lag_2, {_CYCLICAL}
FROM l WHERE tmp_lag_1 IS NOT NULL AND tmp_lag_2 IS NOT NULL
"""

_SITES = """sites AS (SELECT split_part(device_id, '-', -1) AS room_number, min(split_part(device_id, '-', 1)) AS site
          FROM air_readings GROUP BY 1)"""

_ONE_HOT = ", ".join(f"CAST(season = '{s}' AS DOUBLE) AS season_{s}" for s in SEASONS)

BUILD_WEATHER_FEATURES_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL}), {_SITES}
SELECT f.*, w.out_tmp, w.out_hum, {_ONE_HOT}
FROM f JOIN sites USING (room_number) JOIN weather_hourly w ON w.location = sites.site AND w.time = f.date_time
"""

SLIDING_SAMPLES_SQL = f"""
WITH c AS ({PREPROCESS_READINGS_SQL}),
l AS (SELECT *, lag(tmp, 1) OVER w AS l1, lag(tmp, 2) OVER w AS l2
      FROM c WINDOW w AS (PARTITION BY room_number ORDER BY date_time))
SELECT room_number, date_time, [l2, l1] AS inputs, tmp AS label FROM l WHERE l1 IS NOT NULL AND l2 IS NOT NULL
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL})
SELECT room_number, date_time,
       CASE WHEN row_number() OVER (PARTITION BY room_number ORDER BY date_time)
                 <= floor(0.8 * count(*) OVER (PARTITION BY room_number)) + 1 THEN 'train' ELSE 'test' END AS split
FROM f
"""
