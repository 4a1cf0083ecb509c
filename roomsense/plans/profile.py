"""Profiles and rule-based outlier reports over the raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.rooms import room_number
from roomsense.operators import outliers, profile
from roomsense.schema import MAIN_MEASURES
from roomsense.sources.tables import read_readings

DESCRIBED_COLUMNS = [
    "tmp", "hum", "CO2", "VOC", "vis", "IR", "WIFI", "BLE", "rssi", "channel_rssi",
    "channel_index", "spreading_factor", "bandwidth", "f_cnt", "src_line",
]
FENCED_COLUMNS = ["tmp", "hum", "CO2", "VOC", "vis", "IR", "WIFI", "BLE", "rssi", "channel_rssi"]
# Quantiles reported per room, and the sketch accuracy (rank error 1/accuracy).
ROOM_QUANTILES = [0.5, 0.9, 0.99]
SKETCH_ACCURACY = 10_000


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(read_readings(spark, data_dir), DESCRIBED_COLUMNS)


def describe_non_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the text and time columns hold, and which text columns are really numbers."""
    return profile.describe_non_numeric(read_readings(spark, data_dir))


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(read_readings(spark, data_dir))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(read_readings(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_readings(spark, data_dir), MAIN_MEASURES)


def iqr_filter_job(spark: SparkSession, data_dir: str, column: str = "CO2") -> DataFrame:
    return outliers.iqr_filter(read_readings(spark, data_dir), column)


def iqr_outliers_job(spark: SparkSession, data_dir: str, column: str = "CO2") -> DataFrame:
    return outliers.iqr_filter(read_readings(spark, data_dir), column, return_outliers=True)


def iqr_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_chain(read_readings(spark, data_dir))


def iqr_outlier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_counts(read_readings(spark, data_dir), FENCED_COLUMNS, exact=True)


def approx_outlier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact counts, but quartiles from a one-pass sketch."""
    return outliers.outlier_counts(read_readings(spark, data_dir), FENCED_COLUMNS, exact=False)


def approx_co2_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: exact row count and sketched median, 90th and 99th CO2 percentiles.
    Sketches merge map-side, so a busy room costs one small sketch per task."""
    df = read_readings(spark, data_dir).where(F.col("CO2").isNotNull())
    q = F.percentile_approx("CO2", ROOM_QUANTILES, SKETCH_ACCURACY)
    out = df.groupBy(room_number("device_id").alias("room_number")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("room_number", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(ROOM_QUANTILES)])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the table views).

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM air_readings"""
    for c in DESCRIBED_COLUMNS
)

_ALL_COLUMNS = [
    "date_time", "device_id", "tmp", "hum", "CO2", "VOC", "vis", "IR", "WIFI", "BLE", "rssi", "channel_rssi",
    "snr", "gateway", "channel_index", "spreading_factor", "bandwidth", "f_cnt", "src_file", "src_line", "landed_at",
]

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM air_readings"""
    for c in _ALL_COLUMNS
)

_TYPES = {
    "date_time": "timestamp_ntz", "device_id": "string", "snr": "string", "gateway": "string",
    "channel_index": "int", "spreading_factor": "int", "bandwidth": "bigint", "f_cnt": "bigint",
    "src_file": "string", "src_line": "bigint", "landed_at": "timestamp_ntz",
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", {i} AS position, '{_TYPES.get(c, 'double')}' AS type, """
    f"(SELECT count(*) FROM air_readings) AS rows"
    for i, c in enumerate(_ALL_COLUMNS, start=1)
)
TABLE_PROFILE_SQL = f'SELECT "column", CAST(position AS INTEGER) AS position, type, rows FROM ({TABLE_PROFILE_SQL})'

_OTHER_COLUMNS = [c for c in _ALL_COLUMNS if _TYPES.get(c) in ("string", "timestamp_ntz")]
DESCRIBE_NON_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", '{_TYPES[c]}' AS type, CAST(coalesce(sum(n), 0) AS BIGINT) AS count, count(*) AS distinct_values,
       min(v) AS smallest, max(v) AS largest, first(v ORDER BY n DESC, v) AS top, coalesce(max(n), 0) AS top_count,
       CAST(coalesce(sum(n) FILTER (WHERE {"true" if _TYPES[c] == "string" else "false"}
            AND regexp_matches(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+(\\.[0-9]+)?$')), 0) AS BIGINT) AS numbers
FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM air_readings WHERE {c} IS NOT NULL GROUP BY 1)"""
    for c in _OTHER_COLUMNS
)

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
            THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r
FROM air_readings"""
    for a in MAIN_MEASURES
    for b in MAIN_MEASURES
)

_FENCES_CO2 = """
WITH q AS (SELECT quantile_cont(CO2, 0.25) AS q1, quantile_cont(CO2, 0.75) AS q3 FROM air_readings),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

IQR_FILTER_SQL = f"{_FENCES_CO2} SELECT a.* FROM air_readings a, f WHERE a.CO2 >= f.lo AND a.CO2 <= f.hi"
IQR_OUTLIERS_SQL = f"{_FENCES_CO2} SELECT a.* FROM air_readings a, f WHERE a.CO2 < f.lo OR a.CO2 > f.hi"


def _chain_sql() -> str:
    steps = ["s0 AS (SELECT *, epoch_us(date_time) AS date_time_us FROM air_readings)"]
    cols = ["date_time_us", "CO2", "VOC", "hum", "tmp", "vis", "IR", "WIFI", "BLE"]
    for i, c in enumerate(cols, start=1):
        prev = f"s{i - 1}"
        steps.append(
            f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {prev}), "
            f"s{i} AS (SELECT {prev}.* FROM {prev}, q{i} WHERE {c} >= q1 - 1.5 * (q3 - q1) "
            f"AND {c} <= q3 + 1.5 * (q3 - q1))"
        )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * EXCLUDE (date_time_us) FROM s{len(cols)}"


IQR_CHAIN_SQL = _chain_sql()

IQR_OUTLIER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM air_readings WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3 FROM air_readings)"""
    for c in FENCED_COLUMNS
)
