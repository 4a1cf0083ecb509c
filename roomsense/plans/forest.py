"""Jobs built on the isolation forest: filtered readings, the outlier tally, the
cleaning job with the forest switched on (from the readings table or from landed
archives), reports before and after filtering, and a comparison of forest and IQR
cleaning by weekday, hour, day and week."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.functions.timecols import hour_start
from roomsense.operators import cleaning, outliers, resample
from roomsense.operators.bands import band_counts
from roomsense.operators.isolation import (
    FOREST_FEATURES,
    PIPELINE_CONTAMINATION,
    REPORT_CONTAMINATION,
    OutlierJudge,
    isolation_filter,
    isolation_scores,
)
from roomsense.plans.cleaning import clean_hourly, complete
from roomsense.plans.ingest import ingest_sensor_logs_job
from roomsense.plans.reports import anomaly_report
from roomsense.schema import BAND_COLORS, POOLED_MEASURES, ZSCORE_MEASURES
from roomsense.session import fresh_path
from roomsense.sources.export import read_csv, write_csv
from roomsense.sources.store import scratch_table, write_table

log = logging.getLogger(__name__)

FILTER_COLUMNS = [
    "date_time", "room_number", "device_id", "src_file", "src_line", "CO2", "tmp", "vis", "hum", "VOC", "anomaly_score",
]


def isolation_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return isolation_filter(complete(spark, data_dir), PIPELINE_CONTAMINATION).select(*FILTER_COLUMNS)


def isolation_tally_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return OutlierJudge(complete(spark, data_dir), PIPELINE_CONTAMINATION).tally()


def preprocess_with_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean hourly table with forest outliers removed before deduplication
    (the cleaning job's default)."""
    kept = isolation_filter(complete(spark, data_dir), PIPELINE_CONTAMINATION).drop("anomaly_score")
    return write_table(_cleaned(kept), "clean_hourly_forest")


def _cleaned(kept: DataFrame) -> DataFrame:
    """The clean hourly table of the rows that the forest keeps.  They are stored first, as
    cleaning reads its input twice and would have every row scored twice."""
    deduped = cleaning.dedupe_readings(cleaning.partition_by_room_day(scratch_table(kept, "kept-readings")))
    return clean_hourly(cleaning.valid_readings(deduped))


def archives_to_clean_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning run: landed logs and archives to the clean hourly table,
    without the forest's outliers, written as CSV and returned as read back.
    Unreadable archives and the number of outliers are logged."""
    readings = cleaning.complete_readings(ingest_sensor_logs_job(spark, data_dir))
    judge = OutlierJudge(readings, PIPELINE_CONTAMINATION)
    log.warning("removed %d readings as outliers", judge.tally().first()["outliers"])
    clean = _cleaned(readings.withColumn("anomaly_score", judge.anomaly_score()).where("anomaly_score >= 0").drop("anomaly_score"))
    path = fresh_path(spark, "clean_hourly_csv")
    write_csv(clean, path)
    return read_csv(spark, path, clean.schema)


def _scored_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["device_id", "src_file", "src_line"]
    rows = complete(spark, data_dir).select("room_number", "date_time", *keys, *FOREST_FEATURES)
    return scratch_table(isolation_scores(rows, REPORT_CONTAMINATION), "scored-readings")


def rooms_before_and_after(scored: DataFrame) -> DataFrame:
    """Per room: readings, CO2 colours and anomaly rate, over all rows of ``scored`` and,
    in the ``kept_`` columns, over those with an ``anomaly_score`` of at least 0."""

    def report(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("room_number").agg(F.count(F.lit(1)).alias("rows"), *band_counts())
        return counts.join(anomaly_report(rows).select("room_number", "anomaly_rate"), "room_number")

    columns = ["rows", *BAND_COLORS, "anomaly_rate"]
    kept = report(scored.where("anomaly_score >= 0")).select("room_number", *[F.col(c).alias(f"kept_{c}") for c in columns])
    both = report(scored).select("room_number", *columns).join(kept, "room_number", "left")
    return both.fillna(0, subset=[f"kept_{c}" for c in columns[:-1]])


def room_reports_after_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether outliers decide which rooms stand out."""
    return rooms_before_and_after(_scored_for_reports(spark, data_dir))


def series_before_and_after(scored: DataFrame) -> DataFrame:
    """Hourly means per room over all rows of ``scored`` and, in the ``kept_`` columns,
    over those with an ``anomaly_score`` of at least 0 (null where none is kept)."""
    kept = F.col("anomaly_score") >= 0
    measures = ["tmp", "hum", "CO2", "VOC", "vis"]
    return scored.groupBy("room_number", hour_start("date_time").alias("date_time")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(m).alias(m) for m in measures],
        F.count_if(kept).alias("kept_readings"),
        *[F.avg(F.when(kept, F.col(m))).alias(f"kept_{m}") for m in measures],
    )


def series_before_after_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the forest takes away from each room's hourly series."""
    return series_before_and_after(_scored_for_reports(spark, data_dir))


def outlier_agreement(readings: DataFrame) -> DataFrame:
    """Per room, the readings that are outliers by their z-score in the room (``z``), by the
    interquartile chain (``iqr``) and by the isolation forest (``forest``), and those that
    two or all three tests mark."""
    marks = {
        "iqr": ~outliers.in_chain(readings),
        "forest": OutlierJudge(readings, REPORT_CONTAMINATION).anomaly_score() < 0,
    }
    marked = outliers.zscore_flags(readings.withColumns(marks), ZSCORE_MEASURES)
    marked = marked.withColumn("z", F.greatest(*[F.col(f"{m}_flag") for m in ZSCORE_MEASURES]))
    z, iqr, forest = F.col("z"), F.col("iqr"), F.col("forest")
    sets = {
        "z_rows": z, "iqr_rows": iqr, "forest_rows": forest,
        "z_iqr": z & iqr, "z_forest": z & forest, "iqr_forest": iqr & forest, "all_three": z & iqr & forest,
    }
    counts = [F.count_if(both).alias(name) for name, both in sets.items()]
    return marked.groupBy("room_number").agg(F.count("*").alias("rows"), *counts)


def outlier_agreement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far three tests for outliers agree, to choose between them."""
    return outlier_agreement(complete(spark, data_dir))


def _profiles(df: DataFrame, method: str) -> DataFrame:
    """Weekday, hourly, daily and weekly means of one cleaned table, long form."""
    parts = [
        resample.weekday_profile(df).select(
            F.lit("weekday").alias("grain"), F.col("dayofweek").cast("string").alias("bucket"), *POOLED_MEASURES
        )
    ]
    for grain, freq in (("hour", "hour"), ("day", "day"), ("week", "week")):
        r = resample.resample_pooled(df, freq)
        key = "week_end" if freq == "week" else "date_time"
        parts.append(r.select(F.lit(grain).alias("grain"), F.col(key).cast("string").alias("bucket"), *POOLED_MEASURES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(method).alias("method"), "*")


def compare_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means after forest cleaning (report contamination) beside means after the
    IQR chain, both starting from the complete readings."""
    base = complete(spark, data_dir)
    forest = isolation_filter(base, REPORT_CONTAMINATION).select("date_time", *POOLED_MEASURES)
    iqr = outliers.iqr_chain(base)
    return _profiles(scratch_table(forest, "kept-readings"), "isolation_forest").unionByName(_profiles(iqr, "iqr_chain"))
