"""Time bucketing: per-room hourly means and building-wide (pooled) resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.timecols import day_start, epoch_micros, hour_start, micros_to_timestamp, step_start, week_end
from roomsense.schema import HOURLY_MEASURES, POOLED_MEASURES

HOUR_MICROS = 3_600_000_000

_STATS = {"mean": F.avg, "min": F.min, "max": F.max}


def _stat(stat: str):
    try:
        return _STATS[stat]
    except KeyError:
        raise ValueError(f"unknown statistic {stat!r}; use one of {sorted(_STATS)}") from None


def hourly_room_means(
    valid: DataFrame, measures: Sequence[str] = HOURLY_MEASURES, step_minutes: int = 60
) -> DataFrame:
    """Mean of each measure per room and clock hour ``[h, h + 1h)``, labelled ``h``;
    only hours holding readings.  ``building_name`` is the hour's earliest row's.
    ``step_minutes`` gives other steps than hours, counted from midnight.

    Readings are summed by hash aggregates with map-side partial aggregation: a busy room
    costs no more than its number of hours after the partial step.  Building names are part
    of their key, since Spark has to sort rows to pick a text per group.
    """
    step = [F.to_date("date_time"), F.hour("date_time")] if step_minutes == 60 else [step_start("date_time", step_minutes)]
    sums = valid.groupBy("room_number", "building_name", *[c.alias(f"_step{i}") for i, c in enumerate(step)]).agg(
        F.min("date_time").alias("_time"),
        *[F.sum(F.col(m).cast("double")).alias(f"_sum_{m}") for m in measures],
        *[F.count(m).alias(f"_n_{m}") for m in measures],
    )
    return (
        sums.groupBy("room_number", step_start("_time", step_minutes).alias("date_time"))
        .agg(
            F.min_by("building_name", "_time").alias("building_name"),
            *[F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")).alias(m) for m in measures],
        )
        .select("date_time", "room_number", "building_name", *measures)
    )


def _bucket(freq: str, t: str = "date_time") -> tuple[str, Column]:
    if freq in ("hour", "h", "60min"):
        return "date_time", hour_start(t)
    if freq in ("day", "d"):
        return "date_time", day_start(t)
    if freq in ("week", "W"):
        return "week_end", week_end(t)
    raise ValueError(f"unknown frequency {freq!r}; use 'hour', 'day' or 'week'")


def resample_pooled(
    df: DataFrame, freq: str, measures: Sequence[str] = POOLED_MEASURES, stat: str = "mean"
) -> DataFrame:
    """One row per hour, day or week (Monday-Sunday, labelled by its Sunday) that
    holds rows, pooling all rooms: ``stat`` of each measure's non-null values."""
    agg = _stat(stat)
    name, bucket = _bucket(freq)
    return df.groupBy(bucket.alias(name)).agg(*[agg(m).alias(m) for m in measures])


def weekday_profile(df: DataFrame, measures: Sequence[str] = POOLED_MEASURES, stat: str = "mean") -> DataFrame:
    """Per weekday (Monday 0 - Sunday 6), ``stat`` of each measure over all rooms."""
    agg = _stat(stat)
    return df.groupBy(F.weekday("date_time").alias("dayofweek")).agg(*[agg(m).alias(m) for m in measures])


def hour_grid(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Every clock hour from the hour of the earliest to that of the latest time.

    The bounds are one aggregate row; the grid itself comes from a distributed
    ``range``, so a long span never lands in a single task.
    """
    spark = df.sparkSession
    lo, hi = (
        df.agg(
            F.min(epoch_micros(hour_start(time_col))).alias("lo"),
            F.max(epoch_micros(hour_start(time_col))).alias("hi"),
        ).first()
    )
    if lo is None:
        return spark.range(0).select(micros_to_timestamp(F.col("id")).alias("date_time"))
    return spark.range(lo, hi + 1, HOUR_MICROS).select(micros_to_timestamp(F.col("id")).alias("date_time"))


def resample_dense(df: DataFrame, measures: Sequence[str] = POOLED_MEASURES, stat: str = "mean") -> DataFrame:
    """Hourly pooled resampling with a row for every hour between the first and
    last, empty hours null."""
    hourly = resample_pooled(df, "hour", measures, stat)
    return hour_grid(df).join(hourly, on="date_time", how="left").select("date_time", *measures)
