"""Per-room time-series steps: deltas, rolling means, lags, gaps and gap filling.

Two kinds of input appear here.  Reading-level tables can hold any number of rows
per room, so their previous-row values come from :func:`with_neighbors`, which
never gathers a room into one task.  Hourly tables hold at most 24 rows per room
and day; a plain ``Window.partitionBy(room)`` over them is bounded by the time
span, whatever the number of readings behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.measures import co2_band, replace_infinite
from roomsense.functions.timecols import calendar_parts, epoch_micros, micros_to_timestamp, seconds_between
from roomsense.operators.neighbors import with_neighbors
from roomsense.operators.resample import HOUR_MICROS

DAY_SECONDS = 86_400


def room_window(room: str = "room_number", time_col: str = "date_time") -> Window:
    """Per-room window in time order (for hourly-grain tables)."""
    return Window.partitionBy(room).orderBy(time_col)


def with_previous_hourly(df: DataFrame, values: Sequence[str], room: str = "room_number") -> DataFrame:
    """``prev1_<v>`` columns from the room's previous row of an hourly table."""
    w = room_window(room)
    return df.withColumns({f"prev1_{v}": F.lag(v).over(w) for v in values})


def add_deltas(df: DataFrame, columns: Sequence[str] = ("tmp",), compat: bool = False) -> DataFrame:
    """From ``prev1_*`` columns: ``time_diff_sec`` (whole seconds since the room's
    previous row, 0 for its first), ``<c>_diff`` (0 for the first) and
    ``<c>_diff_per_sec`` (0 when the time difference is 0).

    ``compat=True`` keeps only the seconds within the last day of the gap, as a
    ``timedelta.seconds`` reading would.
    """
    secs = seconds_between(F.col("prev1_date_time"), F.col("date_time"))
    if compat:
        secs = F.pmod(secs, F.lit(DAY_SECONDS))
    out = df.withColumn("time_diff_sec", F.coalesce(secs, F.lit(0).cast("long")))
    for c in columns:
        diff = F.coalesce(F.col(c) - F.col(f"prev1_{c}"), F.lit(0.0))
        out = out.withColumn(f"{c}_diff", diff)
        rate = F.when(F.col("time_diff_sec") == 0, F.lit(0.0)).otherwise(
            F.try_divide(F.col(f"{c}_diff"), F.col("time_diff_sec"))
        )
        out = out.withColumn(f"{c}_diff_per_sec", replace_infinite(rate))
    return out.drop(*[c for c in out.columns if c.startswith("prev1_")])


def add_calendar_and_color(df: DataFrame) -> DataFrame:
    """``year``, ``month``, ``dayofweek`` (Monday 0), ``hour`` and CO2 ``color``."""
    return df.withColumns({**calendar_parts("date_time"), "color": co2_band("CO2")})


def hourly_deltas(hourly: DataFrame, columns: Sequence[str] = ("tmp",), compat: bool = False) -> DataFrame:
    """:func:`add_deltas` over an hourly table."""
    return add_deltas(with_previous_hourly(hourly, ["date_time", *columns]), columns, compat)


def reading_deltas(readings: DataFrame, columns: Sequence[str] = ("tmp",), compat: bool = False) -> DataFrame:
    """:func:`add_deltas` over a reading-level table (one row per room and time)."""
    prev = with_neighbors(readings, ["room_number"], "date_time", ["date_time", *columns], materialize=True)
    return add_deltas(prev, columns, compat)


def rolling_mean(
    hourly: DataFrame, measures: Sequence[str], width_hours: float = 3, room: str = "room_number"
) -> DataFrame:
    """Per room, the unweighted mean of each measure over rows with time in
    ``(t - width, t]``; one row is enough."""
    width = int(width_hours * HOUR_MICROS)
    w = Window.partitionBy(room).orderBy(epoch_micros("date_time")).rangeBetween(-(width - 1), 0)
    return hourly.withColumns({m: F.avg(m).over(w) for m in measures})


def lag_features(df: DataFrame, column: str = "tmp", n: int = 2, room: str = "room_number") -> DataFrame:
    """``<column>_lag_1`` .. ``<column>_lag_n``: the value 1..n rows earlier in the
    room's series, whatever the time gap."""
    w = room_window(room)
    return df.withColumns({f"{column}_lag_{i}": F.lag(column, i).over(w) for i in range(1, n + 1)})


def fill_gaps(df: DataFrame, columns: Sequence[str], room: str = "room_number") -> DataFrame:
    """Nulls in ``*_diff*`` columns become 0; other nulls take the room's next
    non-null value, else its previous one."""
    back = Window.partitionBy(room).orderBy(F.col("date_time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(room).orderBy("date_time").rowsBetween(Window.unboundedPreceding, 0)
    fills = {}
    for c in columns:
        if "_diff" in c:
            fills[c] = F.coalesce(F.col(c), F.lit(0.0))
        else:
            fills[c] = F.coalesce(F.last(c, ignorenulls=True).over(back), F.last(c, ignorenulls=True).over(fwd))
    return df.withColumns(fills)


def room_gaps(readings: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Consecutive readings of a room at least ``min_hours`` apart."""
    prev = with_neighbors(readings.select("room_number", "date_time"), ["room_number"], "date_time", ["date_time"])
    gap = seconds_between(F.col("prev1_date_time"), F.col("date_time"))
    return prev.where(gap >= F.lit(int(min_hours * 3600))).select(
        "room_number",
        F.col("prev1_date_time").alias("gap_start"),
        F.col("date_time").alias("gap_end"),
        gap.alias("gap_sec"),
    )


def dense_room_hourly(hourly: DataFrame, measures: Sequence[str] = ("tmp", "hum", "CO2", "VOC")) -> DataFrame:
    """Per room, a regular hourly series from its first to its last hour.  Hours
    without a row are marked ``filled`` and take the values of the room's next
    row.  Each row emits itself plus the empty hours just before it."""
    w = room_window()
    prev_us = F.lag(epoch_micros("date_time")).over(w)
    us = epoch_micros("date_time")
    staged = hourly.select("room_number", "date_time", *measures, prev_us.alias("_prev"), us.alias("_us"))
    gap_hours = F.when(
        F.col("_us") - F.col("_prev") > HOUR_MICROS,
        F.sequence(F.col("_prev") + HOUR_MICROS, F.col("_us") - HOUR_MICROS, F.lit(HOUR_MICROS)),
    ).otherwise(F.array().cast("array<bigint>"))
    slots = F.concat(
        F.array(F.struct(F.col("_us").alias("us"), F.lit(False).alias("filled"))),
        F.transform(gap_hours, lambda x: F.struct(x.alias("us"), F.lit(True).alias("filled"))),
    )
    return staged.select("room_number", F.explode(slots).alias("_slot"), *measures).select(
        "room_number",
        micros_to_timestamp("_slot.us").alias("date_time"),
        *measures,
        F.col("_slot.filled").alias("filled"),
    )
