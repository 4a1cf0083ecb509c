"""Previous / next rows of a key's time series without one task per key.

``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task.
When one sensor holds a large share of all readings that task becomes the whole
job.  :func:`with_neighbors` instead partitions by ``(key, segment)``, where a
segment is a fixed slice of time (one day by default), and takes ``lag``/``lead``
inside each segment.  The first ``n`` rows of a segment get their neighbours from
a per-segment summary holding the last ``n`` rows of each segment; that summary
has one row per key and segment, so its own window by key is bounded by the time
span, not by the number of readings.

The result is exactly what the per-key window would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.timecols import epoch_micros
from roomsense.session import work_dir

SEGMENT_COL = "_seg"
DAY_MICROS = 86_400_000_000


def segment_of(time_col: str | Column, segment_micros: int = DAY_MICROS) -> Column:
    """Segment number of a timestamp: whole ``segment_micros`` slices since 1970."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(epoch_micros(t) / F.lit(segment_micros)).cast("long")


def add_segment(df: DataFrame, time_col: str, segment_micros: int = DAY_MICROS) -> DataFrame:
    """Adds the segment column used by :func:`with_neighbors` (if missing)."""
    if SEGMENT_COL in df.columns:
        return df
    return df.withColumn(SEGMENT_COL, segment_of(time_col, segment_micros))


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    n: int = 1,
    direction: str = "previous",
    tiebreak: Sequence[str] = (),
    segment_micros: int = DAY_MICROS,
    prefix: str | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Adds ``{prefix}{i}_{v}``: the value of ``v`` in the i-th previous (or next)
    row of the same key, ordered by ``time_col`` then ``tiebreak``; null when the
    key has no such row.  Rows with a null time are left out.

    The rows and the per-segment summary each compute the input, the summary with
    only the columns it needs.  For an input that is costly to compute, such as the
    result of another window, ``materialize`` first writes it as a reliable checkpoint
    to the session's shared folder, and both read that.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    if n < 1:
        raise ValueError("n must be at least 1")
    prefix = prefix or ("prev" if direction == "previous" else "next")
    forward = direction == "previous"
    keys = list(keys)
    values = list(values)

    def ordered(c: str) -> Column:
        return F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last()

    timed = add_segment(df, time_col, segment_micros).where(F.col(time_col).isNotNull())
    if materialize and not timed.isStreaming:
        work_dir(timed.sparkSession)
        timed = timed.checkpoint(eager=True).repartition(*keys, SEGMENT_COL)
    part = keys + [SEGMENT_COL]
    w = Window.partitionBy(*part).orderBy(*[ordered(c) for c in [time_col, *tiebreak]])
    in_seg = {f"_in{i}_{v}": F.lag(v, i).over(w) for i in range(1, n + 1) for v in values}
    staged = timed.withColumns(
        {"_rn": F.row_number().over(w), "_cnt": F.count(F.lit(1)).over(Window.partitionBy(*part)), **in_seg}
    )

    # Last n rows of each segment (in walking order), one row per key and segment.
    tails = (
        staged.where(F.col("_rn") > F.col("_cnt") - n)
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct("_rn", *values))).alias("_tail"))
    )
    # Each segment holds at least one row, so the n segments before this one hold
    # at least n rows: their tails, concatenated in order, end with the rows needed.
    ws = Window.partitionBy(*keys).orderBy(ordered(SEGMENT_COL)).rowsBetween(-n, -1)
    before = tails.select(*part, F.flatten(F.collect_list("_tail").over(ws)).alias("_before"))

    joined = staged.join(before, on=part, how="left")
    out_cols: dict[str, Column] = {}
    for i in range(1, n + 1):
        for v in values:
            from_before = F.try_element_at(F.col("_before"), F.lit(-1) * (F.lit(i) - F.col("_rn") + 1))[v]
            out_cols[f"{prefix}{i}_{v}"] = F.when(F.col("_rn") > i, F.col(f"_in{i}_{v}")).otherwise(from_before)
    result = joined.withColumns(out_cols).drop("_rn", "_cnt", "_before", *in_seg.keys())
    if SEGMENT_COL not in df.columns:
        result = result.drop(SEGMENT_COL)
    return result


def with_running_last(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    out_col: str,
    segment_micros: int = DAY_MICROS,
) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value_col`` at or before each row of
    the same key, in time order - a running "last" without a per-key window.

    Inside a segment a running ``last`` over ``(key, segment)`` does the work;
    rows before the segment's first value take the last value of the earlier
    segments, from a summary with one row per key and segment.
    """
    keys = list(keys)
    timed = add_segment(df, time_col, segment_micros)
    part = keys + [SEGMENT_COL]
    w = Window.partitionBy(*part).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = timed.withColumn("_run", F.last(value_col, ignorenulls=True).over(w))
    seg_last = staged.groupBy(*part).agg(F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(time_col))).alias("_seg_last"))
    ws = Window.partitionBy(*keys).orderBy(SEGMENT_COL).rowsBetween(Window.unboundedPreceding, -1)
    carried = seg_last.select(*part, F.last("_seg_last", ignorenulls=True).over(ws).alias("_carry"))
    out = staged.join(carried, part, "left").withColumn(out_col, F.coalesce("_run", "_carry")).drop("_run", "_carry")
    return out if SEGMENT_COL in df.columns else out.drop(SEGMENT_COL)
