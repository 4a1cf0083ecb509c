"""Rule-based outliers: interquartile fences and per-room z-scores.

Fences are table-wide scalars, computed once and applied as literal predicates,
so a fence filter is pushed into the Parquet scan.  Z-scores need per-room means
and deviations: one partially aggregated group-by, joined back on the room.  The
statistics table has one row per room, so adaptive execution broadcasts it after
measuring it; a table past the threshold falls back to a shuffle join with skew
splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.timecols import epoch_micros
from roomsense.operators.quantiles import exact_quantiles, fences

IQR_FACTOR = 1.5
Z_LIMIT = 3.0

# Columns filtered in turn by the IQR chain, time first.
IQR_CHAIN_COLUMNS = ["date_time", "CO2", "VOC", "hum", "tmp", "vis", "IR", "WIFI", "BLE"]


def numeric_value(df: DataFrame, column: str) -> Column:
    """A column as a number: timestamps as microseconds since 1970."""
    dtype = df.schema[column].dataType.typeName()
    if dtype.startswith("timestamp"):
        return epoch_micros(column).cast("double")
    return F.col(column).cast("double")


def iqr_fences(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> dict:
    """``{column: (q1, q3, lower, upper)}`` over each column's non-null values.

    ``exact`` uses linearly interpolated quartiles; otherwise ``percentile_approx``
    (any value ranked within 1/accuracy of the quartile) in a single pass.
    """
    exprs = {c: numeric_value(df, c) for c in columns}
    if exact:
        qs = exact_quantiles(df, exprs, [0.25, 0.75])
    else:
        row = df.agg(*[F.percentile_approx(e, [0.25, 0.75], accuracy).alias(c) for c, e in exprs.items()]).first()
        qs = {c: (list(row[c]) if row[c] is not None else [None, None]) for c in columns}
    out = {}
    for c in columns:
        q1, q3 = qs[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            lo, hi = fences(q1, q3, IQR_FACTOR)
            out[c] = (q1, q3, lo, hi)
    return out


def within(df: DataFrame, column: str, lo: float, hi: float) -> Column:
    """Value inside ``[lo, hi]``; false or null otherwise."""
    v = numeric_value(df, column)
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def outside(df: DataFrame, column: str, lo: float, hi: float) -> Column:
    """Value strictly outside ``[lo, hi]``; false or null otherwise."""
    v = numeric_value(df, column)
    return (v < F.lit(lo)) | (v > F.lit(hi))


def iqr_filter(df: DataFrame, column: str = "CO2", return_outliers: bool = False, exact: bool = True) -> DataFrame:
    """Rows inside the column's fences (inclusive), or strictly outside them with
    ``return_outliers``.  A null is in neither."""
    _, _, lo, hi = iqr_fences(df, [column], exact)[column]
    if lo is None:
        return df.limit(0)
    return df.where(outside(df, column, lo, hi) if return_outliers else within(df, column, lo, hi))


def iqr_chain(df: DataFrame, columns: Sequence[str] = IQR_CHAIN_COLUMNS, return_outliers: bool = False) -> DataFrame:
    """Applies :func:`iqr_filter` column after column, each time recomputing the
    quartiles on the rows left so far.  The plan stays one scan with a growing
    conjunction of literal predicates."""
    current = df
    for c in columns:
        current = iqr_filter(current, c, return_outliers)
    return current


def in_chain(df: DataFrame, columns: Sequence[str] = IQR_CHAIN_COLUMNS) -> Column:
    """Whether :func:`iqr_chain` keeps a row of ``df``; never null."""
    kept = F.lit(True)
    for c in columns:
        _, _, lo, hi = iqr_fences(df.where(kept), [c])[c]
        kept = kept & (F.lit(False) if lo is None else F.coalesce(within(df, c, lo, hi), F.lit(False)))
    return kept


def outlier_counts(df: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Per column: q1, q3, fences and the number of rows strictly outside them,
    each column judged on the whole table."""
    fs = iqr_fences(df, columns, exact)
    counts = []
    for c in columns:
        q1, q3, lo, hi = fs[c]
        cnt = F.count_if(outside(df, c, lo, hi)) if lo is not None else F.lit(0).cast("long")
        counts.append(cnt.alias(c))
    agg = df.agg(*counts)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(fs[c][0]).cast("double").alias("q1"),
            F.lit(fs[c][1]).cast("double").alias("q3"),
            F.lit(fs[c][2]).cast("double").alias("lower"),
            F.lit(fs[c][3]).cast("double").alias("upper"),
            F.col(c).cast("long").alias("outliers"),
        )
        for c in columns
    ]
    return agg.select(F.inline(F.array(*rows)))


def room_stats(df: DataFrame, measures: Sequence[str], room: str = "room_number") -> DataFrame:
    """Per room: mean and population standard deviation of each measure."""
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"_mean_{m}"), F.stddev_pop(m).alias(f"_sd_{m}")]
    return df.groupBy(room).agg(*aggs)


def zscore_flags(df: DataFrame, measures: Sequence[str], room: str = "room_number", limit: float = Z_LIMIT) -> DataFrame:
    """Adds ``<m>_z`` (room-level z-score; null when the value is null or the
    room's deviation is 0) and ``<m>_flag`` (``|z| > limit``, never null)."""
    stats = room_stats(df, measures, room)
    joined = df.join(stats, room, "left")
    cols = {}
    for m in measures:
        sd = F.col(f"_sd_{m}")
        cols[f"{m}_z"] = F.when(sd > 0, (F.col(m) - F.col(f"_mean_{m}")) / sd)
    for m in measures:
        cols[f"{m}_flag"] = F.coalesce(F.abs(cols[f"{m}_z"]) > F.lit(limit), F.lit(False))
    return joined.withColumns(cols).drop(*stats.columns[1:])
