"""Table profiles: summary statistics, missing values, shape and correlations.

Each profile is one aggregate row over the table, reshaped into one row per
column with ``inline`` - no join, no driver-side loop over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.measures import parse_decimal
from roomsense.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, v)``: one row per input row and column, values as doubles.
    Grouping this by column keeps each aggregate small enough for generated code
    however many columns are profiled, and the partial aggregation is map-side."""
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    return df.select(F.inline(F.array(*items)))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, exact quartiles, max."""
    columns = list(columns or numeric_columns(df))
    qs = exact_quantiles(df, {c: F.col(c) for c in columns}, [0.25, 0.5, 0.75])

    def lookup(i: int) -> Column:
        pairs = [x for c in columns for x in (F.lit(c), F.lit(qs[c][i]).cast("double"))]
        return F.element_at(F.create_map(*pairs), F.col("column"))

    stats = _long(df, columns).groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    return stats.select(
        "column", "count", "mean", "std", "min",
        lookup(0).alias("q25"), lookup(1).alias("q50"), lookup(2).alias("q75"), "max",
    )


def describe_non_numeric(df: DataFrame) -> DataFrame:
    """Per column that is not numeric: its type, values and different values, the smallest,
    largest and most frequent one (ties to the smallest), and how many text values are
    plain decimal numbers.

    Values are compared as text by code point; times are written so that this is their
    order.  Equal values are counted first, so a frequent one costs a row per task."""
    others = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if not isinstance(f.dataType, T.NumericType)]
    names = df.sparkSession.createDataFrame(others, "column string, type string")
    if not others:
        return names.selectExpr(
            "*", "0L count", "0L distinct_values", "'' smallest", "'' largest", "'' top", "0L top_count", "0L numbers"
        )
    items = [
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v"), F.lit(kind == "string").alias("text"))
        for c, kind in others
    ]
    counted = df.select(F.inline(F.array(*items))).where("v is not null").groupBy("column", "text", "v").agg(F.count("*").alias("n"))
    number = F.col("text") & parse_decimal("v").isNotNull()
    found = counted.groupBy("column").agg(
        F.sum("n").alias("count"), F.count("*").alias("distinct_values"), F.min("v").alias("smallest"), F.max("v").alias("largest"),
        F.min(F.struct(-F.col("n"), F.col("v").alias("v"))).alias("first"), F.max("n").alias("top_count"),
        F.sum(F.when(number, F.col("n")).otherwise(0)).alias("numbers"),
    )
    out = names.join(found, "column", "left").fillna(0, ["count", "distinct_values", "top_count", "numbers"])
    return out.select(
        "column", "type", "count", "distinct_values", "smallest", "largest", F.col("first.v").alias("top"), "top_count", "numbers"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, the rows where it is null."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls")) for c in df.columns]
    return agg.select(F.inline(F.array(*rows)))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: its 1-based position, type name and the table's row count."""
    rows = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(F.array(*rows)))


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; null with fewer than
    two such rows or zero variance on either side (never an error)."""
    sxx, syy, sxy = F.regr_sxx(a, b), F.regr_syy(a, b), F.regr_sxy(a, b)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def pair_sums(df: DataFrame, columns: Sequence[str], lows: Sequence[float] | None = None) -> DataFrame:
    """For each pair of columns ``i <= j``, over the rows where both have a value: the
    number of rows and the sums of ``x``, ``y``, their squares and product.

    Values count from ``lows``, or else from each column's lowest one, so that large ones
    lose no digits.  Tasks add up products of whole batches of rows and return one row per
    pair."""
    if lows is None:
        lows = df.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in columns]).first()
    low = np.array([np.nan if v is None else v for v in lows], dtype=float)
    upper = np.triu_indices(len(columns))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SUMS), len(columns), len(columns)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - low
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            total += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        parts = [*upper, *(t[upper] for t in total)]
        yield pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["i", "j", *SUMS])

    values = df.select(*[F.col(c).cast("double") for c in columns])
    sums = values.mapInArrow(add, "i long, j long, " + ", ".join(f"{s} double" for s in SUMS))
    return sums.groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in SUMS])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair of columns with its pairwise-complete Pearson correlation, as
    :func:`pearson` defines it."""
    columns = list(columns)
    sums = pair_sums(df, columns)

    def spread(squares: str, a: str, b: str) -> Column:
        found = F.col(squares) - F.try_divide(F.col(a) * F.col(b), F.col("n"))
        return F.when(F.abs(found) > 1e-13 * F.col(squares), found).otherwise(0.0)  # the rest is rounding

    sxx, syy, sxy = spread("xx", "x", "x"), spread("yy", "y", "y"), spread("xy", "x", "y")
    r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    names = F.array(*[F.lit(c) for c in columns])
    one = F.struct(F.get(names, F.col("i")).alias("col_a"), F.get(names, F.col("j")).alias("col_b"), r.alias("r"))
    other = F.struct(F.get(names, F.col("j")).alias("col_a"), F.get(names, F.col("i")).alias("col_b"), r.alias("r"))
    return sums.select(F.inline(F.when(F.col("i") == F.col("j"), F.array(one)).otherwise(F.array(one, other))))
