"""Exact, linearly interpolated quantiles of columns of any size.

Equal values are counted first, so that rows shrink to distinct values before they are
shuffled.  Ranks are then searched among the counted values, all columns together: each
round divides the span that holds a rank into parts, adds up the counts of each part, and
goes on with the part that holds the rank, until that is a single value.  The source is
read once.  Tasks and driver see at most ``PARTS`` sums for a rank, however many values
there are.

Quantiles use the linear rule: the p-quantile of k sorted values v_0..v_{k-1}
is the value at position p*(k-1), interpolated between neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which a round divides a span of values.
PARTS = 10_000
#: Parts for each factor of e in the first round, which knows nothing of the values.
FIRST_PARTS = 50


def value_counts(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``column``, ``v`` and ``n``: how often each named numeric expression has each of its
    non-null values, as doubles."""
    items = [F.struct(F.lit(name).alias("column"), c.cast("double").alias("v")) for name, c in columns.items()]
    return df.select(F.inline(F.array(*items))).where("v is not null").groupBy("column", "v").agg(F.count("*").alias("n"))


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles ``probs`` of each named numeric expression, over its non-null values:
    ``{name: [q for p in probs]}``, with ``None`` for a column without values."""
    return counted_quantiles(value_counts(df, columns), list(columns), probs)


def counted_quantiles(counts: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """As :func:`exact_quantiles`, from values that are counted already (``column``, ``v``, ``n``)."""
    counted = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Grows with the value, so that each part is a span of values.
        part = F.floor(F.signum("v") * F.log1p(F.abs("v")) * FIRST_PARTS)
        spans = _sums(counted.withColumn("span", F.lit(0)), part)
        totals = {name: sum(s[3] for s in spans.get((name, 0), [])) for name in columns}
        wanted = {(name, r): (name, 0, r) for name in columns for p in probs for r in _ranks(totals[name], p)}
        found: dict[tuple[str, int], float] = {}
        while wanted:
            # The span that holds each rank, and the rank within it.
            inside: dict[tuple[str, int], tuple[str, float, float, int]] = {}
            for key, (name, span, rank) in wanted.items():
                for _, low, high, n in spans[(name, span)]:
                    if rank < n:
                        break
                    rank -= n
                if low == high:
                    found[key] = low
                else:
                    inside[key] = (name, low, high, rank)
            numbers = {span: i for i, span in enumerate(sorted({span[:3] for span in inside.values()}))}
            wanted = {key: (span[0], numbers[span[:3]], span[3]) for key, span in inside.items()}
            if wanted:
                spans = _sums(*_divided(counted, numbers))
    finally:
        counted.unpersist()
    out: dict[str, list[float | None]] = {}
    for name in columns:
        out[name] = []
        for p in probs if totals[name] else []:
            low, high = (found[(name, r)] for r in _ranks(totals[name], p))
            between = p * (totals[name] - 1) % 1
            out[name].append(low + (high - low) * between if between else low)
        out[name] = out[name] or [None] * len(probs)
    return out


def _ranks(k: int, p: float) -> list[int]:
    """The ranks among ``k`` values between which the ``p``-quantile lies."""
    below = math.floor(p * (k - 1))
    return [below, min(below + 1, k - 1)] if k else []


def _divided(counted: DataFrame, spans: dict[tuple[str, float, float], int]) -> tuple[DataFrame, Column]:
    """The counted values inside ``spans``, with the number of their ``span``, and the part
    of it that each falls in."""
    of_column = F.lit(None)
    for name, group in groupby(sorted(spans, key=lambda s: s[0]), lambda s: s[0]):
        span = F.lit(None)
        for _, low, high in group:
            inside = F.struct(F.lit(spans[(name, low, high)]).alias("span"), F.lit(low).alias("low"), F.lit(high).alias("high"))
            span = F.when(F.col("v").between(low, high), inside).otherwise(span)
        of_column = F.when(F.col("column") == name, span).otherwise(of_column)
    rows = counted.withColumn("in", of_column).where("in is not null").select("column", "v", "n", "in.*")
    return rows, F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * PARTS)


def _sums(counted: DataFrame, part: Column) -> dict[tuple[str, int], list[tuple[int, float, float, int]]]:
    """Per column and span its parts in order, each with its lowest and highest value and
    the number of rows."""
    rows = counted.groupBy("column", "span", part.alias("part")).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n"))
    out: dict[tuple[str, int], list[tuple[int, float, float, int]]] = {}
    for r in sorted(rows.collect()):
        out.setdefault((r.column, r.span), []).append((r.part, r.low, r.high, r.n))
    return out


def fences(q1: float, q3: float, k: float = 1.5) -> tuple[float, float]:
    """Interquartile fences ``q1 - k*IQR`` and ``q3 + k*IQR``."""
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr
