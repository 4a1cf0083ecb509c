"""CO2 traffic-light counts and shares by any grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions.measures import CO2_LIMITS


def band_counts(co2: str = "CO2") -> list[Column]:
    """Counts of green, yellow, red and red_blinking readings and their total."""
    c = F.col(co2)
    g, y, r = CO2_LIMITS
    return [
        F.count_if(c < g).alias("green"),
        F.count_if((c >= g) & (c < y)).alias("yellow"),
        F.count_if((c >= y) & (c < r)).alias("red"),
        F.count_if(c >= r).alias("red_blinking"),
        F.count(c).alias("n"),
    ]


def band_report(df: DataFrame, keys: Sequence[str | Column], rates: bool = True, co2: str = "CO2") -> DataFrame:
    """Per group: the four colour counts, ``n`` and (optionally) each colour's
    share of ``n``.  Rows with a null CO2 are not counted; all four colours are
    always present."""
    out = df.where(F.col(co2).isNotNull()).groupBy(*keys).agg(*band_counts(co2))
    if rates:
        out = out.withColumns(
            {f"{b}_rate": F.try_divide(F.col(b), F.col("n")) for b in ("yellow", "red", "red_blinking")}
        )
    return out
