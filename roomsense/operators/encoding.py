"""Categorical encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vocabularies larger than this are not one-hot encoded (one column each).
MAX_CATEGORIES = 256


def one_hot(df: DataFrame, column: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Adds a 0.0/1.0 column ``<column>_<category>`` per category, sorted; no level
    is dropped and ``column`` stays.  Without ``categories`` the distinct values
    are read - a bounded list, checked against ``MAX_CATEGORIES``."""
    if categories is None:
        found = df.select(column).where(F.col(column).isNotNull()).distinct().limit(MAX_CATEGORIES + 1).collect()
        if len(found) > MAX_CATEGORIES:
            raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
        categories = [r[0] for r in found]
    return df.withColumns(
        {f"{column}_{c}": F.col(column).eqNullSafe(F.lit(c)).cast("double") for c in sorted(categories)}
    )
