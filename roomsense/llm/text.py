"""Column expressions and table helpers that several corpus operations share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a table of short rows may be broadcast; about 64 MB.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The words of ``text`` between runs of ``separators`` (a regular expression for
    one or more of them); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def unit_hash(*columns: Column, seed: int) -> Column:
    """A number in (0, 1) that is fixed by the values of ``columns`` and ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` of short values fit in
    every executor's memory; beyond that Spark shuffles both sides of a join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
