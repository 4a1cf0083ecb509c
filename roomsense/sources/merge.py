"""Keyed merges into Parquet tables without a table format.

A stored table is partitioned by a coarse column (a day, or a hash bucket of the
key).  A merge reads only the partitions the new rows touch (partition pruning),
decides the winners and writes just those partitions anew, beside the old ones.
It then publishes a list that names the version of every partition, and readers
follow the newest complete list.  A merge that is stopped at any point has changed
nothing that readers see.  Re-applying the same rows gives the same table, so a
retried batch is harmless.

One merge at a time may write a table.  Replaced versions are not deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
# A merge gives a task about this many rows of a partition at most.
ROWS_PER_TASK = 500_000


def bucket_of(*cols: str, buckets: int = BUCKETS) -> Column:
    """A stable hash bucket of the key, for tables replaced a key at a time."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _folder(spark: SparkSession, path: str) -> tuple:
    """A folder's file system, its path there, and the names of what is in it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, place, [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """The tables in ``folder`` that were written to the end, in order of their names."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    files, place, names = _folder(spark, folder)
    return sorted(n for n in names if files.exists(hadoop.Path(hadoop.Path(place, n), "_SUCCESS")))


def _current(spark: SparkSession, path: str):
    """The newest complete list of the table's partitions: its ``name``, the ``version`` of
    each partition and the table's ``columns``; None before the first merge."""
    lists = complete_tables(spark, f"{path}/lists")
    return spark.read.parquet(f"{path}/lists/{lists[-1]}").first() if lists else None


def merged_exists(spark: SparkSession, path: str) -> bool:
    """Whether a merge into the table at ``path`` has been completed."""
    return bool(complete_tables(spark, f"{path}/lists"))


def _part(partition_col: str, value) -> str:
    """The name of the folder that holds the rows with this partition value."""
    return f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_merged(spark: SparkSession, path: str, partition_col: str | None = None, values: Sequence = ()) -> DataFrame:
    """The table at ``path`` as the last completed merge left it.  With ``partition_col``,
    only the partitions with these ``values``; the folders of others are not even listed."""
    current = _current(spark, path)
    if current is None:
        raise FileNotFoundError(f"no completed merge at {path}")
    schema = StructType.fromJson(json.loads(current.columns))
    wanted = {_part(partition_col, v) for v in values} if partition_col else current.versions.keys()
    parts = [f"{path}/data/{version}/{part}" for part, version in current.versions.items() if part in wanted]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*parts).select(*schema.names)


def _touched(updates: DataFrame, partition_col: str) -> list:
    return [r[0] for r in updates.select(partition_col).distinct().collect()]


def _write(merged: DataFrame, path: str, partition_col: str, touched: Sequence, gathered: bool = False) -> None:
    """Publishes ``merged`` in place of all rows in the ``touched`` partitions.  If its rows
    are ``gathered`` by partition already, they are written as they lie."""
    spark = merged.sparkSession
    current = _current(spark, path)
    number = int(current.name.split("-")[0]) + 1 if current else 0
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    # Rebalancing groups rows by partition value, so that a small partition is one file,
    # and splits a large one over several tasks.
    rows = merged if gathered else merged.hint("rebalance", F.col(partition_col))
    rows.write.partitionBy(partition_col).parquet(f"{path}/data/version={name}")
    gone = {_part(partition_col, v) for v in touched}
    versions = {part: v for part, v in (current.versions.items() if current else ()) if part not in gone}
    written = _folder(spark, f"{path}/data/version={name}")[2]
    versions |= {part: f"version={name}" for part in written if part.startswith(f"{partition_col}=")}
    listed = spark.createDataFrame([(name, versions, merged.schema.json())], "name string, versions map<string,string>, columns string")
    listed.coalesce(1).write.parquet(f"{path}/lists/{name}")


def row_counts(rows: DataFrame, partition_col: str) -> dict:
    """How many rows each partition value has."""
    return {r[0]: r[1] for r in rows.groupBy(partition_col).count().collect()}


def merge_upsert(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], partition_col: str,
    order: Sequence[Column], series: Sequence[str] | None = None,
    derive: Callable[[DataFrame, list[str]], DataFrame] | None = None, counts: dict | None = None,
) -> None:
    """Keeps, per key, the first row by ``order`` among the stored rows and the
    updates.  ``updates`` must carry ``partition_col``, a function of the key.

    Rows are shuffled once, by partition; large partitions are split by ``series``, the part of
    the key whose rows stay together (by default the whole key).  ``derive`` may add columns to
    the merged rows from windows over a partition's series; it is given the columns that tell
    these apart.  ``counts`` saves counting the updates per partition, where it is known."""
    counts = dict(row_counts(updates, partition_col) if counts is None else counts)
    touched, both = list(counts), updates
    if merged_exists(spark, path):
        if not touched:
            return
        stored = read_merged(spark, path, partition_col, touched)
        for value, n in row_counts(stored, partition_col).items():
            counts[value] += n
        columns = [c for c in stored.columns if c in updates.columns]
        both = stored.select(*columns).unionByName(updates.select(*columns))
    series = list(keys if series is None else series)
    splits = 1 + max(counts.values(), default=0) // ROWS_PER_TASK
    place = [partition_col, "_split"]
    placed = both.withColumn("_split", bucket_of(*series, buckets=splits)).repartition(*place)
    # One window per series instead of one per key: a key's first row follows another key's.
    rest = [k for k in keys if k not in series]
    w = Window.partitionBy(*place, *series).orderBy(*rest, *order)
    new_key = F.lag(F.lit(1)).over(w).isNull()
    for k in rest:
        new_key |= ~F.col(k).eqNullSafe(F.lag(k).over(w))
    merged = placed.withColumn("_first", new_key).where("_first").drop("_first")
    if derive:
        merged = derive(merged, [*place, *series])
    _write(merged.drop("_split"), path, partition_col, touched, gathered=True)


def replace_rows(
    spark: SparkSession, path: str, new_rows: DataFrame, replaced: DataFrame, keys: Sequence[str], partition_col: str
) -> None:
    """Puts ``new_rows`` in place of the stored rows that have a key in ``replaced``, a small
    table with the ``keys`` and ``partition_col`` of everything that may have changed.  Keys
    must not be null.  Only the partitions named there are read and written."""
    touched = _touched(replaced, partition_col)
    if merged_exists(spark, path):
        if not touched:
            return
        stored = read_merged(spark, path, partition_col, touched)
        kept = stored.join(replaced.select(*keys), list(keys), "left_anti")
        new_rows = kept.select(*stored.columns).unionByName(new_rows.select(*stored.columns))
    _write(new_rows, path, partition_col, touched)


def replace_from(
    spark: SparkSession, path: str, new_rows: DataFrame, starts: DataFrame, key: str, time_col: str,
    partition_col: str, look_from,
) -> None:
    """For every key in ``starts`` (``key``, ``_from``), replaces the stored rows
    with ``time_col >= _from`` by ``new_rows``; earlier rows and other keys stay.

    The table is partitioned by ``partition_col`` (a day); only days holding
    replaced or new rows are rewritten.  ``look_from`` is a lower bound of every
    ``_from`` day, used to prune the scan.
    """
    if not merged_exists(spark, path):
        _write(new_rows, path, partition_col, [])
        return
    stored = read_merged(spark, path).where(F.col(partition_col) >= F.lit(look_from))
    marked = stored.join(starts.select(key, "_from"), key, "left")
    replaced = F.col("_from").isNotNull() & (F.col(time_col) >= F.col("_from"))
    old_days = marked.where(replaced).select(partition_col)
    touched = [r[0] for r in old_days.unionByName(new_rows.select(partition_col)).distinct().collect()]
    if not touched:
        return
    kept = marked.where(F.col(partition_col).isin(touched) & ~replaced).drop("_from")
    _write(kept.unionByName(new_rows.select(*kept.columns)), path, partition_col, touched)
