"""Materialising tables under the session's shared work folder.

Writing a stage to Parquet and reading it back cuts the lineage: a lost executor
then recomputes from the written files, not from the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomsense.session import fresh_path


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the work folder and returns
    the table read back from it."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`write_table`, for tables that only the running application needs:
    the new folder is removed when the application ends."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
