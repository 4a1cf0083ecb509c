"""Comma-separated export of a table, readable back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: What the reader puts in place of a quoted empty field, which it would else take for null.
EMPTY_MARK = "\x00"

#: Rows of one file at most.  As a quoted value may hold line breaks, a file is read by one
#: task; a table of any size is then read by many.
FILE_ROWS = 250_000

# Writer and reader agree on every option that affects a value's text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """A folder of CSV parts with a header line; nulls as empty fields, values
    holding a separator, quote or line break quoted."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a folder written by :func:`write_csv` with the given schema."""
    options = CSV_OPTIONS | {"emptyValue": EMPTY_MARK, "multiLine": "true"}
    df = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.when(df[name] == EMPTY_MARK, "").otherwise(df[name]) for name in texts})
