"""Parsing semicolon-separated sensor logs into typed readings.

A log is Latin-1 text: line 1 is a free-text preamble, line 2 the ``;``-separated
header, then one reading per line.  Columns may be reordered or missing per file,
so each row's fields are looked up by that file's own header.  Everything here is
built-in array and string expressions: a log is one row until its lines are
exploded, and no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.schema import LOG_FIELDS, READING_COLUMNS
from roomsense.sources.archives import is_archive, unpack_archives

MEMBER_SEPARATOR = "!"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def log_files(landed: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Splits landed files into logs ``(src_file, content, landed_at)`` - loose
    files and archive members named ``<archive>!<member>`` - and the archives
    that could not be read ``(archive_path, error, landed_at)``.  ``members`` may
    pass in an already unpacked (and persisted) member table."""
    loose = landed.where(~is_archive("path")).select(F.col("path").alias("src_file"), "content", "landed_at")
    if members is None:
        members = unpack_archives(landed, keep_landed_at=True)
    good = members.where(F.col("error").isNull()).select(
        F.concat_ws(MEMBER_SEPARATOR, "archive_path", "member").alias("src_file"), "content", "landed_at"
    )
    bad = members.where(F.col("error").isNotNull()).select("archive_path", "error", "landed_at")
    return loose.unionByName(good), bad


#: Numbers as logs write them; Spark would also take "NaN", "Infinity" and "12f".
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _lines(content: Column) -> Column:
    """The text's lines, split at LF with a trailing CR dropped."""
    text = F.decode(content, "ISO-8859-1")
    return F.transform(F.split(text, "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))


def _blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _typed(raw: Column, name: str, dtype: T.DataType) -> Column:
    if name == "date_time":
        return F.when(raw.rlike(DATE_TIME_PATTERN), raw.try_cast("timestamp_ntz"))
    if isinstance(dtype, T.StringType):
        return raw
    return F.when(raw.rlike(NUMBER_PATTERN), F.trim(raw).try_cast(dtype))


def with_lines(logs: DataFrame) -> DataFrame:
    """Adds ``_lines`` and ``_header`` (line 2 split on ``;``; null without one)."""
    out = logs.withColumn("_lines", _lines(F.col("content")))
    return out.withColumn(
        "_header", F.when(F.size("_lines") >= 2, F.split(F.element_at("_lines", 2), ";", -1))
    ).drop("content")


def parse_logs(logs: DataFrame) -> DataFrame:
    """One typed reading per kept data line of each log.

    A data line is a non-blank line after line 2; its fields are split on ``;``
    and matched to the header by name.  A line with more fields than the header
    is skipped; missing trailing fields, empty fields and header names absent
    from the file give null; uncastable values give null; ``snr`` stays text.
    ``src_line`` is the 1-based line number, blank lines counted.
    """
    staged = with_lines(logs).where(F.col("_header").isNotNull())
    # Where each column stands is looked up once per log, not once per line.
    places = [(F.array_position("_header", F.lit(n)) - 1).cast("int").alias(f"_at_{n}") for n, _ in LOG_FIELDS]
    exploded = staged.select(
        "src_file", "landed_at", F.size("_header").alias("_width"), *places, "_lines"
    ).select("*", F.posexplode("_lines").alias("_pos", "_line")).where((F.col("_pos") >= 2) & ~_blank(F.col("_line")))
    fields = exploded.withColumn("_fields", F.split("_line", ";", -1)).where(F.size("_fields") <= F.col("_width"))
    cols = {}
    for name, dtype in LOG_FIELDS:
        raw = F.get("_fields", F.col(f"_at_{name}"))  # null outside the line
        raw = F.when(raw != "", raw)
        cols[name] = _typed(raw, name, dtype)
    return fields.select(
        *[cols[n].alias(n) for n, _ in LOG_FIELDS],
        "src_file",
        (F.col("_pos") + 1).cast("long").alias("src_line"),
        "landed_at",
    ).select(*READING_COLUMNS)


def audit_logs(logs: DataFrame) -> DataFrame:
    """Per log, without exploding it: data lines, kept rows, rows skipped for
    extra fields and kept rows shorter than the header."""
    staged = with_lines(logs)
    data = F.filter(F.slice("_lines", 3, F.greatest(F.size("_lines") - 2, F.lit(0))), lambda x: ~_blank(x))
    n_header = F.coalesce(F.size("_header"), F.lit(0))
    widths = F.transform(data, lambda x: F.size(F.split(x, ";", -1)))
    long_rows = F.size(F.filter(widths, lambda w: w > n_header))
    short_rows = F.size(F.filter(widths, lambda w: w < n_header))
    data_lines = F.when(F.col("_header").isNull(), F.lit(0)).otherwise(F.size(data))
    return staged.select(
        "src_file",
        data_lines.cast("long").alias("data_lines"),
        (data_lines - F.when(F.col("_header").isNull(), 0).otherwise(long_rows)).cast("long").alias("rows"),
        F.when(F.col("_header").isNull(), 0).otherwise(long_rows).cast("long").alias("long_rows"),
        F.when(F.col("_header").isNull(), 0).otherwise(short_rows).cast("long").alias("short_rows"),
    )
