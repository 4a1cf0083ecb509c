"""Cleaning of raw readings: typing, completeness, duplicates and validity rules.

The chain is ``complete_readings -> dedupe_readings -> valid_readings``.  Rows are
hash-partitioned once by ``(room_number, day segment)``; the duplicate window and
both previous-row rules of the validity chain reuse that partitioning, so no task
needs more than one room-day at a time.  What a room's first rows of a day must know
of the days before comes from one summary row per room and day.  That summary scans
and shuffles the few columns it needs a second time; nothing is stored in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.functions.measures import parse_decimal
from roomsense.functions.rooms import building_name, room_number
from roomsense.functions.timecols import seconds_between
from roomsense.operators.neighbors import SEGMENT_COL, add_segment, with_neighbors
from roomsense.schema import READING_COLUMNS, VALID_COLUMNS

# Limits of plausible values: humidity at most 100 %, temperature 10-50 degC inclusive.
MAX_HUMIDITY = 100.0
MIN_TEMPERATURE, MAX_TEMPERATURE = 10.0, 50.0
# VOC must stay below this multiple of CO2.
MAX_VOC_RATIO = 10.0
# A rise of this much CO2 or VOC within less than SPIKE_SECONDS is a spike.
SPIKE_RISE, SPIKE_SECONDS = 1000.0, 60
# CO2 above this level with these measures unchanged marks a frozen sensor.
FROZEN_CO2 = 20000.0
FROZEN_MEASURES = ["VOC", "BLE", "tmp"]
# Measures that must not be exactly zero.
NONZERO_MEASURES = ("CO2", "VOC", "tmp", "hum")


def fill_device_counts(df: DataFrame, columns=("WIFI", "BLE"), value: float = 0.0) -> DataFrame:
    """Missing nearby-device counts mean no devices were seen."""
    return df.fillna(value, subset=list(columns))


def drop_null_rows(df: DataFrame, max_null_fraction: float = 0.0) -> DataFrame:
    """Drops rows with more than ``max_null_fraction`` of their columns missing
    (by default: any missing value)."""
    if max_null_fraction <= 0:
        return df.dropna(how="any")
    keep = int(len(df.columns) * (1 - max_null_fraction) + 0.999999)
    return df.dropna(thresh=max(keep, 1))


def with_room_keys(df: DataFrame) -> DataFrame:
    """Adds ``room_number`` and ``building_name`` parsed from ``device_id``."""
    return df.withColumn("room_number", room_number("device_id")).withColumn(
        "building_name", building_name("room_number")
    )


def complete_readings(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Typed, complete readings.

    Null ``WIFI``/``BLE`` become 0 (``compat=True`` skips this, so those rows are
    dropped instead); ``snr`` text becomes a double (null unless a plain decimal);
    rows with any null left are dropped; room and building keys are derived.
    Repeated rows stay.
    """
    df = raw.select(*READING_COLUMNS)
    if not compat:
        df = fill_device_counts(df)
    df = df.withColumn("snr", parse_decimal("snr"))
    return with_room_keys(drop_null_rows(df))


def partition_by_room_day(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Hash-partitions readings by room and day segment, the layout every
    reading-level window in this package expects."""
    keyed = add_segment(df, "date_time")
    if num_partitions:
        return keyed.repartition(num_partitions, "room_number", SEGMENT_COL)
    return keyed.repartition("room_number", SEGMENT_COL)


def dedupe_readings(complete: DataFrame) -> DataFrame:
    """One reading per ``(room_number, date_time)``: the copy with the smallest
    ``(src_file, src_line)``.  Idempotent.

    The window is keyed by ``(room_number, segment, date_time)`` - the segment is
    a function of the time - so it runs inside the room-day partitions.
    """
    keyed = partition_by_room_day(complete) if SEGMENT_COL not in complete.columns else complete
    w = Window.partitionBy("room_number", SEGMENT_COL, "date_time").orderBy("src_file", "src_line")
    out = keyed.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") == 1).drop("_dup")
    return out if SEGMENT_COL in complete.columns else out.drop(SEGMENT_COL)


def in_range() -> Column:
    """Step 1: humidity at most 100 and temperature within 10-50 (inclusive)."""
    return (F.col("hum") <= MAX_HUMIDITY) & F.col("tmp").between(MIN_TEMPERATURE, MAX_TEMPERATURE)


def voc_ratio_ok() -> Column:
    """Step 2: VOC below ten times CO2; a zero CO2 fails."""
    return (F.col("CO2") != 0) & (F.try_divide(F.col("VOC"), F.col("CO2")) < MAX_VOC_RATIO)


def nonzero() -> Column:
    """Step 4: none of CO2, VOC, tmp, hum is exactly zero."""
    cond = F.lit(True)
    for c in NONZERO_MEASURES:
        cond = cond & (F.col(c) != 0)
    return cond


def spike(prev: str = "prev1_", row: str = "") -> Column:
    """CO2 or VOC rose by at least 1000 in under 60 s since the previous row.  ``prev``
    and ``row`` are what stands before the names of each row's columns."""
    rise = F.lit(False)
    for c in ("CO2", "VOC"):
        rise = rise | (F.col(f"{row}{c}") - F.col(f"{prev}{c}") >= SPIKE_RISE)
    quick = seconds_between(F.col(f"{prev}date_time"), F.col(f"{row}date_time")) < SPIKE_SECONDS
    return F.coalesce(rise & quick, F.lit(False))


def frozen(prev: str = "prev1_") -> Column:
    """CO2 above 20000 with VOC, BLE and tmp equal to the previous row's."""
    same = F.lit(True)
    for c in FROZEN_MEASURES:
        same = same & (F.col(c) == F.col(f"{prev}{c}"))
    return F.coalesce((F.col("CO2") > FROZEN_CO2) & same, F.lit(False))


def _previous(df: DataFrame, values: list[str]) -> DataFrame:
    return with_neighbors(df, ["room_number"], "date_time", values, n=1, direction="previous")


def drop_spikes(df: DataFrame) -> DataFrame:
    """Drops rows whose CO2 or VOC jumped by 1000+ within a minute.  Falls and a
    room's first row stay; a dropped row still acts as the next row's previous."""
    cols = ["date_time", "CO2", "VOC"]
    marked = _previous(df, cols)
    return marked.where(~spike()).drop(*[f"prev1_{c}" for c in cols])


def drop_frozen(df: DataFrame) -> DataFrame:
    """Drops rows of a frozen sensor (CO2 > 20000, VOC/BLE/tmp repeated)."""
    marked = _previous(df, FROZEN_MEASURES)
    return marked.where(~frozen()).drop(*[f"prev1_{c}" for c in FROZEN_MEASURES])


def valid_readings(deduped: DataFrame) -> DataFrame:
    """Applies the five validity rules in order; each previous-row rule sees only
    the rows that survived the earlier steps.

    All rows but a room's first of a day are judged within their day.  Whether that
    first row is a spike, and what a frozen sensor showed before it, is read from the
    summaries of the room's earlier days.
    """
    df = deduped if SEGMENT_COL in deduped.columns else partition_by_room_day(deduped)
    marked = mark_within_days(df.where(in_range()).where(voc_ratio_ok()))
    return judge_readings(marked, carry_over(summarise_days(marked)))


def mark_within_days(rows: DataFrame, day_keys: Sequence[str] = ("room_number", SEGMENT_COL)) -> DataFrame:
    """Rows with what the rest of their room and day, told apart by ``day_keys``, says
    about them.  Implausible rows are passed over:

    * ``_kept``: whether spike and zero rules keep the row; null if it is implausible, and
      still open for the day's first plausible one;
    * ``_later``: whether a plausible row comes before it;
    * ``_frozen``: whether it repeats the last row kept; null if only earlier days or the
      day's first row can tell.
    """
    before = Window.partitionBy(*day_keys).orderBy("date_time").rowsBetween(Window.unboundedPreceding, -1)
    plausible = in_range() & voc_ratio_ok()
    row = F.when(plausible, F.struct("date_time", "CO2", "VOC"))
    shown = F.when(F.col("_later") & F.col("_kept"), F.struct(*FROZEN_MEASURES))
    told = F.col("_last").isNotNull() | (F.col("CO2") <= FROZEN_CO2)
    return (
        rows.withColumn("_prev", F.last(row, ignorenulls=True).over(before))
        .withColumn("_kept", F.when(plausible, nonzero() & ~spike("_prev.")))
        .withColumn("_later", F.col("_prev").isNotNull())
        .withColumn("_last", F.last(shown, ignorenulls=True).over(before))
        .withColumn("_frozen", F.when(told, frozen("_last.")))
        .drop("_prev", "_last")
    )


def summarise_days(marked: DataFrame) -> DataFrame:
    """One row per room and day of marked rows: its first plausible row (``start``), its last
    (``end``), and the measures of the last one kept after the first (``shown``)."""

    # One value at a time, as Spark has to sort rows to aggregate structs.
    def values(pick, columns: list[str], at: str | Column) -> Column:
        return F.struct(*[pick(c, at).alias(c) for c in columns])

    row = ["date_time", "CO2", "VOC", "BLE", "tmp", "_kept"]
    shown_at = F.when(F.col("_later") & F.col("_kept"), F.col("date_time"))
    return marked.where(F.col("_kept").isNotNull()).groupBy("room_number", SEGMENT_COL).agg(
        values(F.min_by, row, "date_time").alias("start"),
        values(F.max_by, row, "date_time").alias("end"),
        F.when(F.max(shown_at).isNotNull(), values(F.max_by, FROZEN_MEASURES, shown_at)).alias("shown"),
    )


def carry_over(days: DataFrame) -> DataFrame:
    """Adds to day summaries what the room's earlier days say about each day.

    ``_first_shown`` holds the measures of the day's first row if the spike and zero rules
    keep it; ``_carried`` those of the last row they keep on the days before.  Days without
    rows (``start`` and ``end`` null) are passed over."""
    order = Window.partitionBy("room_number").orderBy(SEGMENT_COL)  # one row a day
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    first = F.when(F.col("start._kept") & ~spike("_before.", "start."), F.struct(*[f"start.{c}" for c in FROZEN_MEASURES]))
    return (
        days.withColumn("_before", F.last("end", ignorenulls=True).over(earlier))
        .withColumn("_first_shown", first)
        .withColumn("_carried", F.last(F.coalesce("shown", "_first_shown"), ignorenulls=True).over(earlier))
        .drop("_before")
    )


def judge_readings(marked: DataFrame, carried: DataFrame, how: str = "left") -> DataFrame:
    """The valid ones among marked rows, given what :func:`carry_over` says of their days.
    With ``how="inner"``, only those of the days in ``carried``."""
    carried = carried.select("room_number", SEGMENT_COL, "_first_shown", "_carried")
    joined = marked.where(F.col("_kept").isNotNull()).join(carried, ["room_number", SEGMENT_COL], how)
    kept = F.when(F.col("_later"), F.col("_kept")).otherwise(F.col("_first_shown").isNotNull())
    last = F.coalesce(F.when(F.col("_later"), F.col("_first_shown")), "_carried")
    judged = joined.withColumn("_last", last).where(kept & ~F.coalesce("_frozen", frozen("_last.")))
    return judged.select(*VALID_COLUMNS)


def reading_fault_flags(deduped: DataFrame) -> DataFrame:
    """Every validity rule judged alone on the deduplicated rows."""
    df = deduped if SEGMENT_COL in deduped.columns else partition_by_room_day(deduped)
    marked = _previous(df, ["date_time", "CO2", "VOC", "BLE", "tmp"])
    return marked.select(
        "room_number",
        "date_time",
        F.coalesce(~in_range(), F.lit(True)).alias("out_of_range"),
        F.coalesce(~voc_ratio_ok(), F.lit(True)).alias("voc_ratio"),
        spike().alias("spike"),
        F.coalesce(~nonzero(), F.lit(False)).alias("zero_value"),
        frozen().alias("frozen"),
    )


def clean_readings(raw: DataFrame, compat: bool = False) -> DataFrame:
    """``complete -> dedupe -> valid`` in one plan."""
    return valid_readings(dedupe_readings(partition_by_room_day(complete_readings(raw, compat))))
