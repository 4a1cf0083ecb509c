"""Column selection helpers used when preparing model inputs and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.functions.rooms import floor_label

# Radio and device bookkeeping columns not used by the clean table.
RADIO_COLUMNS = ["bandwidth", "channel_rssi", "channel_index", "device_id", "gateway", "f_cnt", "spreading_factor"]

# Clean-table columns that the forecast features do not use.
NON_MODEL_COLUMNS = [
    "CO2", "VOC", "vis", "IR", "BLE", "snr", "color", "rssi", "building_name",
    "year", "month", "dayofweek", "hour", "tmp_diff_per_sec", "time_diff_sec",
]


def select_by_type(df: DataFrame, numeric: bool = True, limit: int | None = None) -> DataFrame:
    """The numeric columns (first ``limit`` of them), or all non-numeric ones."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) == numeric]
    return df.select(*(cols[:limit] if limit else cols))


def drop_radio_columns(df: DataFrame) -> DataFrame:
    """Drops the radio columns; absent ones are ignored."""
    return df.drop(*RADIO_COLUMNS)


def drop_non_model_columns(df: DataFrame, columns: Sequence[str] = NON_MODEL_COLUMNS) -> DataFrame:
    """Drops the listed columns; every one of them must be present."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.drop(*columns)


def slice_location(df: DataFrame, room: str | None = None, floor: str | None = None) -> DataFrame:
    """Rows of one room, one floor (``Etage`` label), or both.  Equality filters
    on stored columns reach the Parquet scan."""
    out = df
    if room is not None:
        out = out.where(F.col("room_number") == room)
    if floor is not None:
        label = F.col("Etage") if "Etage" in df.columns else floor_label("room_number")
        out = out.where(label == floor)
    return out
