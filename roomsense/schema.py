"""Column names, types and measure lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw reading columns in table order, with their Spark types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("date_time", T.TimestampNTZType()),
    ("device_id", T.StringType()),
    ("tmp", T.DoubleType()),
    ("hum", T.DoubleType()),
    ("CO2", T.DoubleType()),
    ("VOC", T.DoubleType()),
    ("vis", T.DoubleType()),
    ("IR", T.DoubleType()),
    ("WIFI", T.DoubleType()),
    ("BLE", T.DoubleType()),
    ("rssi", T.DoubleType()),
    ("channel_rssi", T.DoubleType()),
    ("snr", T.StringType()),
    ("gateway", T.StringType()),
    ("channel_index", T.IntegerType()),
    ("spreading_factor", T.IntegerType()),
    ("bandwidth", T.LongType()),
    ("f_cnt", T.LongType()),
    ("src_file", T.StringType()),
    ("src_line", T.LongType()),
    ("landed_at", T.TimestampNTZType()),
]

READINGS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])
READING_COLUMNS = [n for n, _ in READING_FIELDS]

# Fields a sensor log line can carry (everything except the provenance columns).
LOG_FIELDS = READING_FIELDS[:18]

# The nine measures kept in the clean hourly table.
HOURLY_MEASURES = ["tmp", "hum", "CO2", "VOC", "vis", "IR", "BLE", "rssi", "snr"]

# Measures pooled by the building-wide resampling reports.
POOLED_MEASURES = ["tmp", "hum", "CO2", "VOC", "vis", "IR", "WIFI", "BLE", "rssi"]

# The eight main measures, in documented order (correlation matrix).
MAIN_MEASURES = ["tmp", "hum", "CO2", "VOC", "vis", "IR", "WIFI", "BLE"]

# Measures scored by the per-room z-score check.
ZSCORE_MEASURES = ["tmp", "hum", "CO2", "VOC"]

# Columns of the valid (cleaned, reading-level) table, in order.
VALID_COLUMNS = [
    "date_time", "room_number", "building_name", "tmp", "hum", "CO2", "VOC", "vis",
    "IR", "WIFI", "BLE", "rssi", "snr", "src_file", "src_line", "landed_at",
]

WEATHER_COLUMNS = ["location", "time", "out_tmp", "out_hum", "precip_mm", "wind_kmh", "pressure_hpa"]

# CO2 traffic-light colours, in rising order.
BAND_COLORS = ["green", "yellow", "red", "red_blinking"]
