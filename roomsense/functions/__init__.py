"""Column expressions: pure ``Column -> Column`` helpers, all JVM-side."""

from roomsense.functions.rooms import building_name, floor_label, floor_prefix, room_number, site
from roomsense.functions.timecols import (
    calendar_parts,
    cyclical_encoding,
    day_start,
    epoch_micros,
    hour_start,
    micros_to_timestamp,
    season,
    seconds_between,
    week_end,
)
from roomsense.functions.measures import co2_band, parse_decimal, replace_infinite, snr_is_bad

__all__ = [
    "building_name", "floor_label", "floor_prefix", "room_number", "site",
    "calendar_parts", "cyclical_encoding", "day_start", "epoch_micros", "hour_start",
    "micros_to_timestamp", "season", "seconds_between", "week_end",
    "co2_band", "parse_decimal", "replace_infinite", "snr_is_bad",
]
