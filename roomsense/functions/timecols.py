"""Calendar and clock expressions for zone-less (``timestamp_ntz``) times.

Everything here is independent of the session time zone: buckets are built with
``make_timestamp_ntz`` rather than ``date_trunc`` (which yields a zoned timestamp),
and durations come from timestamp subtraction rather than ``timestampdiff``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(t: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    delta = _col(t) - _epoch()
    return (delta.cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def micros_to_timestamp(us: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(us), _epoch())


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (total seconds, days included)."""
    return (_col(later) - _col(earlier)).cast("long")


def hour_start(t: str | Column) -> Column:
    """Start of the clock hour holding ``t``."""
    t = _col(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def step_start(t: str | Column, minutes: int) -> Column:
    """Start of the step holding ``t``; steps of ``minutes`` are counted from midnight."""
    if minutes == 60:
        return hour_start(t)
    us, day, step = epoch_micros(t), F.lit(86_400_000_000), F.lit(minutes * 60_000_000)
    return micros_to_timestamp(us - F.pmod(F.pmod(us, day), step))


def day_start(t: str | Column) -> Column:
    """Midnight of the calendar day holding ``t``."""
    return F.to_date(_col(t)).cast("timestamp_ntz")


def week_end(t: str | Column) -> Column:
    """Date of the Sunday ending the Monday-to-Sunday week that holds ``t``."""
    t = _col(t)
    return F.date_add(F.to_date(t), F.lit(6) - F.weekday(t))


def calendar_parts(t: str | Column = "date_time") -> dict[str, Column]:
    """``year``, ``month``, ``dayofweek`` (Monday = 0) and ``hour`` of ``t``."""
    t = _col(t)
    return {"year": F.year(t), "month": F.month(t), "dayofweek": F.weekday(t), "hour": F.hour(t)}


def season(t: str | Column = "date_time", compat: bool = False) -> Column:
    """Meteorological-style season by calendar date.

    spring 21 Mar - 20 Jun, summer 21 Jun - 22 Sep, autumn 23 Sep - 20 Dec, else
    winter, whole days included.  ``compat=True`` reproduces the older rule whose
    season ends at midnight of its last day, so the rest of 20 Jun, 22 Sep and
    20 Dec fall through to winter.
    """
    t = _col(t)
    md = F.month(t) * 100 + F.dayofmonth(t)
    if compat:
        at_midnight = (F.hour(t) == 0) & (F.minute(t) == 0) & (F.second(t) == 0)

        def last_ok(end: int) -> Column:
            return (md < end) | ((md == end) & at_midnight)

        return (
            F.when((md >= 321) & last_ok(620), "spring")
            .when((md >= 621) & last_ok(922), "summer")
            .when((md >= 923) & last_ok(1220), "autumn")
            .otherwise("winter")
        )
    return (
        F.when(md.between(321, 620), "spring")
        .when(md.between(621, 922), "summer")
        .when(md.between(923, 1220), "autumn")
        .otherwise("winter")
    )


def cyclical_encoding(t: str | Column = "date_time") -> dict[str, Column]:
    """Sine and cosine of hour (period 24), weekday (7, Monday 0) and month (12)."""
    t = _col(t)
    two_pi = 2 * math.pi
    parts = {"hour": (F.hour(t), 24), "day_of_week": (F.weekday(t), 7), "month": (F.month(t), 12)}
    out: dict[str, Column] = {}
    for name, (value, period) in parts.items():
        angle = F.lit(two_pi / period) * value
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out
