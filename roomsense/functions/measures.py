"""Expressions over measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point with fraction digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
SPACED_DECIMAL = r"^\s*+[+-]?[0-9]++(\.[0-9]++)?\s*+$"

# Upper limits (exclusive) of the green, yellow and red CO2 bands in ppm.
CO2_LIMITS = (850.0, 1200.0, 1600.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c: str | Column) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Text to double when, without surrounding white space, it is a plain decimal
    number; null otherwise (``n/a``, ``-7,5``, ``12.0dB`` ...)."""
    # The cast ignores white space around a number.
    return F.when(_col(c).rlike(SPACED_DECIMAL), _col(c).try_cast("double"))


def snr_is_bad(c: str | Column) -> Column:
    """True for non-null text that :func:`parse_decimal` rejects."""
    return _col(c).isNotNull() & ~_stripped(c).rlike(DECIMAL_PATTERN)


def co2_band(co2: str | Column = "CO2") -> Column:
    """CO2 traffic-light colour; null CO2 stays null."""
    c = _col(co2)
    g, y, r = CO2_LIMITS
    return (
        F.when(c < g, "green")
        .when(c < y, "yellow")
        .when(c < r, "red")
        .when(c >= r, "red_blinking")
    )


def replace_infinite(c: str | Column, value: float = 0.0) -> Column:
    """Positive or negative infinity replaced by ``value``."""
    x = _col(c)
    return F.when(F.abs(x) == F.lit(float("inf")), F.lit(value)).otherwise(x)
