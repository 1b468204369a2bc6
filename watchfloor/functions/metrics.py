"""Percentage, rounding and formatting helpers for published metrics."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Literal["half_up", "half_even"]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def round_metric(value: Column, rounding: Rounding = "half_up") -> Column:
    """Round to one decimal place for reporting. ``half_even`` matches pandas rounding."""
    if rounding == "half_up":
        return F.round(value, 1)
    if rounding == "half_even":
        return F.rint(value * 10) / 10
    raise ValueError(f"rounding must be 'half_up' or 'half_even', got {rounding!r}")


def rate_pct(flag: Column | str) -> Column:
    """Aggregate ``flag`` to the rounded percentage of its non-null values that are true."""
    return round_metric(percent(F.count_if(flag), F.count(flag)))


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to hours, rounded to one decimal place."""
    return round_metric(minutes / 60)


def format_decimal(value: Column | str) -> Column:
    """Format a rounded metric without thousands separators or a trailing '.0', e.g. '44' or '12.5'."""
    return F.call_function("format_number", value, F.lit("0.#"))
