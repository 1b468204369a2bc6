"""Wall-clock arithmetic on ``timestamp_ntz`` columns, in which every day has 24 hours.

``F.lit(datetime)``, ``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` all depend on a time
zone. Timestamp subtraction and interval addition do not, so only those are used here.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime, or for a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: Column | int) -> Column:
    """Return a day-time interval of the given number of whole minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("interval minute").cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_slot(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``. Adjacent buckets differ by one."""
    return F.floor(
        minutes_between(timestamp_literal(date.min), timestamp) / bucket_minutes
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")
