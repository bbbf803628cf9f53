"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from callyield.functions.numbers import floor_div


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods between the Unix epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return F.timestamp_micros(period_index * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )
