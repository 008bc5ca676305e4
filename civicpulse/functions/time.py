"""Calendar fields of timestamps, in UTC whatever the session time zone.

Fields are computed from epoch microseconds, so a session set to another zone
still groups posts by their UTC day and hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.text import col_of

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_of_month(ts: Column | str) -> Column:
    """Day of month (1-31) in UTC; 30 September and 30 October share day 30."""
    return F.dayofmonth(utc_date(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC."""
    hours = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding the instant, as a timestamp."""
    hours = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")
