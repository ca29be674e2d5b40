"""UTC days and hours from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# A calendar day written as YYYY-M-D: four-digit year, one- or two-digit month and day.
DAY_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def report_instant(timestamp: Column, now: Column) -> Column:
    """A report's own time if present, else its snapshot time unless missing or zero."""
    return F.coalesce(timestamp, F.when(now != 0, now))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds double: the half-open midnight range."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour that contains an epoch-seconds double, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR))


def day_start_epoch(day: Column) -> Column:
    """Epoch seconds of midnight UTC at the start of a date."""
    return F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY)


def parse_day_text(text: Column) -> Column:
    """A real calendar date written YYYY-M-D, else NULL ('2023-11-31', '20231105' fail)."""
    return F.when(text.rlike(DAY_TEXT), F.try_to_date(text, "yyyy-M-d"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
