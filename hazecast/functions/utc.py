"""Calendar arithmetic in UTC, computed from epoch time so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal that does not depend on the system time zone."""
    return F.lit(as_utc(dt))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours. Adding an interval instead would be affected by daylight saving in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def calendar_columns(timestamp: Column | str = "timestamp") -> dict[str, Column]:
    """Return the five calendar features. `day_of_week` runs from 0 (Monday) to 6 (Sunday)."""
    date = utc_date(timestamp)
    day_of_week = F.weekday(date)
    return {
        "hour": utc_hour(timestamp),
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "day_of_week": day_of_week,
        "is_weekend": (day_of_week >= 5).cast("int"),
    }
