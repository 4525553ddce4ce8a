"""UTC time arithmetic in integer microseconds, independent of the session time zone.

A *period* is the index of a fixed-length interval, counted from the Unix epoch. Five-minute periods
are therefore aligned to the hour, and daily periods to UTC midnight.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    explode,
    format_string,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def as_utc(dt: datetime | date) -> datetime:
    """Convert to a UTC datetime. Naive datetimes are treated as UTC, and dates as UTC midnight."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(dt: datetime | date) -> int:
    return to_micros(as_utc(dt) - EPOCH)


def period_at(dt: datetime | date, interval: timedelta) -> int:
    """Return the period containing ``dt``."""
    return (as_utc(dt) - EPOCH) // interval


def timestamp_literal(dt: datetime | date) -> Column:
    """Convert a datetime or date to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def floor_divide(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer floor division; ``/`` would convert the operands to doubles."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_of(ts: Column | str, interval: timedelta) -> Column:
    """Return the period containing ``ts``."""
    return floor_divide(unix_micros(ts), to_micros(interval))


def ceil_period(ts: Column | str, interval: timedelta) -> Column:
    """Return the first period that starts at or after ``ts``."""
    return -floor_divide(-unix_micros(ts), to_micros(interval))


def period_start(period: Column, interval: timedelta) -> Column:
    return timestamp_micros(period.cast("long") * to_micros(interval))


def floor_to_period(ts: Column | str, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return period_start(period_of(ts, interval), interval)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(ts: Column | str) -> Column:
    return epoch_day_to_date(period_of(ts, DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def explode_periods(first: Column, last: Column) -> Column:
    """Generate one row per period in ``[first, last]``, or no rows if ``last < first``."""
    return explode(when(first <= last, sequence(first.cast("long"), last.cast("long"))))


def format_iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 text such as ``2025-03-17T00:00:00+00:00``, with a fraction only if there is one."""
    second_of_day = pmod(period_of(ts, SECOND), lit(DAY // SECOND))
    micros = pmod(unix_micros(ts), lit(to_micros(SECOND)))
    return format_string(
        "%sT%02d:%02d:%02d%s+00:00",
        utc_date(ts).cast("string"),
        floor_divide(second_of_day, 3600),
        floor_divide(second_of_day, 60) % 60,
        second_of_day % 60,
        when(micros > 0, format_string(".%06d", micros)).otherwise(""),
    )
