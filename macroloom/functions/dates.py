"""Date and time arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    rint,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_HOUR = 3_600_000_000


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, which the library uses as the month key."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_from_number(number: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), number.cast("int") - 1970 * 12)


def hours_since_epoch(timestamp: Column | str) -> Column:
    """Return the number of whole hours from 1970-01-01 UTC to `timestamp`."""
    micros = unix_micros(timestamp)
    return rint((micros - pmod(micros, MICROS_PER_HOUR)) / MICROS_PER_HOUR).cast("long")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour in UTC."""
    return timestamp_micros(hours_since_epoch(timestamp) * MICROS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(hours_since_epoch(timestamp) / 24).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR
