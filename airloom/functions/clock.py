"""UTC date and time helpers, based on epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def epoch_day(ts: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(F.unix_seconds(ts) / 86_400).cast("int")


def micros_of_day(ts: Column | str) -> Column:
    """Return the number of microseconds since midnight UTC."""
    return F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (micros_of_day(ts) / HOUR_MICROS).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + hours * HOUR_MICROS)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def utc_text(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds if nonzero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
