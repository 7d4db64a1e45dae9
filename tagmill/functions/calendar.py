"""UTC timestamp arithmetic, independent of the session time zone.

Durations are integer microseconds.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagmill.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_epoch_micros(dt: datetime) -> int:
    """Convert to epoch microseconds. Naive datetimes are machine-dependent and are rejected."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} needs a time zone")
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_epoch_micros(dt)))


def period_number(timestamp: Column | str, period_length: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_length)


def period_start(timestamp: Column | str, period_length: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.timestamp_micros(period_number(timestamp, period_length) * period_length)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_iso_timestamp(timestamp: Column | str, precision: int) -> Column:
    """Format a timestamp as an ISO-8601 UTC string with one to six fractional-second digits."""
    micros = F.unix_micros(timestamp)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    truncated = F.timestamp_add("SECOND", floor_div(micros, SECOND), epoch).cast(
        "string"
    )
    fraction = floor_div(F.pmod(micros, F.lit(SECOND)), 10 ** (6 - precision))
    return F.concat(
        F.replace(truncated, F.lit(" "), F.lit("T")),
        F.lit("."),
        F.lpad(fraction.cast("string"), precision, "0"),
        F.lit("Z"),
    )
