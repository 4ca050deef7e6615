"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``date_format`` and ``unix_seconds`` convert these values through the session
time zone, which shifts them around daylight saving transitions. These helpers use only interval
arithmetic, so results are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import TIME

SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Midnight on a Monday that predates all data, so periods of up to a week align with calendar boundaries.
_ORIGIN = datetime(1, 1, 1)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def truncate_to_minute(moment: datetime) -> datetime:
    return moment.replace(second=0, microsecond=0)


def at(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_column(end) - _column(start)).cast("long")


def exact_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to decimal seconds since ``_ORIGIN``, preserving order and microsecond precision."""
    return (_column(timestamp) - at(_ORIGIN)).cast("decimal(20,6)")


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return _column(timestamp) + F.lit(seconds).cast("interval second")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the clock-aligned period of ``period_seconds`` that contains the timestamp."""
    return F.call_function(
        "div", seconds_between(at(_ORIGIN), timestamp), F.lit(period_seconds)
    )


def period_start(period_index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its index from ``period_number``."""
    return plus_seconds(at(_ORIGIN), _column(period_index) * period_seconds)


def floor_to(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the second, minute, hour, day, week or any other period of ``period_seconds``."""
    return period_start(period_number(timestamp, period_seconds), period_seconds)


def date_of(timestamp: Column | str) -> Column:
    return _column(timestamp).cast("date")


def within(timestamp: Column | str, start: datetime, end: datetime) -> Column:
    """Return ``start <= timestamp < end`` in a form that supports Parquet predicate pushdown."""
    return (_column(timestamp) >= at(start)) & (_column(timestamp) < at(end))


def to_wire_time(timestamp: Column | str) -> Column:
    """Format a timestamp in the wire format, ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    return F.concat(
        F.replace(floor_to(timestamp, SECOND).cast("string"), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def from_wire_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ``. Other formats and invalid timestamps return null."""
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast(TIME)
    )
