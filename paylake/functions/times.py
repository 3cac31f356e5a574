"""Arithmetic on ``timestamp_ntz`` values that does not depend on the session time zone.

``date_trunc`` and ``unix_micros`` convert to a time-zone-aware timestamp, which shifts times that
fall in a daylight-saving gap. These functions use interval arithmetic instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def floor_time(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp down to the start of its ``period``, such as the minute or the hour."""
    offset_micros = F.pmod(
        micros_between(F.expr(_EPOCH), timestamp), F.lit(to_micros(period))
    )
    return as_column(timestamp) - F.expr(_MICROSECOND) * offset_micros


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def in_lookback(date_col: ColumnOrName, as_of: date, days: int | Column) -> Column:
    """Check whether a date is between ``as_of - days`` and ``as_of``, inclusive."""
    return as_column(date_col).between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
