"""Wall-clock arithmetic on ``timestamp_ntz``, where every day has 24 hours.

Built-ins such as ``date_trunc`` and ``date_format`` convert through the session time zone and
shift times that fall in a DST gap. These helpers use microseconds since the Unix epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    replace,
    substring,
    unix_date,
)

from metercast.functions.numbers import ColumnOrName, as_column, ceil_div, floor_div
from metercast.settings import DAY_START_HOUR

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time: ColumnOrName) -> Column:
    """Convert ``time`` to microseconds since the epoch (1970-01-01 00:00)."""
    return call_function("div", as_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def add_micros(time: ColumnOrName, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to ``time``."""
    return as_column(time) + expr(_MICROSECOND) * duration


def from_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return add_micros(expr(_EPOCH), micros)


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    """Add a whole number of hours to ``time``."""
    return as_column(time) + expr("INTERVAL '1' HOUR") * hours


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (to_micros(end) - to_micros(start)) / HOUR


def to_epoch_hour(time: ColumnOrName) -> Column:
    """Convert ``time`` to whole hours since the epoch."""
    return floor_div(to_micros(time), HOUR)


def from_epoch_hour(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour (see :func:`to_epoch_hour`)."""
    return add_hours(expr(_EPOCH), hour)


def to_epoch_day(time: ColumnOrName) -> Column:
    """Convert ``time`` to whole days since the epoch."""
    return unix_date(as_column(time).cast("date"))


def floor_time(time: ColumnOrName, step: int) -> Column:
    """Round ``time`` down to a multiple of ``step`` microseconds."""
    return from_micros(floor_div(to_micros(time), step) * step)


def ceil_time(time: ColumnOrName, step: int) -> Column:
    """Round ``time`` up to a multiple of ``step`` microseconds."""
    return from_micros(ceil_div(to_micros(time), step) * step)


def is_whole_hour(time: ColumnOrName) -> Column:
    """Check whether ``time`` falls exactly on the hour."""
    return to_micros(time) % HOUR == 0


def forecast_day_start(time: ColumnOrName) -> Column:
    """Return the forecast day start (15:00) such that ``time`` is in (start, start + 24 hours]."""
    offset = DAY_START_HOUR * HOUR
    return from_micros((ceil_div(to_micros(time) - offset, DAY) - 1) * DAY + offset)


def in_time_range(
    time: ColumnOrName, start: Column, end: Column, closed: str = "right"
) -> Column:
    """Check whether ``time`` is in (start, end], or in [start, end] if ``closed`` is ``"both"``."""
    if closed not in ("right", "both"):
        raise ValueError(f"closed must be 'right' or 'both', not {closed!r}")
    time = as_column(time)
    return (time >= start if closed == "both" else time > start) & (time <= end)


def iso_seconds(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-ddTHH:mm:ss``."""
    return replace(substring(as_column(time).cast("string"), 1, 19), lit(" "), lit("T"))
