"""Conversions between UTC timestamps, dates and epoch milliseconds.

Conversions use epoch arithmetic instead of casts, so results are in UTC regardless of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    map_from_arrays,
    timestamp_millis,
    try_element_at,
    unix_date,
    unix_millis,
    when,
)

from crosstide.functions.numbers import floor_div, floor_to

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EXCHANGE_TIMEFRAMES = ("1m", "1h", "1d")

_UNIT_MS = {"m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
)


def from_epoch_ms(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_millis(ms)


def to_epoch_ms(iso: Column) -> Column:
    """Parse an ISO-8601 string with ``Z`` or an offset to epoch milliseconds, rounded down. Other input yields null."""
    return when(
        iso.rlike(_ISO_TIMESTAMP_PATTERN), unix_millis(iso.try_cast("timestamp"))
    )


def as_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_millis(ts), DAY_MS).cast("int"))


def as_timestamp(day: Column | str) -> Column:
    """Convert a date to a timestamp at the start of that day in UTC."""
    return timestamp_millis(unix_date(day).cast("long") * DAY_MS)


def format_date(name: str) -> Column:
    """Format a date column as a ``YYYY-MM-DD`` string."""
    return col(name).cast("string")


def bar_length_ms(timeframe: str) -> int:
    """Parse a minute, hour or day timeframe, such as ``15m``, ``4h`` or ``1d``, to a bar length in milliseconds."""
    match = re.fullmatch(r"([1-9]\d*)([mhd])", timeframe)
    if match is None:
        raise ValueError(
            f"a timeframe is a number followed by m, h or d, got {timeframe!r}"
        )
    return int(match[1]) * _UNIT_MS[match[2]]


def timeframe_ms(
    timeframe: Column | str, supported: Iterable[str] = EXCHANGE_TIMEFRAMES
) -> Column:
    """Map a timeframe column to its bar length in milliseconds, or null if the timeframe is not in ``supported``."""
    lengths = {name: bar_length_ms(name) for name in supported}
    length_map = map_from_arrays(lit(list(lengths)), lit(list(lengths.values())))
    return try_element_at(length_map, timeframe).cast("long")


def bar_start(ts: Column | str, length_ms: Column | int) -> Column:
    """Return the start of the bar containing ``ts``. A timestamp on a boundary belongs to the later bar."""
    return timestamp_millis(floor_to(unix_millis(ts), length_ms))
