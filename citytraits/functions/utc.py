"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000


def _periods_since_epoch(timestamp: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    return F.timestamp_seconds(_periods_since_epoch(timestamp, seconds) * seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return period_start(timestamp, HOUR_SECONDS)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(_periods_since_epoch(timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        _periods_since_epoch(timestamp, DAY_SECONDS).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return F.next_day(F.date_sub(day(timestamp), 7), "Monday")


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
