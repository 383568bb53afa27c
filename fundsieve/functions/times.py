"""Date and time arithmetic, independent of the session time zone."""

import calendar
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_second(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch seconds. Source timestamps have no sub-second precision."""
    return F.expr(f"CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)")


def date_key(column: str) -> Column:
    """Convert a date column to a YYYYMMDD integer key."""
    return F.expr(f"year({column}) * 10000L + month({column}) * 100 + day({column})")


def date_to_key(day: date) -> int:
    """Convert a Python date to a YYYYMMDD integer key, matching `date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def month_end(base_date: date, month_offset: int = 0) -> date:
    """Return the last day of the month `month_offset` months after `base_date`."""
    year, month_index = divmod(
        base_date.year * 12 + base_date.month - 1 + month_offset, 12
    )
    return date(year, month_index + 1, calendar.monthrange(year, month_index + 1)[1])


def month_ends(as_of: date, lookback_months: int) -> list[date]:
    """Return the month-end dates on or before `as_of`, starting `lookback_months` months earlier."""
    return [
        end
        for offset in range(-lookback_months, 1)
        if (end := month_end(as_of, offset)) <= as_of
    ]


def add_months(base_date: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    last_day = month_end(base_date, months)
    return last_day.replace(day=min(base_date.day, last_day.day))
