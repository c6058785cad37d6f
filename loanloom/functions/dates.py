"""Date arithmetic on DATE columns, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    last_day,
    lit,
    month,
    sequence,
    split,
    trunc,
    when,
    year,
)

from loanloom.config import ReportConfig


def in_period(date_col: str, config: ReportConfig) -> Column:
    """Return whether the date is in the report period. The predicate can be pushed down to Parquet scans."""
    return col(date_col).between(config.first_day, config.last_day)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_end_after(date_col: Column | str, months: Column | int) -> Column:
    """Add ``months`` months to a date and return the last day of the resulting month."""
    return last_day(add_months(date_col, months))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def months_since(end_date: Column | str, start_date: Column | str) -> Column:
    """Count calendar months from ``start_date`` to ``end_date``: 31 January to 1 February is one month."""
    return month_index(end_date) - month_index(start_date)


def date_array(dates: Sequence[date]) -> Column:
    """Build a literal array of dates. Exploding it yields one row per date without a calendar join."""
    return split(lit(",".join(day.isoformat() for day in dates)), ",").cast(
        "array<date>"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal without a time zone, matching the warehouse's timestamp type."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def ascending_sequence(start: Column, stop: Column) -> Column:
    """Return the integers or dates from ``start`` to ``stop`` inclusive, or null if ``stop < start``."""
    return when(start <= stop, sequence(start, stop))
