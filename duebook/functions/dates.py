"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, sequence, trunc, when

from duebook.functions.columns import ColumnOrName, as_column

DateOrColumn = date | ColumnOrName
"""A date or datetime literal, or a column of per-row values."""


def instant_sql(moment: date) -> str:
    """Format a date or datetime as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"


def as_timestamp(moment: DateOrColumn) -> Column:
    """Return ``moment`` as a timestamp column. A date literal is treated as midnight."""
    return expr(instant_sql(moment)) if isinstance(moment, date) else as_column(moment)


def as_date(moment: DateOrColumn) -> Column:
    """Return ``moment`` as a date column."""
    return as_timestamp(moment).cast("date")


def month_of(moment: DateOrColumn) -> Column:
    """Truncate ``moment`` to the first day of its month."""
    return trunc(as_date(moment), "month")


def days_between(start: DateOrColumn, end: DateOrColumn) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(as_date(end), as_date(start))


def month_sequence(start: DateOrColumn, end: DateOrColumn) -> Column:
    """Return the first day of each month from ``start`` to ``end`` inclusive; null if the range is empty."""
    start_month = month_of(start)
    end_month = month_of(end)
    return when(
        start_month <= end_month,
        sequence(start_month, end_month, expr("INTERVAL 1 MONTH")),
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_ends(end: date, num_months: int) -> list[datetime]:
    """Return the last second of each of ``num_months`` consecutive months, ending with the month of ``end``."""
    next_month_starts = (
        month_start(end, 1 - months_ago) for months_ago in reversed(range(num_months))
    )
    return [
        datetime.combine(start, time()) - timedelta(seconds=1)
        for start in next_month_starts
    ]


def weekly_dates(start: date, end: date) -> list[date]:
    """Return dates at seven-day intervals from ``start`` to ``end`` inclusive."""
    return [
        start + timedelta(days=days) for days in range(0, (end - start).days + 1, 7)
    ]
