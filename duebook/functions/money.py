"""Exact decimal arithmetic for money: rounding, null-safe sums and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, lit, try_divide, when

from duebook.functions.columns import ColumnOrName, as_column

CENTS_TYPE = "decimal(19,2)"
CENTS_SUM_TYPE = "decimal(38,2)"
MONEY_SUM_TYPE = "decimal(38,4)"


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to cents, half away from zero."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amount over rows matching ``where``, without rounding to cents; 0 if no rows match."""
    return _sum_or_zero(amount, where).cast(MONEY_SUM_TYPE)


def sum_cents(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Like :func:`sum_money`, for amounts that are already rounded to cents."""
    return _sum_or_zero(amount, where).cast(CENTS_SUM_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def money_text(amount: ColumnOrName) -> Column:
    """Format the amount like ``-1,234.50``; null if it is not numeric. The cast rounds half away from zero."""
    return format_number(as_column(amount).try_cast(CENTS_SUM_TYPE), 2)


def _sum_or_zero(amount: ColumnOrName, where: Column | None) -> Column:
    return null_to_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )
