"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def translate_code(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map an integer code to its label using a literal map; null for unknown codes."""
    map_args = [lit(value) for entry in labels.items() for value in entry]
    return try_element_at(
        create_map(*map_args).cast("map<int,string>"), as_column(code)
    )
