"""Exact, skew-tolerant medians per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from duebook.operators.joins import lookup
from duebook.operators.running import Total, add_window_columns
from duebook.operators.skew import HotGroups


def compute_lower_median(
    df: DataFrame, key: str, value_col: str, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Return the group ``size`` and lower ``median`` (the value at rank ceil(size / 2)) per non-null ``key``.

    Spark's built-in exact median holds all distinct values of a group in one task's memory. This uses a
    cumulative sum of value counts instead, so a hot group is spread across tasks. Null values are ignored.
    """
    non_null = df.filter(isnotnull(value_col))
    sizes = non_null.groupBy(key).agg(count("*").alias("size"))
    value_counts = non_null.groupBy(key, value_col).agg(count("*").alias("copies"))
    ranked = add_window_columns(
        value_counts, [key], [value_col], {"through": Total("copies")}, hot_groups
    )
    is_median = "2 * through >= size AND 2 * (through - copies) < size"
    return (
        lookup(ranked, sizes, key, "inner")
        .filter(is_median)
        .select(key, "size", col(value_col).alias("median"))
    )
