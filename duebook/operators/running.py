"""Skew-tolerant window functions: row numbers, running totals, forward fill, lag and lead.

A standard window function sorts each group in a single task, which stalls the job when one customer accounts
for a third of the ledger. :func:`add_window_columns` checks group sizes first. Non-skewed groups use a standard
window. Hot groups are range-partitioned into ordered slices that are processed in parallel, and each slice's
results are then combined with a carry value from the other slices. Both paths produce the same result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from duebook.functions.columns import ColumnOrName, as_column
from duebook.operators.joins import broadcast_if_small, join_nulls_equal
from duebook.operators.skew import HotGroups
from duebook.sources.workspace import checkpoint

_SLICES_PER_PARTITION = 4
_SLICE = "_slice"
_PLACE = "_place"
_IS_HOT = "_is_hot"


class WindowFunction(ABC):
    """Base class for window functions that can be evaluated over a whole group or slice by slice."""

    def __init__(self, value: ColumnOrName) -> None:
        self.value = as_column(value)

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over a single window."""

    @abstractmethod
    def of_slice(self) -> Column:
        """Return the partial aggregate that summarizes a slice for use by other slices."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry value from the summaries of the other slices in its group."""

    @abstractmethod
    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        """Combine the slice-local result with the carry value to get the result over the whole group."""


class Total(WindowFunction):
    """Running sum of non-null values through the current row; null until the first non-null value."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(window, 0))

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_frame(slice_window, -1))

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        local_sum = self.over(window)
        return coalesce(local_sum + carry, local_sum, carry)


class RowNumber(Total):
    """The 1-based row number within the group."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class Latest(WindowFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_cumulative_frame(window, 0))

    def of_slice(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(_PLACE)))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_cumulative_frame(slice_window, -1))

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        return coalesce(self.over(window), carry)


class Previous(WindowFunction):
    """The value from the previous row; null for the first row in a group."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def of_slice(self) -> Column:
        return max_by(self.value, _PLACE)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        return when(lag(_PLACE).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


class Following(WindowFunction):
    """The value from the next row; null for the last row in a group."""

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def of_slice(self) -> Column:
        return min_by(self.value, _PLACE)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def resumed(self, window: WindowSpec, carry: Column) -> Column:
        return when(lead(_PLACE).over(window).isNull(), carry).otherwise(
            self.over(window)
        )


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, WindowFunction],
    hot_groups: HotGroups | Literal[False] | None = None,
) -> DataFrame:
    """Add a column for each window function in ``values``, partitioned by ``keys`` and ordered by ``order_by``.

    Null keys are grouped together, and tied rows get consecutive positions. If ``hot_groups`` is omitted, skew
    is detected from ``df``, which costs an extra scan. Pass ``False`` if the data is known not to be skewed.
    """
    hot_groups = HotGroups(df, keys) if hot_groups is None else hot_groups
    if not hot_groups:
        return _apply_single_window(df, keys, order_by, values)
    checkpointed = checkpoint(
        hot_groups.mark(df, _IS_HOT).withColumn(_PLACE, monotonically_increasing_id())
    )
    non_skewed = _apply_single_window(
        checkpointed.filter(~col(_IS_HOT)).drop(_PLACE, _IS_HOT), keys, order_by, values
    )
    skewed = _apply_sliced_window(checkpointed.filter(_IS_HOT), keys, order_by, values)
    return non_skewed.unionByName(
        skewed.select(*(col(f.name).cast(f.dataType) for f in non_skewed.schema))
    )


def _apply_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: func.over(window) for name, func in values.items()})


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, WindowFunction],
) -> DataFrame:
    num_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Break ties with the checkpointed row ID so that even a group of identical rows can be split.
    sort_keys = [*keys, *order_by, _PLACE]
    sorted_df = df.repartitionByRange(num_slices, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are randomly sampled. Checkpoint so that both consumers and any retries see the same slices.
    sliced = checkpoint(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )

    carry_funcs = {f"_carry_{name}": func for name, func in values.items()}
    summaries = sliced.groupBy(*keys, _SLICE).agg(
        *(func.of_slice().alias(name) for name, func in carry_funcs.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carries = summaries.withColumns(
        {
            name: func.carried(col(name), slice_window)
            for name, func in carry_funcs.items()
        }
    )

    with_carries = join_nulls_equal(
        sliced, broadcast_if_small(carries), [*keys, _SLICE]
    )
    row_window = Window.partitionBy(*keys, _SLICE).orderBy(_PLACE)
    return with_carries.withColumns(
        {
            name: func.resumed(row_window, col(f"_carry_{name}"))
            for name, func in values.items()
        }
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
