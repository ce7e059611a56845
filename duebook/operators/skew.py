"""Data skew detection: find hot keys with too many rows for a single task.

Detection only affects how work is distributed, never the result. It therefore runs on a sample in which
a group at the threshold has about 100 rows, which costs a narrow scan and very little shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, spark_partition_id

from duebook.operators.joins import broadcast_if_small

HOT_GROUP_SETTING = "spark.duebook.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 25_000

_SAMPLE_ROWS_AT_THRESHOLD = 100
_GROUP_HASH_COLUMN = "_group_digest"


class HotGroups:
    """The groups in ``df`` that are too large for a single task, at any data volume. Falsy if there are none.

    If the groups grow downstream, pass ``size``: an aggregate giving an upper bound on a group's eventual
    size. It is evaluated on all rows instead of a sample.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], size: Column | None = None
    ) -> None:
        self._digest = _digest(keys)
        threshold, sample_fraction = _get_threshold_and_sample_fraction(df.sparkSession)
        if size is None:
            df = df.sample(sample_fraction, seed=0)
            size = count("*") / sample_fraction
        group_sizes = df.groupBy(self._digest.alias(_GROUP_HASH_COLUMN)).agg(
            size.alias("size")
        )
        self._hot = group_sizes.filter(col("size") > threshold).select(
            _GROUP_HASH_COLUMN
        )
        self._found = not self._hot.isEmpty()

    def __bool__(self) -> bool:
        return self._found

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row belongs to a hot group."""
        joined = df.join(self._listed, self._digest == col(_GROUP_HASH_COLUMN), "left")
        return joined.withColumn(flag_column, isnotnull(_GROUP_HASH_COLUMN)).drop(
            _GROUP_HASH_COLUMN
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (rows in normal groups, rows in hot groups)."""
        join_condition = self._digest == col(_GROUP_HASH_COLUMN)
        return df.join(self._listed, join_condition, "left_anti"), df.join(
            self._listed, join_condition, "left_semi"
        )

    @cached_property
    def _listed(self) -> DataFrame:
        return broadcast_if_small(self._hot)


def find_skewed_tables(join_keys: Mapping[str, DataFrame]) -> set[str]:
    """Return the names of tables with a skewed join key, in one job. Each DataFrame holds only its key columns."""
    threshold, sample_fraction = _get_threshold_and_sample_fraction(
        next(iter(join_keys.values())).sparkSession
    )
    samples = (
        keys_df.sample(sample_fraction, seed=0).select(
            lit(name).alias("name"), _digest(keys_df.columns).alias(_GROUP_HASH_COLUMN)
        )
        for name, keys_df in join_keys.items()
    )
    key_counts = (
        reduce(DataFrame.union, samples).groupBy("name", _GROUP_HASH_COLUMN).count()
    )
    return {
        row.name
        for row in key_counts.filter(col("count") / sample_fraction > threshold)
        .select("name")
        .distinct()
        .collect()
    }


def sort_with_salt(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Sort by ``columns``, salting with the input partition ID so that ties can be spread across tasks."""
    return df.orderBy(*columns, spark_partition_id())


def _get_threshold_and_sample_fraction(spark: SparkSession) -> tuple[int, float]:
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    return threshold, _SAMPLE_ROWS_AT_THRESHOLD / max(
        threshold, _SAMPLE_ROWS_AT_THRESHOLD
    )


def _digest(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(f'`{key}`' for key in keys)})")
