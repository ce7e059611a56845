"""Tests that window columns and medians match a pure-Python reference, with and without splitting hot groups."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import collect_list, desc, lit, spark_partition_id

from duebook.operators.medians import compute_lower_median
from duebook.operators.running import (
    Following,
    Latest,
    RowNumber,
    Previous,
    Total,
    add_window_columns,
)
from duebook.operators.skew import HOT_GROUP_SETTING, HotGroups
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(7)
    values_by_key = defaultdict(list)
    for _ in range(600):
        key = rng.choice(["hot", "hot", None, f"small {rng.randrange(60)}"])
        values_by_key[key].append(rng.choice([None, None, rng.randint(-9, 9)]))
    values_by_key["sparse"] = [None] * 90 + [4] + [None] * 90
    return values_by_key


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (key, -i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    random.Random(8).shuffle(records)
    return spark.createDataFrame(records, "key string, time int, value int")


@pytest.mark.parametrize(
    "hot_rows", [0, 50, 10_000], ids=["all sliced", "some sliced", "none sliced"]
)
def test_window_columns_match_python_reference(configure, groups, rows, hot_rows):
    configure({HOT_GROUP_SETTING: hot_rows})
    expected = []
    for key, values in groups.items():
        padded = [None, *values, None]
        for i, value in enumerate(values):
            non_null = [x for x in values[: i + 1] if x is not None]
            running_values = (sum(non_null), non_null[-1]) if non_null else (None, None)
            expected.append(
                (key, -i, value, i + 1, *running_values, padded[i], padded[i + 2])
            )
    window_funcs = {
        cls.__name__: cls("value") for cls in (Total, Latest, Previous, Following)
    }
    assert_same_rows(
        add_window_columns(
            rows, ["key"], [desc("time")], {"position": RowNumber(), **window_funcs}
        ).collect(),
        expected,
    )


def test_only_large_groups_are_hot(configure, rows):
    configure({HOT_GROUP_SETTING: 50})
    hot_df = HotGroups(rows, ["key"]).mark(rows, "is_hot").filter("is_hot")
    assert {row.key for row in hot_df.collect()} == {"hot", "sparse", None}


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure(
        {
            HOT_GROUP_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    duplicates_df = spark.range(40_000).select(
        lit("same").alias("key"), lit(0).alias("time")
    )
    numbered_df = add_window_columns(
        duplicates_df, ["key"], ["time"], {"position": RowNumber()}
    )
    partitions = (
        numbered_df.groupBy(spark_partition_id())
        .agg(collect_list("position").alias("positions"))
        .collect()
    )
    assert sorted(
        position for partition in partitions for position in partition.positions
    ) == list(range(1, 40_001))
    assert max(len(partition.positions) for partition in partitions) < 40_000 / 3


@pytest.mark.parametrize("hot_rows", [5, 10_000], ids=["sliced", "not sliced"])
def test_lower_median(configure, groups, rows, hot_rows):
    configure({HOT_GROUP_SETTING: hot_rows})
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
        if key
    }
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in non_null.items()
        if values
    ]
    assert_same_rows(compute_lower_median(rows, "key", "value").collect(), expected)
