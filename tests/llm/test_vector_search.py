"""Test vector approximation file (VA-file) search against brute-force scoring."""

from __future__ import annotations

from math import inf, nan
from operator import mul

import numpy as np
import pytest

from duebook.llm.vector_search import build_approximation_file, search, to_fixed_point
from tests.comparison import assert_same_rows
from tests.llm.corpora import table, with_placeholder_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    ("bits", "shard_rows", "k"), [(1, 37, 5), (6, 8192, 5), (8, 3, 400)]
)
def test_search_matches_brute_force(spark, bits, shard_rows, k):
    rng = np.random.default_rng(bits)
    vectors = [
        *rng.integers(-100, 100, (200, 6)).tolist(),
        *rng.integers(-1, 2, (40, 6)).tolist(),
        *[[90] * 6] * 100,
        *([10**9, 10**9, extra] for extra in range(4)),
        *([], [0] * 6, [5], [1] * 3000),
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    queries = rows[::9] + rows[-8:-3]
    valid_rows = rows + rows[:20]
    expected = []
    for query_id, query in dict(queries).items():
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]

    invalid_rows = [
        (None, [99] * 6),
        (900, None),
        (901, [99, None]),
        (902, [2**62, 2**62]),
    ]
    vectors_df = with_placeholder_columns(
        table(spark, valid_rows + invalid_rows, VECTOR_SCHEMA), "score lane"
    )
    index_df = build_approximation_file(vectors_df, bits=bits, shard_rows=shard_rows)
    result_df = search(
        index_df,
        table(spark, queries * 2 + invalid_rows, VECTOR_SCHEMA),
        k=k,
        block_rows=20,
    )
    assert_same_rows(result_df.collect(), expected)


def test_shards_are_filled_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    vectors_df = table(
        spark, [(vec_id, [vec_id, 1]) for vec_id in range(200)], VECTOR_SCHEMA
    ).coalesce(1)
    index_df = build_approximation_file(vectors_df, shard_rows=40)
    assert [len(shard.ids) // 8 for shard in index_df.collect()] == [40] * 5


def test_very_long_vector_does_not_pad_other_vectors(spark):
    rows = [
        *((vec_id, [vec_id % 100, 1]) for vec_id in range(5000)),
        (5000, [100] * 200_000),
    ]
    index_df = build_approximation_file(table(spark, rows, VECTOR_SCHEMA).coalesce(1))
    assert (
        sum(
            len(shard.vectors) + len(shard.marks) + len(shard.cells)
            for shard in index_df.collect()
        )
        < 1_000_000
    )
    result_df = search(
        index_df,
        table(spark, [rows[1], rows[-1]], VECTOR_SCHEMA),
        k=2,
        exclude_own=False,
    )
    expected = [
        (1, 1, 5000, 200),
        (1, 2, 99, 100),
        (5000, 1, 5000, 2_000_000_000),
        (5000, 2, 99, 10_000),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_components_at_integer_width_boundaries(spark):
    values = [
        sign * (2**bits + offset)
        for bits in (7, 15, 31)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    index_df = build_approximation_file(
        table(spark, [(value, [value]) for value in values], VECTOR_SCHEMA),
        shard_rows=1,
    )
    result_df = search(index_df, table(spark, [(0, [3])], VECTOR_SCHEMA), k=len(values))
    expected = [
        (0, rank, value, 3 * value)
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_fixed_point_rounds_down_and_nulls_unrepresentable_values(spark):
    floats_df = table(
        spark,
        [([0.5, -0.001, nan, inf, -inf, 1e30, None],), (None,)],
        "embedding array<float>",
    )
    assert [
        row[0] for row in floats_df.select(to_fixed_point("embedding")).collect()
    ] == [[128, -1, *[None] * 5], None]


def test_handles_empty_input_and_single_vector(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_df = table(spark, [(1, [2])], VECTOR_SCHEMA)
    index_df = build_approximation_file(single_df)
    assert (
        search(build_approximation_file(empty_df), single_df).collect()
        == search(index_df, empty_df).collect()
        == []
    )
    assert search(index_df, single_df).collect() == []
    assert_same_rows(
        search(index_df, single_df, exclude_own=False).collect(), [(1, 1, 1, 4)]
    )
