"""Similarity self-join that finds all string pairs at edit distance 1 or 2 without an all-pairs comparison.

Two such strings share a prefix and a suffix, and the remainder differs only in its first and last
character. Each string is therefore indexed by blocking signatures of the form (prefix, trimmed middle, suffix).
Any two strings with the same signature are a true match, so the join yields results rather than candidates.
A pair's common prefix and suffix must each stop at a branch point, where two strings in the dataset diverge.
A string has few branch points regardless of its length, which keeps the signature count low even when
thousands of names share a suffix.

There are still on the order of a hundred signatures per string, and Spark's size estimates ignore row growth from
``explode``. By default it would generate them in one task and broadcast them, so every join has a strategy hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    least,
    levenshtein,
    when,
    xxhash64,
)

from duebook.operators.joins import lookup
from duebook.sources.workspace import checkpoint

MAX_EDIT_DISTANCE = 2


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Given distinct ``text`` values, return every pair ``text_a`` < ``text_b`` with an edit ``distance`` of 1 or 2."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_texts = texts.select(xxhash64("text").alias("id"), "text")
    repartitioned = keyed_texts.repartition(num_partitions, "id")
    signatures = _build_blocking_signatures(
        checkpoint(
            repartitioned.join(_find_branch_points(repartitioned).hint("merge"), "id")
        )
    )
    id_pairs = signatures.join(
        signatures.withColumnRenamed("id", "other_id").hint("merge"), "signature"
    ).filter("id < other_id")
    text_pairs = (
        id_pairs.select("id", "other_id")
        .distinct()
        .transform(lookup, keyed_texts.hint("merge"), "id", "inner")
        .transform(
            lookup,
            keyed_texts.toDF("other_id", "other").hint("merge"),
            "other_id",
            "inner",
        )
    )
    scored_pairs = text_pairs.select(
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other").alias("distance"),
    )
    return scored_pairs.filter(col("distance") <= MAX_EDIT_DISTANCE)


def _find_branch_points(keyed_texts: DataFrame) -> DataFrame:
    """Return each string's prefix (``starts``) and suffix (``ends``) lengths at which another string diverges."""
    affixes = (
        keyed_texts.selectExpr(
            "id", "stack(2, true, text, false, reverse(text)) AS (forward, walk)"
        )
        .selectExpr("*", "explode(sequence(0, length(walk))) AS taken")
        .selectExpr(
            *("id", "forward", "taken"),
            "xxhash64(forward, left(walk, taken)) AS stem",
            "xxhash64(substring(walk, taken + 1, 1)) AS next",
        )
    )
    branches = (
        affixes.groupBy("stem")
        .agg(F.min("next").alias("low"), F.max("next").alias("high"))
        .filter("low != high")
    )
    is_prefix = col("forward")
    length = col("taken")
    prefix_lengths = collect_set(when(is_prefix, length))
    suffix_lengths = collect_set(when(~is_prefix, length))
    branching_affixes = lookup(
        affixes, branches.select("stem").hint("merge"), "stem", "left_semi"
    )
    return branching_affixes.groupBy("id").agg(
        prefix_lengths.alias("starts"), suffix_lengths.alias("ends")
    )


def _build_blocking_signatures(branch_points: DataFrame) -> DataFrame:
    # When two strings differ only by an insertion, their common suffix starts right after the branch point.
    splits = (
        branch_points.selectExpr("id", "text", "ends", "explode(starts) AS start")
        .withColumn("rest", F.length("text") - col("start"))
        .selectExpr(
            "*", "explode(array_union(ends, array(rest, rest - 1, rest - 2))) AS end"
        )
        .filter("end BETWEEN 0 AND rest")
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (skip_first, skip_last)")
        .withColumn("middle", expr("rest - end - skip_first - skip_last"))
        .filter("middle >= 0")
    )
    hash_args = "start, end, left(text, start), substring(text, start + skip_first + 1, middle), right(text, end)"
    return splits.selectExpr(f"xxhash64({hash_args}) AS signature", "id")
