"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ka", "lo", "mi", "ré", "sun", "tor", "ße", "an", "ul"], repeat=3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "ÀB àb Ab aB",
    "𝔘𝔫𝔦 😀 中文 x y\u0085z",
    "nul\x00inside",
    "x" * 5000,
]


def prose(random: Random, words: int, vocabulary: Sequence[str] = VOCABULARY) -> str:
    """Generate a text of ``words`` random words from the vocabulary."""
    return " ".join(random.choices(vocabulary, k=words))


def edited(random: Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of the text with ``num_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[random.randrange(len(words))] = f"new{random.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def with_placeholder_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column holding the literal ``theirs`` for each of the space-separated names."""
    return df.withColumns({name: lit("theirs") for name in column_names.split()})
