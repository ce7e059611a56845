"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from duebook.llm.arrays import iter_slices
from duebook.session import default_settings
from duebook.sources.workspace import write_table

BatchFunction = Callable[[Iterator[pa.Array]], Iterator[Sequence]]
"""Takes a task's Arrow batches of one input column and yields the output columns for each batch."""

WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Build a composite key of id and text hash, which identifies a document even if its id is null or duplicated."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a unique column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory and clean up its shuffle files to limit peak disk usage."""
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        return write_table(df)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's duebook location to the workers' PYTHONPATH, in case the package is not installed."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def with_arrow_columns(
    df: DataFrame, input_col: Column, batch_func: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``input_col`` by an Arrow UDF. No other column leaves the JVM."""
    add_package_to_worker_path(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = temp_column_name()
    result_df = df.select(
        "*", arrow_udf(compute, result_type)(input_col).alias(result_col)
    ).drop(*result_type.names)
    # The generator blocks predicate pushdown, so a later filter on a new column does not evaluate the UDF twice.
    return result_df.select("*", inline(array(result_col))).drop(result_col)


def with_arrow_text_columns(
    df: DataFrame, batch_func: BatchFunction, schema: str, column: str = "text"
) -> DataFrame:
    """Like :func:`with_arrow_columns` for a text column, passed to ``batch_func`` in small slices with nulls as empty."""
    return with_arrow_columns(
        df,
        text_or_empty(column),
        lambda batches: batch_func(iter_slices(batches)),
        schema,
    )


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results_df`` to the documents and add the columns returned by ``build_columns``.

    ``results_df`` must have at most one row per ``key`` (see :func:`row_key`). ``build_columns`` receives a struct
    of the matching row's other columns, or null if there is no match.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed_df = results_df.select(
        col("key").alias(key_col),
        struct(*results_df.drop("key").columns).alias(result_col),
    )
    # Materialising the right side leaves no partitioning to preserve, so AQE can split skewed keys. It is never
    # broadcast, because its size on disk does not bound the size of its span arrays. The text is only shuffled if
    # a column used downstream needs it.
    joined_df = docs.select("*", row_key().alias(key_col)).join(
        staged(packed_df).hint("merge"), key_col, "left"
    )
    return joined_df.withColumns(build_columns(col(result_col))).drop(
        key_col, result_col
    )
