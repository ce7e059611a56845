"""Validate that every file in a Parquet table contains all columns in the declared schema.

With an explicit schema, Spark reads a column missing from a file as nulls, which would silently drop those rows
from the reports. This module gives each column a sentinel default that never occurs in ledger data. The reader
fills in the sentinel instead, so executors can distinguish a missing column from null values.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, format_string, raise_error, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from duebook.functions.columns import any_of
from duebook.sources.paths import SharedPath

STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Missing-column sentinels by type. All are outside the range of real data, so footer statistics can rule them out.
_SENTINELS_BY_TYPE = {
    "string": "'\U0010ffff\U0010ffffmissing'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "decimal(19,2)": "-90000000000000000.09BD",
    "decimal(19,4)": "-900000000000000.0009BD",
    "array<decimal(19,4)>": "ARRAY(-900000000000000.0009BD)",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000009'",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], table: str
) -> None:
    """Raise if any required column is missing. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    if missing := [name for name in required_columns if name.lower() not in available]:
        raise MissingColumnsError(f"{table} lacks the columns {missing}")


def require_columns_in_files(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Raise if ``path`` has no data files or any file is missing a column, reporting the offending path.

    Multi-file tables are validated on the executors. String and numeric columns only need footer reads. Spark
    cannot prune on statistics for timestamp_ntz or array columns, so only those columns are scanned.
    """
    files = SharedPath(spark, path).data_files(2)
    if not files:
        raise FileNotFoundError(f"there are no data files at {path}")
    if len(files) == 1:
        require_columns(files[0].parquet_columns(), schema.names, str(files[0]))
        return
    df = (
        spark.read.schema(with_sentinel_defaults(schema))
        .options(**STRICT_READ_OPTIONS)
        .parquet(path)
    )
    unprunable_fields = [
        f
        for f in schema
        if f.dataType == TimestampNTZType() or f.dataType.typeName() == "array"
    ]
    field_groups = filter(
        None, ([f for f in schema if f not in unprunable_fields], unprunable_fields)
    )
    error_dfs = (
        df.filter(any_of(map(_is_missing, fields))).select(
            _format_missing_columns_error(fields)
        )
        for fields in field_groups
    )
    if (
        error_message := reduce(DataFrame.union, error_dfs)
        .agg(F.min("complaint"))
        .first()[0]
    ):
        raise MissingColumnsError(unquote(error_message))


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema that fills columns missing from a file with sentinel values."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)}
            )
            for f in schema
        ]
    )


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Add a check that fails the job or batch on a missing column. Read ``df`` using :func:`with_sentinel_defaults`."""
    fields = list(df.schema)
    has_all_columns = when(
        any_of(map(_is_missing, fields)),
        raise_error(_format_missing_columns_error(fields)),
    ).otherwise(True)
    # Cast to strip the default-value metadata, which would otherwise be persisted by downstream writes.
    return df.filter(has_all_columns).select(
        *(col(f.name).cast(f.dataType).alias(f.name) for f in fields)
    )


def _get_sentinel(field: StructField) -> str:
    return _SENTINELS_BY_TYPE[field.dataType.simpleString()]


def _is_missing(field: StructField) -> Column:
    return expr(f"{field.name} = {_get_sentinel(field)}")


def _format_missing_columns_error(fields: Iterable[StructField]) -> Column:
    missing = concat_ws(
        ", ", *(when(_is_missing(field), field.name) for field in fields)
    )
    return format_string(
        "%s lacks the columns [%s]", "_metadata.file_path", missing
    ).alias("complaint")
