"""Read and write standard CSV that is compatible with other tools and round-trips without data loss."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from duebook.sources.file_columns import STRICT_READ_OPTIONS

# Multiline CSV files are not splittable across tasks, so keep each file small.
MAX_ROWS_PER_FILE = 500_000

_GLOB_PATTERN = re.compile(r"[*?\[\]{}\\]")
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for standard CSV with a header row. Nulls and empty strings both become empty fields."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read standard CSV, as strings unless a schema is given. Fail on malformed rows or mismatched headers.

    Each file's line separator is detected from its header row, because Spark's auto-detection rewrites line
    breaks inside fields. A folder may therefore contain both LF and CRLF files.
    """
    lines = spark.read.options(**STRICT_READ_OPTIONS, recursiveFileLookup=True).text(
        path, lineSep="\n"
    )
    line_endings = lines.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path",
        struct(monotonically_increasing_id(), col("value").endswith("\r")).alias("end"),
    )
    paths_by_sep: dict[str, list[str]] = {}
    for file_path, (_, is_crlf) in sorted(
        line_endings.groupBy("file_path").agg(F.min("end")).collect()
    ):
        paths_by_sep.setdefault("\r\n" if is_crlf else "\n", []).append(
            _GLOB_PATTERN.sub(r"\\\g<0>", unquote(file_path))
        )
    if len(paths_by_sep) < 2:
        return _create_csv_reader(spark, next(iter(paths_by_sep), "\n")).csv(
            path, schema
        )
    first_df, second_df = (
        _create_csv_reader(spark, sep).option("basePath", path).csv(paths, schema)
        for sep, paths in paths_by_sep.items()
    )
    return first_df.unionByName(second_df)


def read_own_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read unmodified :func:`create_csv_writer` output, skipping the line separator detection in :func:`read_csv`."""
    return _create_csv_reader(spark, "\n").csv(path, schema)


def _create_csv_reader(spark: SparkSession, line_sep: str) -> DataFrameReader:
    strict_options = {**STRICT_READ_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.options(
        **_CSV_OPTIONS, **strict_options, lineSep=line_sep, multiLine=True
    )
