"""Read the ledger tables. A failed read always raises rather than returning empty data."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.sources.file_columns import (
    STRICT_READ_OPTIONS,
    require_columns,
    require_columns_in_files,
)
from duebook.sources.schemas import SCHEMAS, get_padded_columns

CATALOG_PREFIX = "catalog:"

Tables = Mapping[str, DataFrame]
"""Ledger tables by name, with trimmed key and code columns."""


def conform_to_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types, raising if any are missing."""
    require_columns(df.columns, schema.names, table)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def scan_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a full table using its declared schema.

    ``location`` is a folder of ``<table>.parquet`` files or directories, or ``catalog:<database>`` for
    catalog tables and views. The columns of every file are validated first, because a reader with an explicit
    schema would treat an empty folder as an empty table and fill a missing column with nulls.
    """
    schema = SCHEMAS[table]
    if location.startswith(CATALOG_PREFIX):
        database = location.removeprefix(CATALOG_PREFIX)
        return conform_to_schema(
            spark.table(f"{database}.{table}" if database else table), table, schema
        )
    path = f"{location}/{table}.parquet"
    require_columns_in_files(spark, path, schema)
    return spark.read.schema(schema).options(**STRICT_READ_OPTIONS).parquet(path)


def normalize_keys(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces from the given columns, by default all key and code columns."""
    padded_columns = get_padded_columns(df.schema) if columns is None else columns
    return df.selectExpr(
        *(
            f"trim(`{name}`) AS `{name}`" if name in padded_columns else f"`{name}`"
            for name in df.columns
        )
    )


class Ledger(Tables):
    """The ledger tables at a location, each loaded lazily on first access.

    ``ledger[name]`` trims key and code columns; ``ledger.raw(name)`` returns the table as stored.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._raw: dict[str, DataFrame] = {}
        self._trimmed: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return the table as stored, without trimming."""
        if table not in self._raw:
            self._raw[table] = scan_table(self._spark, self._location, table)
        return self._raw[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._trimmed:
            self._trimmed[table] = normalize_keys(
                self.raw(table), get_padded_columns(SCHEMAS[table])
            )
        return self._trimmed[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
