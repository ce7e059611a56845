"""Versioned Parquet tables. Each write commits a new directory, so a failed job never leaves a partial table.

Each table supports one writer at a time. Obsolete version directories are never deleted
here; ``superseded`` lists them for external cleanup.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from duebook.operators.joins import join_nulls_equal
from duebook.sources.paths import SharedPath

_SNAPSHOT = "whole"
_DELTA = "changes"
_VERSION_COLUMN = "_version"
_DELETED_COLUMN = "_deleted"
_PARTITION_COLUMN = "key_partition"


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key, with null-safe key matching.

    A merge writes only its input rows as a delta, so its cost scales with the batch rather than the table.
    After ``compact_after`` merges the table is compacted into a new snapshot to keep reads cheap. Snapshots
    are hash-partitioned on the first key column, so a lookup of a few keys reads only their partitions.
    A table that is only ever overwritten with ``replace`` needs no key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 32,
    ) -> None:
        self.key = list(key)
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any version of the table has been committed."""
        return bool(self._root.names())

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``among``, a DataFrame of the leading key columns."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self._root}")
        snapshot_path, *delta_paths = (
            str(self._root / name) for name in self._current()
        )
        schema, num_partitions = self._layout()
        snapshot_df = self._spark.read.schema(
            StructType(list(schema)).add(_PARTITION_COLUMN, "integer")
        ).parquet(snapshot_path)
        if among is not None:
            partition_rows = (
                among.select(self._partition(num_partitions)).distinct().collect()
            )
            snapshot_df = snapshot_df.filter(
                f"{_PARTITION_COLUMN} IN ({', '.join(['NULL', *(str(row[0]) for row in partition_rows)])})"
            )
        snapshot_df = _filter_by_keys(snapshot_df.drop(_PARTITION_COLUMN), among)
        if not delta_paths:
            return snapshot_df
        delta_schema = (
            StructType(list(schema))
            .add(_DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        delta_df = _filter_by_keys(
            self._spark.read.schema(delta_schema).parquet(*delta_paths), among
        )
        latest_df = delta_df.groupBy(self.key).agg(
            max_by(
                struct(*snapshot_df.columns, _DELETED_COLUMN), _VERSION_COLUMN
            ).alias("_row")
        )
        unchanged_df = join_nulls_equal(
            snapshot_df, delta_df.select(self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.select("_row.*")
            .filter(~col(_DELETED_COLUMN))
            .drop(_DELETED_COLUMN)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of ``df``, using the session's number of shuffle partitions."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.write
        if self.key:
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, self._partition(num_partitions)
            ).hint("rebalance", _PARTITION_COLUMN)
            writer = partitioned_df.write.partitionBy(_PARTITION_COLUMN)
        target_path = self._root / f"{self._next():08d}-{_SNAPSHOT}"
        staging_path = target_path.draft()
        writer.parquet(str(staging_path))
        (staging_path / "_layout").create(
            json.dumps({"schema": df.schema.jsonValue(), "partitions": num_partitions})
        )
        staging_path.move_to(target_path)

    def merge(self, df: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``delete`` is true delete their key instead."""
        if not self.key:
            raise ValueError(f"the table at {self._root} has no key to merge by")
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        if not self.exists():
            self.replace(df.filter(~is_deleted))
            return
        cast_columns = (
            col(field.name).cast(field.dataType) for field in self._layout()[0]
        )
        delta_df = df.select(
            *cast_columns,
            is_deleted.alias(_DELETED_COLUMN),
            lit(self._next()).alias(_VERSION_COLUMN),
        )
        (self._root / f"{self._next():08d}-{_DELTA}").write_once(
            delta_df.write.format("parquet")
        )
        if len(self._current()) > self._compact_after:
            self.replace(self.read())

    def replace_groups(self, group_keys_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the given groups with ``df``, writing only the inserted, updated and deleted rows."""
        if not self.exists():
            self.replace(df)
            return
        existing_df = self.read(among=group_keys_df).withColumn(
            _DELETED_COLUMN, lit(True)
        )
        combined_df = existing_df.unionByName(
            df.withColumn(_DELETED_COLUMN, lit(False))
        )
        row_struct = struct(_DELETED_COLUMN, struct(*df.columns).alias("values"))
        comparison_df = combined_df.groupBy(self.key).agg(
            F.min(row_struct).alias("new"),
            F.max(row_struct).alias("old"),
            count("*").alias("rows"),
        )
        changed_df = comparison_df.filter(
            (col("rows") == 1) | (col("new.values") != col("old.values"))
        )
        self.merge(
            changed_df.select("new.values.*", f"new.{_DELETED_COLUMN}"),
            delete=col(_DELETED_COLUMN),
        )

    def superseded(self) -> list[str]:
        """List the obsolete version directories that reads no longer need."""
        active_versions = self._current()
        return [
            str(self._root / name)
            for name in self._root.names()
            if name not in active_versions
        ]

    def _current(self) -> list[str]:
        names = self._root.names()
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith(_SNAPSHOT)),
                default=0,
            ) :
        ]

    def _next(self) -> int:
        return _get_next_version(self._root)

    def _layout(self) -> tuple[StructType, int]:
        layout = json.loads((self._root / self._current()[0] / "_layout").read_text())
        return StructType.fromJson(layout["schema"]), layout["partitions"]

    def _partition(self, num_partitions: int) -> Column:
        return expr(f"int(pmod(xxhash64(string(`{self.key[0]}`)), {num_partitions}))")


class DailyTable:
    """A date-partitioned table in which rewriting a day overwrites only that day's partition."""

    def __init__(self, spark: SparkSession, path: str, day_column: str) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._day_column = day_column

    def days(self) -> set[date]:
        """Return the days that have been written, including those with no rows."""
        return set(self._load_by_day())

    def store(self, df: DataFrame, days: Sequence[date]) -> None:
        """Atomically overwrite the partitions for ``days`` with ``df``. If the job fails, none of them change.

        The rows are not shuffled: each task writes one file for every day in its data.
        """
        version_path = self._root / f"{_get_next_version(self._root):08d}-days"
        staging_path = version_path.draft()
        df.write.partitionBy(self._day_column).parquet(str(staging_path))
        (staging_path / "_days").create(" ".join(day.isoformat() for day in days))
        (staging_path / "_schema").create(df.schema.toDDL())
        staging_path.move_to(version_path)

    def read(self) -> DataFrame:
        """Read the latest version of every day's partition."""
        version_by_day = self._load_by_day()
        if not version_by_day:
            raise FileNotFoundError(f"no day has been stored at {self._root}")
        version_dfs = []
        for name in sorted(set(version_by_day.values())):
            version_path = self._root / name
            df = self._spark.read.schema(
                (version_path / "_schema").read_text()
            ).parquet(str(version_path))
            version_dfs.append(
                df.filter(
                    col(self._day_column).isin(
                        [
                            day
                            for day, version in version_by_day.items()
                            if version == name
                        ]
                    )
                )
            )
        return reduce(DataFrame.unionByName, version_dfs)

    def superseded(self) -> list[str]:
        """List the obsolete version directories that reads no longer need."""
        active_versions = set(self._load_by_day().values())
        return [
            str(self._root / name)
            for name in self._root.names()
            if name not in active_versions
        ]

    def _load_by_day(self) -> dict[date, str]:
        return {
            date.fromisoformat(day): name
            for name in self._root.names()
            for day in (self._root / name / "_days").read_text().split()
        }


def _get_next_version(root: SharedPath) -> int:
    return 1 + max((int(name.partition("-")[0]) for name in root.names()), default=0)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    return (
        df
        if keys_df is None
        else join_nulls_equal(df, keys_df, keys_df.columns, "left_semi")
    )
