"""Deduplication of redelivered rows, however late they arrive, without keeping rows in streaming state."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnull, lit, sha2, to_json, unhex

from duebook.functions.dates import as_date, month_of
from duebook.operators.joins import broadcast_if_small
from duebook.sources.paths import SharedPath
from duebook.sources.workspace import checkpoint

BATCH_COLUMN = "batch"

_DIGEST_COLUMN = "row_digest"
_DAY_COLUMN = "row_day"
_MONTH_COLUMN = "row_month"


class DeduplicationStore:
    """A table of a stream's distinct rows, with the ID of the batch that first delivered each in ``BATCH_COLUMN``.

    Duplicates within a batch are reduced map-side, before the shuffle. The table is partitioned by the month
    of ``time_column`` and sorted by day, and each batch reads only the days that it affects.
    """

    def __init__(self, stream_df: DataFrame, path: str, time_column: str) -> None:
        self._spark = stream_df.sparkSession
        self._root = SharedPath(self._spark, path)
        self._time = time_column
        self._schema = (
            self._filed(stream_df).withColumn(BATCH_COLUMN, lit(0).cast("long")).schema
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> list[date | None]:
        """Idempotently store the batch's previously unseen rows and return all days present in the batch."""
        incoming_df = checkpoint(self._filed(batch_df.distinct()))
        days = [row[0] for row in incoming_df.select(_DAY_COLUMN).distinct().collect()]
        target_path = self._root / f"{BATCH_COLUMN}={batch_id}"
        if not target_path.exists():
            duplicates_df = self._on(days).join(
                broadcast_if_small(incoming_df.select(_DIGEST_COLUMN)),
                _DIGEST_COLUMN,
                "left_semi",
            )
            new_df = incoming_df.join(duplicates_df, _DIGEST_COLUMN, "left_anti").hint(
                "rebalance", _DAY_COLUMN
            )
            target_path.write_once(
                new_df.sortWithinPartitions(_MONTH_COLUMN, _DAY_COLUMN)
                .write.format("parquet")
                .partitionBy(_MONTH_COLUMN)
            )
        return days

    def read(
        self, days: Collection[date | None], margin: timedelta = timedelta()
    ) -> DataFrame:
        """Read the rows for ``days`` and all days within ``margin`` of them. A ``None`` day selects undated rows."""
        margin_days = -(-margin // timedelta(days=1))
        valid_ordinals = range(1, date.max.toordinal() + 1)
        ordinals = {
            day.toordinal() + offset
            for day in days
            if day
            for offset in range(-margin_days, margin_days + 1)
        }
        return self._on(
            {
                *days,
                *(
                    date.fromordinal(ordinal)
                    for ordinal in ordinals
                    if ordinal in valid_ordinals
                ),
            }
        ).drop(_DIGEST_COLUMN, _DAY_COLUMN, _MONTH_COLUMN)

    def _on(self, days: Collection[date | None]) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *([str(self._root)] if self._root.names() else [])
        )
        non_null_days = {day for day in days if day}
        date_filter = _is_in_days(
            _MONTH_COLUMN, {day.replace(day=1) for day in non_null_days}
        ) & _is_in_days(_DAY_COLUMN, non_null_days)
        return df.filter(
            date_filter | isnull(_MONTH_COLUMN) if None in days else date_filter
        )

    def _filed(self, df: DataFrame) -> DataFrame:
        row_json = to_json(array(*(col(name).cast("string") for name in df.columns)))
        metadata_columns = {
            _DIGEST_COLUMN: unhex(sha2(row_json, 256)),
            _DAY_COLUMN: as_date(self._time),
            _MONTH_COLUMN: month_of(self._time),
        }
        return df.withColumns(metadata_columns)


def _is_in_days(column: str, days: Collection[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})" if days else "false")
