"""Helpers for reading ledger tables as file streams and running queries with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duebook.session import default_settings
from duebook.sources.file_columns import (
    STRICT_READ_OPTIONS,
    fail_on_missing_columns,
    with_sentinel_defaults,
)
from duebook.sources.paths import SharedPath
from duebook.sources.schemas import SCHEMAS

BATCH_SIZE_SETTING = "spark.duebook.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 * 2**30

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Stream the raw rows of ``<source>/<table>.parquet``, which can be a landing directory or a single file.

    A backlog is processed in micro-batches of bounded size. A file with a missing column fails its batch.
    """
    path = SharedPath(spark, f"{source}/{table}.parquet")
    if not path.exists():
        raise FileNotFoundError(f"there is no feed at {path}")
    max_batch_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(
        **STRICT_READ_OPTIONS, maxBytesPerTrigger=max_batch_bytes
    )
    # The file source treats a plain path as a directory, so use a glob, which can also match a single file.
    return fail_on_missing_columns(
        reader.schema(with_sentinel_defaults(SCHEMAS[table])).parquet(
            f"{source}/{{{table}.parquet}}"
        )
    )


def create_update_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Create a checkpointed update-mode writer that passes each micro-batch's changed rows to ``process_batch``."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def create_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch and its ID to ``process_batch``. Interrupted batches are replayed."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def append_batch_idempotently(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table, unless an earlier attempt already wrote this ``batch_id``."""
    target_path = SharedPath(df.sparkSession, f"{path}/batch={batch_id}")
    if not target_path.exists():
        target_path.write_once(df.write.format("parquet"))


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until they have processed all currently available files."""
    queries = []
    try:
        with default_settings(spark, _ROCKSDB_STATE_CONFIG):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
