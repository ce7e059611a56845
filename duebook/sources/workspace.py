"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.file_columns import STRICT_READ_OPTIONS
from duebook.sources.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that downstream steps can reuse it without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def write_table(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a new scratch table and read it back.

    Unlike a checkpoint, the result has accurate size statistics. Iterative algorithms need these: a join's
    size estimate is the product of its inputs' sizes and would otherwise grow without bound across iterations.
    """
    table = _ScratchTable(df)
    if scope := _scratch_scope.get():
        scope.callback(table.remove)
    return (
        df.sparkSession.read.options(**STRICT_READ_OPTIONS)
        .schema(df.schema)
        .parquet(str(table))
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that the current thread wrote inside the block.

    A DataFrame built in the block may depend on those tables, so run its actions before the block exits.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


class _ScratchTable(SharedPath):
    """A Parquet table at a generated path. The write fails if the path exists, so it contains only ``df``."""

    def __init__(self, df: DataFrame) -> None:
        super().__init__(
            df.sparkSession, resolve_output_folder(df.sparkSession, None, "scratch")
        )
        df.write.parquet(str(self))

    def remove(self) -> None:
        self._files.delete(self._path, True)
