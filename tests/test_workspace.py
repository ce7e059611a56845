"""Test the lifecycle and cleanup of scratch tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from duebook.sources.workspace import scratch_scope, write_table


def get_table_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_tables(spark, out):
    before_df = write_table(spark.range(3))
    with scratch_scope():
        outer_df = write_table(before_df)
        with scratch_scope():
            inner_dir = get_table_dir(write_table(outer_df))
        assert not inner_dir.exists()
        outer_df.write.parquet(out)
        last_table_dir = get_table_dir(write_table(outer_df))
    after_df = write_table(before_df)
    assert not get_table_dir(outer_df).exists() and not last_table_dir.exists()
    assert [df.count() for df in (before_df, after_df, spark.read.parquet(out))] == [
        3,
        3,
        3,
    ]


def test_scope_deletes_tables_on_exception(spark):
    with pytest.raises(InterruptedError), scratch_scope():
        table_dir = get_table_dir(write_table(spark.range(3)))
        raise InterruptedError
    assert not table_dir.exists()


def test_reading_deleted_table_raises_despite_ignore_missing_files(spark, configure):
    configure({"spark.sql.files.ignoreMissingFiles": "true"})
    with scratch_scope():
        df = write_table(spark.range(3))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()
