"""Publish results as views or catalog tables, and run stored SQL against named tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import as_timestamp
from duebook.sources.paths import SharedPath
from duebook.sources.workspace import resolve_output_folder


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a session-scoped temp view, replacing any existing view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write the DataFrame as Parquet and point the external table ``name`` at it.

    Each version is written to a new folder under ``out``, and the table is updated only after the write completes.
    Readers therefore never see a partial report, and a failed job leaves the previous version in place.
    """
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is taken by a view or a managed table")
    version_path = str(
        SharedPath(spark, resolve_output_folder(spark, out, "published"))
        / f"edition-{uuid4().hex}"
    )
    df.write.parquet(version_path)
    if table_exists and spark.table(name).dtypes == df.dtypes:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :edition",
            {"name": name, "edition": version_path},
        )
        spark.catalog.refreshTable(name)
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.catalog.createTable(
            name, path=version_path, source="parquet", schema=df.schema
        )
    return spark.table(name)


def scan_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run Spark SQL against the given tables, binding its ``:name`` parameters. Raise if the query is invalid.

    The tables are registered as temp views for this query only; the session's original views are then restored.
    """
    sql_args = {
        name: as_timestamp(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    with ExitStack() as stack:
        for name, df in tables.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                stack.callback(spark.table(name).createOrReplaceTempView, name)
            stack.callback(spark.catalog.dropTempView, name)
            df.createOrReplaceTempView(name)
        return spark.sql(sql, sql_args)
