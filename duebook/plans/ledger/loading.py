"""Load raw extracts into clean tables and maintain the latest version of each document."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.money import sum_money
from duebook.functions.text import empty_to_null
from duebook.operators.joins import broadcast_if_small
from duebook.operators.running import Following, RowNumber, Previous, add_window_columns
from duebook.operators.skew import HotGroups
from duebook.session import run_in_parallel
from duebook.sources.ledger import Ledger, normalize_keys
from duebook.sources.schemas import SCHEMAS
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import checkpoint, resolve_output_folder

LINE_KEY = ["doc_no", "line_no"]
LOADED = "loaded"

# Versions of a document line are ordered by these columns, nulls first; the greatest is the latest.
VERSION_ORDER = [
    "updated_at",
    "doc_status",
    "doc_total",
    "due_date",
    "company_no",
    "acct_no",
    "invoice_no",
]


class RequiredColumns(NamedTuple):
    """The columns that must be populated for a row to be valid."""

    key: str
    date: str
    amount: str


REQUIRED_COLUMNS = {
    "ar_documents": RequiredColumns("doc_no", "inv_date", "doc_total"),
    "payments": RequiredColumns("pay_doc_no", "period_date", "amount"),
    "check_lines": RequiredColumns("pay_doc_no", "applied_at", "amount"),
    "credits": RequiredColumns("doc_no", "doc_date", "doc_total"),
    "refunds": RequiredColumns("doc_no", "doc_date", "doc_total"),
}


def ledger_load_validate(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Load the extracts into ``out/clean``, write invalid rows to ``out/quarantine``, and return control totals.

    Totals are computed from the written data. The load is idempotent: a rerun overwrites the tables.
    """
    ledger = Ledger(spark, source)
    folder = resolve_output_folder(spark, out, "ledger-load")
    extracts = {table: ledger.raw(table) for table in REQUIRED_COLUMNS}
    written = run_in_parallel(
        spark, lambda table: _load_table(extracts[table], table, folder), extracts
    )
    return (
        reduce(DataFrame.unionByName, written)
        .groupBy("source_table", "outcome")
        .agg(
            count("*").alias("row_count"),
            count_distinct("document").alias("documents"),
            sum_money("amount").alias("amount_total"),
        )
    )


def _load_table(extract: DataFrame, table: str, folder: str) -> DataFrame:
    key, date, amount = REQUIRED_COLUMNS[table]
    doc_key = empty_to_null(trim(key))
    error = (
        when(doc_key.isNull(), "no_key")
        .when(isnull(date), "no_date")
        .when(isnull(amount), "no_amount")
    )
    clean_table = KeyedTable(extract.sparkSession, f"{folder}/clean/{table}")
    quarantine_table = KeyedTable(extract.sparkSession, f"{folder}/quarantine/{table}")
    clean_table.replace(normalize_keys(extract.filter(error.isNull())))
    quarantine_table.replace(
        extract.withColumn("outcome", error).filter(all_not_null("outcome"))
    )
    written = (
        clean_table.read()
        .withColumn("outcome", lit(LOADED))
        .unionByName(quarantine_table.read())
    )
    return written.select(
        lit(table).alias("source_table"),
        "outcome",
        doc_key.alias("document"),
        col(amount).alias("amount"),
    )


class CurrentDocumentsTable:
    """A stored table with the latest version of every document line.

    An older version never overwrites a newer one, so late, duplicate and out-of-order batches are safe.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._lines = KeyedTable(spark, f"{folder}/current", LINE_KEY)
        self._keyless = KeyedTable(
            spark, f"{folder}/keyless", SCHEMAS["ar_documents"].names
        )

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch of raw document rows, quarantining those with a null document or line number."""
        self._keyless.merge(batch.filter(~all_not_null(*LINE_KEY)).distinct())
        version = struct(*VERSION_ORDER)
        updates = (
            normalize_keys(batch)
            .filter(all_not_null(*LINE_KEY))
            .groupBy(LINE_KEY)
            .agg(F.max(version).alias("offered"))
        )
        if self._lines.exists():
            updates = checkpoint(updates)
            existing_rows = self._lines.read(
                among=broadcast_if_small(updates.select(LINE_KEY))
            )
            existing_versions = existing_rows.select(*LINE_KEY, version.alias("held"))
            updates = updates.join(existing_versions, LINE_KEY, "left").filter(
                "held IS NULL OR offered > held"
            )
        self._lines.merge(updates.select(*LINE_KEY, "offered.*"))

    def read(self) -> DataFrame:
        """Return the latest version of each document line."""
        return self._lines.read()

    def keyless(self) -> DataFrame:
        """Return the distinct rows quarantined for having a null key."""
        return self._keyless.read()


def current_documents_upsert(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Upsert the documents from one extract into the current-documents table at ``out``."""
    return upsert_document_batches(
        spark, [Ledger(spark, source).raw("ar_documents")], out
    )


def upsert_document_batches(
    spark: SparkSession, batches: Iterable[DataFrame], out: str | None = None
) -> DataFrame:
    """Upsert batches of raw document rows sequentially and return the current-documents table."""
    documents = CurrentDocumentsTable(
        spark, resolve_output_folder(spark, out, "current-documents")
    )
    for batch in batches:
        documents.upsert(batch)
    return documents.read()


def document_status_history(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 status history of each document line, with no gaps or overlaps between periods."""
    lines = Ledger(spark, source)["ar_documents"].filter(
        all_not_null(*LINE_KEY, "updated_at")
    )
    hot_groups = HotGroups(lines, LINE_KEY)
    versions = lines.groupBy(*LINE_KEY, col("updated_at").alias("valid_from")).agg(
        F.max("doc_status").alias("doc_status")
    )
    lag_columns = {"version_no": RowNumber(), "status_before": Previous("doc_status")}
    status_changes = add_window_columns(
        versions, LINE_KEY, ["valid_from"], lag_columns, hot_groups
    ).filter("version_no = 1 OR doc_status IS DISTINCT FROM status_before")
    lead_columns = {"period": RowNumber(), "valid_to": Following("valid_from")}
    periods = add_window_columns(
        status_changes, LINE_KEY, ["valid_from"], lead_columns, hot_groups
    )
    history = KeyedTable(spark, resolve_output_folder(spark, out, "status-history"))
    history.replace(
        periods.select(
            *LINE_KEY,
            col("period").cast("int").alias("period_no"),
            *("doc_status", "valid_from", "valid_to"),
            isnull("valid_to").alias("is_current"),
        )
    )
    return history.read()
