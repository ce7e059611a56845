"""Trace jobs for each stage from the source tables to the overdue list."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import balances, overdue
from duebook.plans.trace.stages import LINE_COLUMNS, TraceOptions, PipelineStages
from duebook.sources import catalog
from duebook.sources.ledger import Ledger

LINES_BY_STATUS_SQL = """
    SELECT company_no, doc_category, doc_status, count(*) AS line_count
    FROM ar_documents
    WHERE inv_date <= :as_of
    GROUP BY ALL
"""


def scan_table(
    spark: SparkSession, source: str, *, table: str = "ar_documents"
) -> DataFrame:
    """Read a raw source table with its declared schema."""
    return Ledger(spark, source).raw(table)


def normalize_keys(
    spark: SparkSession, source: str, *, table: str = "ar_documents"
) -> DataFrame:
    """Read a source table with keys and codes trimmed, as used by the reports."""
    return Ledger(spark, source)[table]


def scan_query(
    spark: SparkSession,
    source: str,
    *,
    sql: str = LINES_BY_STATUS_SQL,
    tables: Sequence[str] = ("ar_documents",),
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Run a Spark SQL query on the normalized tables; the default query counts lines by status."""
    stages = PipelineStages(spark, source, **options)
    return catalog.scan_query(
        spark,
        sql,
        {name: stages.ledger[name] for name in tables},
        {"as_of": stages.as_of},
    )


def publish_view(
    spark: SparkSession,
    source: str,
    *,
    view: str = "open_lines",
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Register the open lines, with their open balance and open amount, as a temporary view."""
    open_amounts_df = PipelineStages(spark, source, **options).owed
    return catalog.publish_view(
        open_amounts_df.select(
            *LINE_COLUMNS, "company_no", "acct_no", "due_date", "open_balance", "oa"
        ),
        view,
    )


def as_of_cutoff(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the payment postings effective as of the cutoff."""
    stages = PipelineStages(spark, source, **options)
    return balances.filter_as_of(stages.ledger["payments"], "period_date", stages.as_of)


def payment_totals(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Sum the payments posted as of the cutoff by document, category and status."""
    stages = PipelineStages(spark, source, **options)
    return balances.payment_totals(stages.ledger["payments"], stages.as_of)


def match_payments(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return every document line with its payment totals, which are null if no posting matches its status."""
    return PipelineStages(spark, source, **options).with_postings.select(
        *LINE_COLUMNS, "posted", "c_posted"
    )


def open_balance(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return every document line, open or not, with its balances after postings."""
    lines_df = balances.open_balance(
        PipelineStages(spark, source, **options).with_postings
    )
    return lines_df.select(
        *LINE_COLUMNS, "doc_total", "c_doc_total", "open_balance", "c_open_balance"
    )


def open_by_currency(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the lines with an open balance in their settlement currency, regardless of date or status."""
    lines_df = balances.filter_open_by_currency(
        balances.open_balance(PipelineStages(spark, source, **options).with_postings)
    )
    return lines_df.select(
        *LINE_COLUMNS, "currency_state", "open_balance", "c_open_balance"
    )


def not_void_as_of(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the lines that were not voided as of the cutoff."""
    stages = PipelineStages(spark, source, **options)
    return balances.exclude_voided_as_of(stages.documents, stages.as_of).select(
        *LINE_COLUMNS, "updated_at"
    )


def match_check_lines(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the check payment totals for each invoice header."""
    stages = PipelineStages(spark, source, **options)
    return balances.join_check_lines(
        stages.ledger["invoice_headers"], stages.ledger["check_lines"], stages.as_of
    )


def applied_totals(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the applied totals per invoice number, which are deducted from each of its open lines."""
    return PipelineStages(spark, source, **options).applied


def open_amount(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open lines with their open amounts (document total minus applied checks)."""
    return PipelineStages(spark, source, **options).owed.select(
        *LINE_COLUMNS, "doc_total", "c_doc_total", "oa", "c_oa"
    )


def minimum_open_amount(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open lines that pass the minimum open amount threshold for reminders."""
    stages = PipelineStages(spark, source, **options)
    return overdue.minimum_open_amount(
        stages.owed, stages.rules.minimum_open_amount
    ).select(*LINE_COLUMNS, "c_oa")


def past_due(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open lines that are past due."""
    stages = PipelineStages(spark, source, **options)
    return overdue.filter_past_due(stages.open_lines, stages.as_of).select(
        *LINE_COLUMNS, "due_date"
    )


def days_overdue(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open lines with their days overdue, which is negative if not yet due."""
    stages = PipelineStages(spark, source, **options)
    return overdue.days_overdue(
        stages.open_lines.select(*LINE_COLUMNS, "due_date"), stages.as_of
    )


def exclude_intercompany(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the lines that have a customer name and are not intercompany."""
    stages = PipelineStages(spark, source, **options)
    return overdue.exclude_intercompany(
        stages.documents, stages.rules.affiliate_patterns
    ).select(*LINE_COLUMNS, "customer_name")


def company_scope(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the lines of companies that are in scope for reminders."""
    stages = PipelineStages(spark, source, **options)
    return overdue.company_scope(
        stages.documents, exclude=stages.rules.excluded_companies
    ).select(*LINE_COLUMNS, "company_no")


def exclude_voided_documents(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open lines whose document is not voided on any other line."""
    stages = PipelineStages(spark, source, **options)
    return overdue.exclude_voided_documents(stages.open_lines, stages.documents).select(
        LINE_COLUMNS
    )


def customer_po(spark: SparkSession, source: str) -> DataFrame:
    """Return the single purchase order shown on reminders for each document."""
    return overdue.customer_po(Ledger(spark, source)["invoice_orders"])


def attach_customer_po(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Join the open lines to their purchase orders, with one row per header matching the invoice number."""
    stages = PipelineStages(spark, source, **options)
    orders_df = overdue.customer_po(stages.ledger["invoice_orders"])
    return overdue.attach_customer_po(
        stages.open_lines, stages.ledger["invoice_headers"], orders_df
    ).select(*LINE_COLUMNS, "customer_po")


def order_by_due_date(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the overdue lines in report order."""
    invoices_df = PipelineStages(spark, source, **options).invoices
    return overdue.order_by_due_date(
        invoices_df.select("customer_name", "due_date", "invoice_no", "c_oa")
    )


def overdue_customers(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the distinct names of customers with overdue invoices."""
    return overdue.get_distinct_customers(
        PipelineStages(spark, source, **options).invoices
    )


def first_customers(spark: SparkSession, source: str, *, count: int = 15) -> DataFrame:
    """Return the first ``count`` customer names as spelled in the ledger, overdue or not."""
    return overdue.get_first_customers(Ledger(spark, source)["ar_documents"], count)
