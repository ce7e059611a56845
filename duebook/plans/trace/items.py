"""Trace jobs for each stage from credits and open invoices to the aging report."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import aging, credits
from duebook.plans.trace.stages import LINE_COLUMNS, TraceOptions, PipelineStages
from duebook.sources.ledger import Ledger

CHANGE_COLUMNS = [*credits.CREDIT_KEY, "seq", "change_date"]


def credit_refunds(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the refund events for each credit line."""
    stages = PipelineStages(spark, source, **options)
    return credits.build_refund_events(stages.issued, stages.ledger["refunds"])


def credit_applications(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the check application events for each credit line, or a change of 0 if no check matches."""
    stages = PipelineStages(spark, source, **options)
    return credits.build_application_events(
        stages.issued, stages.ledger["check_headers"], bool(stages.busy)
    )


def credit_events(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the union of refund and check application events."""
    return PipelineStages(spark, source, **options).events


def credit_changes(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each credit's events aggregated by timestamp."""
    return PipelineStages(spark, source, **options).changes


def credit_event_side(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Label each change with the side of the cutoff it falls on."""
    stages = PipelineStages(spark, source, **options)
    return credits.attach_cutoff_side(stages.changes, stages.as_of)


def credit_running_total(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each change with its sequence number and the running total of credit used."""
    return PipelineStages(spark, source, **options).numbered_changes


def credit_event_balances(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the balances before and after each change."""
    changes_df = PipelineStages(spark, source, **options).numbered_changes
    return credits.attach_event_balances(changes_df).select(
        *CHANGE_COLUMNS, *credits.BALANCE_COLUMNS
    )


def first_change_after(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Rank the changes after the cutoff, earliest first."""
    stages = PipelineStages(spark, source, **options)
    return credits.rank_changes_after_cutoff(stages.history, stages.busy).select(
        *CHANGE_COLUMNS, "rank"
    )


def last_change_through(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Rank the changes up to the cutoff, latest first."""
    stages = PipelineStages(spark, source, **options)
    return credits.rank_changes_through_cutoff(stages.history, stages.busy).select(
        *CHANGE_COLUMNS, "rank"
    )


def ranked_credit_events(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Rank the dated changes separately on each side of the cutoff."""
    stages = PipelineStages(spark, source, **options)
    return credits.rank_credit_events(stages.history, stages.busy).select(
        *CHANGE_COLUMNS, "side", "rank"
    )


def attach_event_ranks(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return all changes with their future and past ranks; unranked changes cannot provide an as-of balance."""
    stages = PipelineStages(spark, source, **options)
    ranked_df = credits.attach_event_ranks(stages.history, stages.busy)
    return ranked_df.select(*CHANGE_COLUMNS, "future_rank", "past_rank")


def credit_row_as_of(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the change that determines each credit's as-of balance, including fully used credits."""
    return credits.select_credit_row_as_of(
        PipelineStages(spark, source, **options).history
    )


def credit_open_balance(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each open credit's rounded balance and the exact before and after balances it is selected from."""
    open_credits_df = credits.compute_credit_open_balance(
        credit_row_as_of(spark, source, **options)
    )
    return open_credits_df.select(
        *CHANGE_COLUMNS, "balance_before", "balance_after", "balance"
    )


def credit_documents(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the document lines under which open credits are reported."""
    stages = PipelineStages(spark, source, **options)
    return aging.get_open_credit_items(stages.ledger, stages.as_of).select(
        aging.ITEM_COLUMNS
    )


def invoice_aging(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open invoice lines with their aging buckets."""
    stages = PipelineStages(spark, source, **options)
    return _add_aging_buckets(
        aging.get_open_invoice_items(stages.ledger, stages.as_of), stages
    )


def credit_aging(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the open credits with their aging buckets."""
    stages = PipelineStages(spark, source, **options)
    return _add_aging_buckets(
        aging.get_open_credit_items(stages.ledger, stages.as_of), stages
    )


def attach_aging(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return invoices and credits with all columns and aging buckets, including immaterial items."""
    stages = PipelineStages(spark, source, **options)
    return aging.attach_aging(stages.items, stages.as_of, stages.rules.age_edges)


def material_balance(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the items that pass the materiality threshold for reporting."""
    return aging.filter_material_items(
        PipelineStages(spark, source, **options).items
    ).select("item_type", *LINE_COLUMNS, "doc_total", "oa")


def intercompany_flag(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the distinct customer names, flagged 1 if they match an affiliate pattern."""
    stages = PipelineStages(spark, source, **options)
    return aging.intercompany_flag(
        stages.documents.select("customer_name").distinct(),
        stages.rules.affiliate_patterns,
    )


def exclude_unshipped(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the document lines, excluding invoices that are missing shipping documents."""
    stages = PipelineStages(spark, source, **options)
    unshipped_df = aging.unshipped_invoices(
        stages.ledger["invoice_headers"], stages.rules.shipping_companies
    )
    return aging.exclude_unshipped(stages.documents, unshipped_df).select(LINE_COLUMNS)


def exclude_void_header(spark: SparkSession, source: str) -> DataFrame:
    """Return each line once per non-void header, or once if it has no header."""
    ledger = Ledger(spark, source)
    lines_df = ledger["ar_documents"].select(LINE_COLUMNS)
    skewed = "headers" in aging.detect_report_hot_keys(ledger)
    return aging.exclude_void_header(
        lines_df, ledger["invoice_headers"], skewed=skewed
    ).select(LINE_COLUMNS)


def attach_all_customer_pos(spark: SparkSession, source: str) -> DataFrame:
    """Return each header once per purchase order; this join fan-out causes duplicate rows in the aging report."""
    ledger = Ledger(spark, source)
    headers_df = ledger["invoice_headers"].select("doc_no", "invoice_no")
    return aging.attach_all_customer_pos(
        headers_df,
        ledger["invoice_orders"],
        "orders" in aging.detect_report_hot_keys(ledger),
    )


def sales_order_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Return each line with the sales order linked to its shipping ticket."""
    ledger = Ledger(spark, source)
    return aging.sales_order_lineage(
        ledger["ar_documents"], ledger["order_documents"]
    ).select(*LINE_COLUMNS, "sales_order_no")


def sales_region(spark: SparkSession, source: str) -> DataFrame:
    """Return each line once per sales region that its sub-account is listed in."""
    ledger = Ledger(spark, source)
    skewed = "listings" in aging.detect_report_hot_keys(ledger)
    with_region_df = aging.sales_region(
        ledger["ar_documents"], ledger["customer_search"], skewed
    )
    return with_region_df.select(*LINE_COLUMNS, "sales_region")


def status_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each line with a human-readable status label."""
    return aging.status_label(
        Ledger(spark, source)["ar_documents"].select(LINE_COLUMNS)
    )


def customer_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each sub-account with the customer key shown in the aging report."""
    return aging.customer_key(
        Ledger(spark, source)["ar_documents"].select("acct_no", "sub_code").distinct()
    )


def order_by_document_date(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return one row per reportable item, in report order."""
    stages = PipelineStages(spark, source, **options)
    items_df = aging.get_reportable_items(stages.ledger, stages.as_of, stages.rules)
    return aging.order_by_document_date(
        items_df.select("customer_name", "doc_date", "invoice_no", "oa")
    )


def _add_aging_buckets(items_df: DataFrame, stages: PipelineStages) -> DataFrame:
    return aging.attach_aging(
        items_df.select(*LINE_COLUMNS, "post_gl_date", "oa"),
        stages.as_of,
        stages.rules.age_edges,
    )
