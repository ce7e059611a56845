"""Accounting and audit controls: aging report exclusions, reconciliation and balance confirmation sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    call_function,
    col,
    count,
    count_if,
    lit,
    when,
)

from duebook.functions.columns import to_indicator, all_not_null
from duebook.functions.money import sum_cents
from duebook.operators import aging, overdue
from duebook.operators.joins import lookup
from duebook.operators.running import Total, add_window_columns
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, VOID_STATUS, Rules
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint


def aging_exclusions(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize open amounts by company and aging report exclusion flag (intercompany, unshipped, void)."""
    ledger = Ledger(spark, source)
    headers = ledger["invoice_headers"]
    all_void = bool_and(col("doc_status").eqNullSafe(VOID_STATUS)).alias("all_void")
    voided_invoices = headers.groupBy("invoice_no").agg(all_void).filter("all_void")
    return (
        aging.get_open_items(ledger, as_of, rules)
        .transform(aging.intercompany_flag, rules.affiliate_patterns)
        .transform(
            aging.unshipped_flag,
            aging.unshipped_invoices(headers, rules.shipping_companies),
        )
        .transform(lookup, voided_invoices, "invoice_no")
        .groupBy(
            "company_no",
            "is_intercompany",
            "is_not_shipped",
            to_indicator(col("all_void")).alias("is_void"),
        )
        .agg(count("*").alias("item_count"), sum_cents("oa").alias("open_amount"))
    )


def overdue_aging_reconciliation(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return invoices that differ between the overdue list and the past-due part of the aging report."""
    ledger = Ledger(spark, source)
    keys = ["company_no", "invoice_no"]
    overdue_df = overdue.overdue_invoices(ledger, as_of, rules)
    aging_df = overdue.filter_past_due(
        aging.aging_report(ledger, as_of, rules), as_of
    ).filter("doc_total > 0")
    combined = overdue_df.select(*keys, "oa", lit(True).alias("chased")).union(
        aging_df.select(*keys, "oa", lit(False))
    )
    from_overdue_list = col("chased")
    totals = combined.groupBy(keys).agg(
        count_if(from_overdue_list).alias("overdue_rows"),
        count_if(~from_overdue_list).alias("aging_rows"),
        sum_cents("oa", from_overdue_list).alias("overdue_oa"),
        sum_cents("oa", ~from_overdue_list).alias("aging_oa"),
    )
    mismatch_type = (
        when(col("aging_rows") == 0, "overdue_only")
        .when(col("overdue_rows") == 0, "aging_only")
        .when(col("overdue_oa") != col("aging_oa"), "amounts_differ")
    )
    mismatches = totals.withColumn("finding", mismatch_type).filter(
        all_not_null("finding")
    )
    unshipped = aging.unshipped_invoices(
        ledger["invoice_headers"], rules.shipping_companies
    )
    return aging.unshipped_flag(mismatches, unshipped).select(
        *keys,
        "finding",
        *totals.columns[len(keys) :],
        (col("is_not_shipped") == 1).alias("is_unshipped"),
    )


def balance_confirmation_sample(
    spark: SparkSession,
    source: str,
    *,
    points: int = 50,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Draw a deterministic audit sample of each company's open invoices, weighted by open amount.

    Uses monetary-unit sampling: open amounts are accumulated in document number order, the total is split
    into ``points`` equal intervals, and the document containing each interval's midpoint is selected.
    """
    outstanding = aging.get_open_items(Ledger(spark, source), as_of).filter(
        (col("oa") > 0) & all_not_null("company_no", "doc_no")
    )
    documents = checkpoint(
        outstanding.groupBy("company_no", "doc_no").agg(
            sum_cents("oa").alias("open_amount")
        )
    )
    company_totals = documents.groupBy("company_no").agg(
        sum_cents("open_amount").alias("company_total")
    )
    running_totals = add_window_columns(
        documents, ["company_no"], ["doc_no"], {"ends_at": Total("open_amount")}
    )

    def count_points_up_to(cumulative_amount: Column) -> Column:
        total = col("company_total")
        return call_function("div", cumulative_amount * (2 * points) + total, total * 2)

    hits = count_points_up_to(col("ends_at")) - count_points_up_to(
        col("ends_at") - col("open_amount")
    )
    sampled = (
        lookup(running_totals, company_totals, "company_no", "inner")
        .withColumn("hits", hits.cast("int"))
        .filter("hits > 0")
    )
    return sampled.select(
        "company_no", "doc_no", "open_amount", "company_total", "hits"
    )
