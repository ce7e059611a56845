"""Data quality checks for ledger errors that would otherwise silently distort the reports."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    last_day,
    lit,
    sort_array,
    struct,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import days_between, month_of
from duebook.functions.money import MONEY_SUM_TYPE, null_to_zero, sum_money
from duebook.operators.balances import filter_as_of, get_invoice_cheques
from duebook.operators.joins import lookup
from duebook.operators.running import RowNumber, Previous, add_window_columns
from duebook.operators.settlements import receipts
from duebook.settings import DEFAULT_AS_OF, VOID_STATUS
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint


class KeyColumn(NamedTuple):
    """A key column of a table, restricted to the rows that match a SQL condition."""

    table: str
    column: str
    condition: str = "true"


# Each entry is a (referencing column, referenced column) pair.
FOREIGN_KEYS = {
    "payment": (
        KeyColumn("payments", "pay_doc_no"),
        KeyColumn("ar_documents", "doc_no"),
    ),
    "cheque": (
        KeyColumn("check_lines", "pay_doc_no", "doc_type = 'AR'"),
        KeyColumn("invoice_headers", "doc_no"),
    ),
    "header": (
        KeyColumn("ar_documents", "invoice_no", "doc_category = 'IV'"),
        KeyColumn("invoice_headers", "invoice_no"),
    ),
    "credit": (
        KeyColumn("check_headers", "credit_doc_no"),
        KeyColumn("credits", "doc_no"),
    ),
    "ticket": (
        KeyColumn("ar_documents", "parent_doc_no", "parent_category = 'TK'"),
        KeyColumn("order_documents", "doc_no", "doc_category = 'TK'"),
    ),
    "account": (
        KeyColumn("ar_documents", "acct_no"),
        KeyColumn("customer_search", "acct_no", "party_type IN ('C', 'B')"),
    ),
}


def ledger_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned foreign keys, which silently drop amounts or details from the reports.

    Each table is scanned once, and all foreign keys are checked in a single aggregation.
    """
    ledger = Ledger(spark, source)
    keys_by_table: dict[str, list[Column]] = defaultdict(list)
    for name, foreign_key in FOREIGN_KEYS.items():
        for key_column, is_target in zip(foreign_key, (False, True), strict=True):
            key = when(expr(key_column.condition), col(key_column.column)).alias(
                "missing_key"
            )
            keys_by_table[key_column.table].append(
                struct(
                    lit(name).alias("link_name"), key, lit(is_target).alias("is_target")
                )
            )
    all_keys = reduce(
        DataFrame.union,
        (
            ledger[table].select(inline(array(*keys)))
            for table, keys in keys_by_table.items()
        ),
    )
    return (
        all_keys.filter(col("missing_key") != "")
        .groupBy("link_name", "missing_key")
        .agg(count("*").alias("row_count"), bool_or("is_target").alias("found"))
        .filter("NOT found")
        .drop("found")
    )


def reused_invoice_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Return invoice numbers shared by multiple documents, whose cheques the reports would misattribute."""
    ledger = Ledger(spark, source)
    headers = (
        ledger["invoice_headers"]
        .filter(col("invoice_no") != "")
        .select("invoice_no", "doc_no", "company_no")
    )
    duplicate_numbers = headers.groupBy("invoice_no").count().filter("count > 1")
    candidates = checkpoint(
        lookup(headers, duplicate_numbers, "invoice_no", "left_semi")
    )
    cheque_totals = (
        get_invoice_cheques(ledger["check_lines"])
        .groupBy("doc_no")
        .agg(F.sum("amount").alias("amount"))
    )
    company_counts = candidates.groupBy("invoice_no").agg(
        count_distinct("company_no").alias("companies")
    )
    return (
        candidates.select("invoice_no", "doc_no")
        .distinct()
        .join(cheque_totals, "doc_no", "left")
        .groupBy("invoice_no")
        .agg(
            count("doc_no").alias("documents"),
            array_join(sort_array(collect_list("doc_no")), ",").alias("doc_list"),
            sum_money("amount").alias("cheque_amount"),
        )
        .filter("documents > 1")
        .join(company_counts, "invoice_no")
        .select("invoice_no", "documents", "doc_list", "companies", "cheque_amount")
    )


def balance_reconciliation(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the invoices whose payment postings and applied cheques differ by a cent or more."""
    ledger = Ledger(spark, source)
    is_valid_posting = (col("pay_category") == "IV") & (
        col("doc_status") != VOID_STATUS
    )
    postings = filter_as_of(ledger["payments"], "period_date", as_of).filter(
        is_valid_posting
    )
    cheques = filter_as_of(
        get_invoice_cheques(ledger["check_lines"]), "applied_at", as_of
    )
    combined = postings.select(
        col("pay_doc_no").alias("doc_no"), null_to_zero("amount").alias("posted")
    ).unionByName(
        cheques.select("doc_no", null_to_zero("amount").alias("applied")),
        allowMissingColumns=True,
    )
    finding = when(count("applied") == 0, "no_cheque").when(
        count("posted") == 0, "no_posting"
    )
    return (
        combined.filter(all_not_null("doc_no"))
        .groupBy("doc_no")
        .agg(
            sum_money("posted").alias("posted"),
            sum_money("applied").alias("applied"),
            (sum_money("posted") - sum_money("applied"))
            .cast(MONEY_SUM_TYPE)
            .alias("difference"),
            finding.otherwise("amounts_differ").alias("finding"),
        )
        .filter("abs(difference) >= 0.01")
    )


def duplicate_receipts(
    spark: SparkSession, source: str, *, within_hours: int = 168
) -> DataFrame:
    """Return likely duplicate postings or payments: cheque lines repeating an invoice and amount within ``within_hours``."""
    lines = receipts(Ledger(spark, source)["check_lines"]).filter(
        all_not_null("doc_no") & (col("amount") > 0)
    )
    lag_columns = {"occurrence": RowNumber(), "previous_at": Previous("applied_at")}
    numbered = add_window_columns(
        lines, ["doc_no", "amount"], ["applied_at"], lag_columns
    )
    applied_at = col("applied_at")
    previous_at = col("previous_at")
    return numbered.filter(
        applied_at <= previous_at + timedelta(hours=within_hours)
    ).select(
        *(
            "doc_no",
            "amount",
            col("occurrence").cast("int"),
            "applied_at",
            "previous_at",
        ),
        when(applied_at == previous_at, "posted_twice")
        .otherwise("paid_twice")
        .alias("finding"),
    )


def late_posting_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report how much each month's total was restated by payments entered after month-end close."""
    days_after_close = days_between(last_day(month_of("period_date")), "entered_at")
    is_late = (days_after_close > 0).eqNullSafe(True)
    return (
        Ledger(spark, source)["payments"]
        .filter(all_not_null("period_date") & (col("doc_status") != VOID_STATUS))
        .groupBy(month_of("period_date").alias("month_start"))
        .agg(
            count("*").alias("postings"),
            count_if(is_late).alias("late_postings"),
            sum_money("amount", ~is_late).alias("amount_at_close"),
            sum_money("amount", is_late).alias("late_amount"),
            sum_money("amount").alias("amount_final"),
            F.max(when(is_late, days_after_close)).alias("max_days_after_close"),
        )
    )
