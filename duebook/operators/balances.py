"""Compute the outstanding balance of each document line at a cutoff.

The ledger has two measures, which come from different tables and can disagree:

* ``open_balance`` is the total minus payment postings. It determines whether a line is open.
* ``oa``, the open amount, is the total minus applied cheques. Reports show it as the amount owed.

Each has a ``c_``-prefixed equivalent in the document's converted currency.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from duebook.functions.columns import all_not_null
from duebook.functions.dates import DateOrColumn, as_timestamp
from duebook.functions.money import (
    CENTS_SUM_TYPE,
    MONEY_SUM_TYPE,
    null_to_zero,
    sum_money,
)
from duebook.operators.joins import salt_null_keys, lookup
from duebook.settings import VOID_STATUS
from duebook.sources.ledger import Tables

POSTING_KEY = ["doc_no", "doc_category", "doc_status"]
DOCUMENT_NUMBERS = ["doc_no", "invoice_no"]


def filter_as_of(df: DataFrame, column: str, as_of: DateOrColumn) -> DataFrame:
    """Keep rows dated at or before the cutoff, with microsecond precision. Rows with a null date are dropped."""
    return df.filter(col(column) <= as_timestamp(as_of))


def postings(payments: DataFrame) -> DataFrame:
    """Return payments keyed by the document they pay. Void payments use their original amount."""
    is_void = col("doc_status") == VOID_STATUS
    return payments.select(
        col("pay_doc_no").alias("doc_no"),
        col("pay_category").alias("doc_category"),
        "doc_status",
        "period_date",
        when(is_void, col("orig_amount")).otherwise(col("amount")).alias("posted"),
        when(is_void, col("c_orig_amount"))
        .otherwise(col("c_amount"))
        .alias("c_posted"),
    ).filter(all_not_null(*POSTING_KEY))


def payment_totals(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Sum ``posted`` and ``c_posted`` through the cutoff, grouped by document, category and status."""
    postings_as_of = filter_as_of(postings(payments), "period_date", as_of)
    return postings_as_of.groupBy(POSTING_KEY).agg(*_sum_both_currencies("posted"))


def join_payment_totals(
    documents: DataFrame, totals: DataFrame, skewed: bool = True
) -> DataFrame:
    """Left join payment totals to document lines. Postings only match lines with the same status."""
    return lookup(documents, totals, POSTING_KEY, skewed=skewed)


def open_balance(documents: DataFrame, rounded: bool = False) -> DataFrame:
    """Add the open balance in both currencies, treating null amounts as 0 and optionally rounding to cents."""
    balances = {}
    for prefix in ("", "c_"):
        balance = null_to_zero(f"{prefix}doc_total") - null_to_zero(f"{prefix}posted")
        balances[f"{prefix}open_balance"] = (
            F.round(balance, 2) if rounded else balance
        ).cast(MONEY_SUM_TYPE)
    return documents.withColumns(balances)


def filter_open_by_currency(balances: DataFrame) -> DataFrame:
    """Keep lines with a positive balance in their settlement currency: base (state 0) or converted (state 1)."""
    state = col("currency_state")
    return balances.filter(
        ((state == 0) & (col("open_balance") > 0))
        | ((state == 1) & (col("c_open_balance") > 0))
    )


def exclude_voided_as_of(documents: DataFrame, as_of: DateOrColumn) -> DataFrame:
    """Keep lines that have a non-null status and had not been voided by the cutoff."""
    status = col("doc_status")
    return documents.filter(
        status.isNotNull()
        & ((status != VOID_STATUS) | (col("updated_at") > as_timestamp(as_of)))
    )


def open_lines(
    documents: DataFrame, as_of: DateOrColumn, rounded: bool = False
) -> DataFrame:
    """Keep lines that are invoiced, not void and not fully paid. ``documents`` must include payment totals."""
    active_lines = exclude_voided_as_of(
        filter_as_of(documents, "inv_date", as_of), as_of
    )
    return filter_open_by_currency(open_balance(active_lines, rounded))


def get_open_documents(
    tables: Tables, as_of: datetime, rounded: bool = False
) -> DataFrame:
    """Return the document lines that are open at the cutoff, with their open balances."""
    joined = join_payment_totals(
        tables["ar_documents"], payment_totals(tables["payments"], as_of)
    )
    return open_lines(joined, as_of, rounded)


def get_invoice_cheques(check_lines: DataFrame) -> DataFrame:
    """Return the cheque lines for customer invoice payments, keyed by the invoice's ``doc_no``."""
    is_customer_payment = (col("pay_category") == "IV") & (col("doc_type") == "AR")
    return check_lines.filter(is_customer_payment).select(
        col("pay_doc_no").alias("doc_no"), "amount", "c_amount", "applied_at"
    )


def join_check_lines(
    headers: DataFrame, check_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Inner join invoice headers to the totals of their cheques applied through the cutoff."""
    cheques = filter_as_of(get_invoice_cheques(check_lines), "applied_at", as_of)
    cheque_totals = cheques.groupBy("doc_no").agg(*_sum_both_currencies("amount"))
    return headers.select("doc_no", "invoice_no").join(cheque_totals, "doc_no")


def compute_applied_totals(open_docs: DataFrame, header_totals: DataFrame) -> DataFrame:
    """Compute ``paid`` and ``c_paid`` for each invoice number that has open lines.

    The ledger counts each cheque once per open line with the same invoice number, so invoice numbers
    should be unique. Totals are multiplied by the line count to avoid a many-to-many join.
    """
    line_counts = (
        open_docs.filter(all_not_null("invoice_no"))
        .groupBy("invoice_no")
        .agg(count("*").alias("open_lines"))
    )
    invoice_totals = header_totals.groupBy("invoice_no").agg(
        *_sum_both_currencies("amount")
    )
    return scale_by_open_lines(line_counts.join(invoice_totals, "invoice_no", "left"))


def scale_by_open_lines(totals: DataFrame) -> DataFrame:
    """Multiply ``amount`` and ``c_amount`` by ``open_lines`` to get ``paid`` and ``c_paid``, dropping the inputs."""
    paid_columns = {
        f"{c}paid": (null_to_zero(f"{c}amount") * col("open_lines")).cast(
            MONEY_SUM_TYPE
        )
        for c in ("", "c_")
    }
    return totals.withColumns(paid_columns).drop("open_lines", "amount", "c_amount")


def open_amount(open_docs: DataFrame, applied: DataFrame) -> DataFrame:
    """Join the columns of ``applied`` and add ``oa`` and ``c_oa``, rounded to cents. A null total gives null.

    The amounts keep the widest decimal type here. An invoice number with millions of lines and cheques
    produces a very large negative amount, which must not overflow before downstream filters drop it.
    """
    return _subtract_payments(lookup(open_docs, applied, "invoice_no"))


def get_applied_cheques(
    open_docs: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Run :func:`compute_applied_totals` for the open lines, using the ledger's headers and cheques."""
    return compute_applied_totals(
        open_docs,
        join_check_lines(tables["invoice_headers"], tables["check_lines"], as_of),
    )


def fill_null_document_keys(tables: Tables) -> DataFrame:
    """Return the document lines with nulls salted in the ``DOCUMENT_NUMBERS`` shuffle keys."""
    return salt_null_keys(
        tables["ar_documents"], DOCUMENT_NUMBERS, [*DOCUMENT_NUMBERS, "inv_date"]
    )


def compute_open_amounts(
    open_docs: DataFrame, tables: Tables, as_of: datetime, skewed: bool
) -> DataFrame:
    """Add the open amounts to the open lines.

    Unless the invoice numbers are ``skewed``, lines are counted with a window so ``open_docs`` is evaluated only once.
    """
    if skewed:
        return open_amount(open_docs, get_applied_cheques(open_docs, tables, as_of))
    header_totals = join_check_lines(
        tables["invoice_headers"], tables["check_lines"], as_of
    )
    invoice_totals = header_totals.groupBy("invoice_no").agg(
        *_sum_both_currencies("amount")
    )
    with_line_count = open_docs.withColumn(
        "open_lines", count("*").over(Window.partitionBy("invoice_no"))
    )
    return _subtract_payments(
        scale_by_open_lines(with_line_count.join(invoice_totals, "invoice_no", "left"))
    )


def _subtract_payments(lines: DataFrame) -> DataFrame:
    amounts = {
        f"{c}oa": F.round(col(f"{c}doc_total") - null_to_zero(f"{c}paid"), 2).cast(
            CENTS_SUM_TYPE
        )
        for c in ("", "c_")
    }
    return lines.withColumns(amounts)


def _sum_both_currencies(amount_column: str) -> list[Column]:
    return [
        sum_money(name).alias(name) for name in (amount_column, f"c_{amount_column}")
    ]
