"""Base dataset for the collection analyses: one validated row per invoice with its receipts.

Unlike the reports, these functions count every invoice and cheque exactly once and apply no cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import DateOrColumn, as_date, days_between
from duebook.functions.money import MONEY_SUM_TYPE, sum_money
from duebook.operators.balances import get_invoice_cheques
from duebook.settings import VOID_STATUS
from duebook.sources.ledger import Tables

# An invoice counts as settled once its unpaid balance falls below this amount.
SETTLEMENT_THRESHOLD = 1

INVOICE_ENTRY = "invoice"
RECEIPT_ENTRY = "receipt"


def receipts(check_lines: DataFrame) -> DataFrame:
    """Return customer cheque lines applied to invoices, with non-null ``amount`` and ``applied_at``."""
    return (
        get_invoice_cheques(check_lines)
        .filter(all_not_null("amount", "applied_at"))
        .drop("c_amount")
    )


def aggregate_daily_receipts(check_lines: DataFrame) -> DataFrame:
    """Sum the ``amount`` received per document and calendar ``day``."""
    by_day = receipts(check_lines).groupBy("doc_no", as_date("applied_at").alias("day"))
    return by_day.agg(sum_money("amount").alias("amount"))


def aggregate_invoice_documents(documents: DataFrame) -> DataFrame:
    """Return one row per invoice document, including voided ones. Lines are deduplicated across statuses."""
    attribute_aggs = [
        F.min(name).alias(name)
        for name in ("acct_no", "company_no", "inv_day", "due_day")
    ]
    lines = (
        documents.filter((col("doc_category") == "IV") & all_not_null("doc_no"))
        .withColumns({"inv_day": as_date("inv_date"), "due_day": as_date("due_date")})
        .groupBy("doc_no", "line_no")
        .agg(
            *attribute_aggs,
            F.max("doc_total").alias("amount"),
            bool_or(isnull("doc_status") | (col("doc_status") == VOID_STATUS)).alias(
                "voided"
            ),
        )
    )
    return lines.groupBy("doc_no").agg(
        *attribute_aggs,
        sum_money("amount").alias("amount"),
        bool_or("voided").alias("voided"),
    )


def get_valid_invoices(documents: DataFrame) -> DataFrame:
    """Return never-voided invoices of at least ``SETTLEMENT_THRESHOLD`` with an account, company and dates."""
    has_required_fields = all_not_null("acct_no", "company_no", "inv_day", "due_day")
    is_valid = (
        ~col("voided") & has_required_fields & (col("amount") >= SETTLEMENT_THRESHOLD)
    )
    return aggregate_invoice_documents(documents).filter(is_valid).drop("voided")


def invoice_settlements(tables: Tables) -> DataFrame:
    """Return valid invoices with their ``paid`` amount, settlement date and days late.

    The ``receipts`` array holds daily receipt totals in date order. Its length is bounded by the number
    of days rather than the number of cheque lines, and it saves downstream steps a second join.
    """
    sorted_receipts = sort_array(collect_list(struct("day", "amount")))
    receipts_by_doc = (
        aggregate_daily_receipts(tables["check_lines"])
        .groupBy("doc_no")
        .agg(sorted_receipts.alias("receipts"))
    )
    invoices = get_valid_invoices(tables["ar_documents"]).join(
        receipts_by_doc, "doc_no", "left"
    )
    return (
        invoices.withColumn("receipts", coalesce("receipts", array()))
        .withColumns(
            {
                "paid": _sum_receipts(col("receipts")),
                "settled_day": _get_settlement_day(),
            }
        )
        .withColumn("days_late", days_between("due_day", "settled_day"))
    )


def sum_paid_before(day: DateOrColumn) -> Column:
    """Sum an invoice's receipts dated strictly before ``day``."""
    return _sum_receipts(
        F.filter("receipts", lambda receipt: receipt["day"] < as_date(day))
    )


def build_ledger_entries(settlements: DataFrame) -> DataFrame:
    """Explode each invoice into one charge entry and one negative entry per day with receipts."""

    def build_entry(day: Column, entry_type: str, amount: Column) -> Column:
        return struct(
            day.alias("entry_day"),
            lit(entry_type).alias("entry_type"),
            amount.alias("entry_amount"),
        )

    charge = array(build_entry(col("inv_day"), INVOICE_ENTRY, col("amount")))
    payments = transform(
        "receipts",
        lambda receipt: build_entry(receipt["day"], RECEIPT_ENTRY, -receipt["amount"]),
    )
    return settlements.select("*", inline(concat(charge, payments))).drop("receipts")


def _sum_receipts(daily_receipts: Column) -> Column:
    return aggregate(
        daily_receipts["amount"],
        lit(0).cast(MONEY_SUM_TYPE),
        lambda total, amount: total + amount,
    )


def _get_settlement_day() -> Column:
    def apply_receipt(state: Column, receipt: Column) -> Column:
        unpaid = state["unpaid"] - receipt["amount"]
        settled_day = coalesce(
            state["day"], when(unpaid < SETTLEMENT_THRESHOLD, receipt["day"])
        )
        return struct(unpaid.alias("unpaid"), settled_day.alias("day"))

    initial_state = struct(
        col("amount").alias("unpaid"), lit(None).cast("date").alias("day")
    )
    return aggregate("receipts", initial_state, apply_receipt)["day"]
