"""Offset unused credits against open invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from duebook.functions.columns import all_not_null
from duebook.functions.money import null_to_zero, sum_cents
from duebook.operators.aging import get_open_items
from duebook.operators.running import Following, Latest, Total, add_window_columns
from duebook.operators.skew import HotGroups
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint

_ACCOUNT_KEY = ["company_no", "acct_no"]


def credit_offset_proposal(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Propose an allocation of unused credits to open invoices per company and account, oldest first."""
    items = get_open_items(Ledger(spark, source), as_of).filter(
        all_not_null(*_ACCOUNT_KEY, "doc_no", "doc_date")
    )
    documents = items.groupBy(*_ACCOUNT_KEY, "doc_no").agg(
        sum_cents("oa").alias("oa"), F.min("doc_date").alias("doc_date")
    )
    return offset_credits_fifo(checkpoint(documents))


def offset_credits_fifo(documents: DataFrame) -> DataFrame:
    """Match credits (negative ``oa``) to debts (positive ``oa``) in FIFO order.

    Running totals are computed separately for each account's debts and credits, then merged into one set
    of boundaries. Between two adjacent boundaries, exactly one credit offsets exactly one debt. Matching
    therefore takes two window passes and never pairs a credit with a debt that it does not offset.
    """
    hot_groups = HotGroups(documents, _ACCOUNT_KEY)
    classified = documents.filter("oa != 0").withColumn("is_debt", col("oa") > 0)
    running_totals = add_window_columns(
        classified,
        [*_ACCOUNT_KEY, "is_debt"],
        ["doc_date", "doc_no"],
        {"ends_at": Total(F.abs("oa"))},
        hot_groups,
    )

    document = struct("doc_no", "ends_at")
    is_debt = col("is_debt")
    boundaries = running_totals.groupBy(*_ACCOUNT_KEY, "ends_at").agg(
        F.max(when(is_debt, document)).alias("ending_debt"),
        F.max(when(~is_debt, document)).alias("ending_credit"),
    )
    window_columns = {
        "debt": Latest("ending_debt"),
        "credit": Latest("ending_credit"),
        "starts_at": Following("ends_at"),
    }
    allocations = add_window_columns(
        boundaries, _ACCOUNT_KEY, [desc("ends_at")], window_columns, hot_groups
    ).filter(all_not_null("debt", "credit"))
    return allocations.select(
        *_ACCOUNT_KEY,
        col("credit.doc_no").alias("credit_doc_no"),
        col("debt.doc_no").alias("debt_doc_no"),
        (col("ends_at") - null_to_zero("starts_at")).alias("applied"),
        (col("credit.ends_at") - col("ends_at")).alias("credit_left"),
        (col("debt.ends_at") - col("ends_at")).alias("debt_left"),
    )
