"""Aggregations of open items by region, month end, account and currency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    isnull,
    max_by,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import as_date, days_between, month_ends
from duebook.functions.money import ratio, sum_cents, sum_money
from duebook.operators import aging, balances
from duebook.operators.joins import lookup
from duebook.operators.timeline import AS_OF_COLUMN, get_open_items_by_cutoff
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from duebook.sources.ledger import Ledger


def aging_rollup(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Roll up aging totals by company, region and salesperson, with subtotals and a grand total.

    Unlike in the report, each item counts once: a sub-account with several regions uses the minimum region.
    ``detail_level`` is the number of dimensions a row is grouped by.
    """
    ledger = Ledger(spark, source)
    listings = aging.filter_customer_listings(ledger["customer_search"])
    regions = listings.groupBy("acct_no", "sub_code").agg(
        F.min("sales_region").alias("sales_region")
    )
    items = lookup(
        aging.get_reportable_items(ledger, as_of, rules),
        regions,
        ["acct_no", "sub_code"],
    )
    dimensions = ["company_no", "sales_region", "salesperson"]
    base_totals = items.groupBy(dimensions).agg(
        *aging.bucket_aggregates(rules.age_edges)
    )
    measures = base_totals.columns[len(dimensions) :]
    detail_level = (len(dimensions) - bit_count(grouping_id())).alias("detail_level")
    totals = base_totals.rollup(dimensions).agg(
        detail_level, *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("detail_level", *dimensions, *measures)


def aging_month_end_trend(
    spark: SparkSession,
    source: str,
    *,
    months: int = 12,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild aged invoice and credit totals from the current ledger for each month end through the cut-off month."""
    items = get_open_items_by_cutoff(
        Ledger(spark, source), month_ends(as_of, months), rules
    )
    is_unaged = isnull("age_days") | (col("age_days") < 0)
    return items.groupBy(
        as_date(AS_OF_COLUMN).alias("month_end"), "company_no", "item_type"
    ).agg(
        *aging.bucket_aggregates(rules.age_edges),
        sum_cents("oa", is_unaged).alias("unaged"),
    )


def account_net_exposure(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the balance net of credits per company and account, and whether credits cover the past-due amount."""
    amount = col("oa")
    days_late = days_between("due_date", as_of)
    is_past_due = (amount > 0) & (days_late > 0)
    past_due_amount = sum_cents(amount, is_past_due)
    credit_amount = sum_cents(amount, amount < 0)
    return (
        aging.get_open_items(Ledger(spark, source), as_of)
        .groupBy("company_no", "acct_no")
        .agg(
            sum_cents(amount, amount > 0).alias("invoice_amount"),
            past_due_amount.alias("past_due_amount"),
            credit_amount.alias("credit_amount"),
            sum_cents(amount).alias("net_amount"),
            ((past_due_amount > 0) & (past_due_amount + credit_amount < 1)).alias(
                "is_covered"
            ),
            F.max(when(is_past_due, days_late)).alias("max_days_overdue"),
        )
    )


def currency_revaluation(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Revalue open foreign-currency invoices at the exchange rate from each currency's latest billing date."""
    ledger = Ledger(spark, source)
    is_foreign_currency = col("currency_state") == 1
    foreign_documents = balances.filter_as_of(
        ledger["ar_documents"], "doc_date", as_of
    ).filter(
        is_foreign_currency
        & all_not_null("currency")
        & (col("doc_total") >= 1)
        & (col("c_doc_total") >= 1)
    )
    closing_rates = (
        foreign_documents.groupBy("currency", as_date("doc_date").alias("day"))
        .agg(ratio(F.sum("c_doc_total"), F.sum("doc_total")).alias("rate"))
        .groupBy("currency")
        .agg(
            F.max("day").alias("rate_day"), max_by("rate", "day").alias("closing_rate")
        )
    )
    positions = (
        balances.get_open_documents(ledger, as_of)
        .filter(is_foreign_currency)
        .groupBy("company_no", "currency")
        .agg(
            count("*").alias("open_rows"),
            sum_money("c_open_balance").alias("foreign_balance"),
            sum_money("open_balance").alias("book_value"),
        )
    )
    return positions.join(closing_rates, "currency", "left").select(
        *positions.columns,
        "rate_day",
        "closing_rate",
        ratio("foreign_balance", "closing_rate").alias("current_value"),
    )
