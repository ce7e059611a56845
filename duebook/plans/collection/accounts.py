"""Payment history and behaviour per invoice and account."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, trunc, when

from duebook.functions.columns import all_not_null
from duebook.functions.dates import as_date, days_between
from duebook.functions.money import null_to_zero, ratio
from duebook.operators import settlements
from duebook.operators.joins import lookup
from duebook.operators.medians import compute_lower_median
from duebook.operators.running import RowNumber, Total, add_window_columns
from duebook.operators.skew import HotGroups
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint

# Limits the relative rank error of percentile_approx to 0.1%.
_QUANTILE_ACCURACY = 1_000


def invoice_settlements(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per valid invoice with its paid amount, settlement date and days late."""
    return settlements.invoice_settlements(Ledger(spark, source)).drop("receipts")


def account_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's charges and receipts, numbered in date order, with a running balance."""
    ledger = Ledger(spark, source)
    entries = settlements.build_ledger_entries(settlements.invoice_settlements(ledger))
    sort_columns = ["entry_day", "entry_type", "doc_no"]
    numbered_entries = add_window_columns(
        checkpoint(
            entries.select(
                "acct_no", *sort_columns, col("entry_amount").alias("amount")
            )
        ),
        ["acct_no"],
        sort_columns,
        {"entry_no": RowNumber(), "balance": Total("amount")},
    )
    return numbered_entries.select(
        "acct_no", "entry_no", *sort_columns, "amount", "balance"
    )


def payment_behaviour(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute late-payment rates and delays per account for invoices already due, this year and in prior years.

    Open invoices use their delay as of the cut-off. Delays are whole days, so each account is pre-aggregated
    into a histogram, bounded in size by the date range, before being sorted to find the median.
    """
    as_of_date = as_date(as_of)
    year_start = as_date(date(as_of.year, 1, 1))
    is_settled = (col("settled_day") <= as_of_date).eqNullSafe(True)
    delay = when(is_settled, col("days_late")).otherwise(days_between("due_day", as_of))
    histogram = (
        settlements.invoice_settlements(Ledger(spark, source))
        .filter(col("due_day") < as_of_date)
        .groupBy("acct_no", delay.alias("delay"))
        .agg(
            count("*").alias("due"),
            count_if(~is_settled).alias("open"),
            count_if(col("due_day") >= year_start).alias("recent"),
            count_if(col("due_day") < year_start).alias("earlier"),
            F.sum("amount").alias("amount"),
        )
    )
    account_window = Window.partitionBy("acct_no")
    is_upper_half = 2 * F.sum("due").over(account_window.orderBy("delay")) >= F.sum(
        "due"
    ).over(account_window)
    late_counts = {
        name: null_to_zero(F.sum(when(col("delay") > 0, col(name))))
        for name in ("due", "recent", "earlier")
    }
    return (
        histogram.withColumn("upper_half", is_upper_half)
        .groupBy("acct_no")
        .agg(
            F.sum("due").alias("invoices"),
            F.sum("open").alias("unsettled"),
            late_counts["due"].alias("late"),
            F.min(when(col("upper_half"), col("delay"))).alias("median_delay"),
            ratio(F.sum(col("amount") * col("delay")), F.sum("amount")).alias(
                "weighted_delay"
            ),
            ratio(late_counts["recent"], F.sum("recent")).alias("recent_late_share"),
            ratio(late_counts["earlier"], F.sum("earlier")).alias("earlier_late_share"),
        )
    )


def unusual_invoice_amounts(
    spark: SparkSession, source: str, *, least_invoices: int = 10, gaps_above: int = 25
) -> DataFrame:
    """Detect invoices far above their account's median amount, such as those with a misplaced decimal point.

    Spread is measured by the account's median absolute deviation (MAD), which is robust to outliers.
    """
    documents = Ledger(spark, source)["ar_documents"]
    invoices = checkpoint(
        settlements.get_valid_invoices(documents).select("doc_no", "acct_no", "amount")
    )
    hot_groups = HotGroups(invoices, ["acct_no"])
    medians = compute_lower_median(invoices, "acct_no", "amount", hot_groups).toDF(
        "acct_no", "account_invoices", "median_amount"
    )
    with_medians = lookup(
        invoices,
        medians.filter(col("account_invoices") >= least_invoices),
        "acct_no",
        "inner",
    )
    deviation = col("amount") - col("median_amount")
    with_medians = checkpoint(with_medians.withColumn("gap", F.abs(deviation)))
    mad_by_account = compute_lower_median(
        with_medians, "acct_no", "gap", hot_groups
    ).select("acct_no", col("median").alias("typical_gap"))
    outliers = lookup(with_medians, mad_by_account, "acct_no", "inner").filter(
        deviation > col("typical_gap") * gaps_above
    )
    return outliers.select(
        "doc_no",
        "acct_no",
        "amount",
        "median_amount",
        "typical_gap",
        "account_invoices",
    )


def approx_days_late_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of days late for settled invoices, by company and due quarter."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "days_late", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        settlements.invoice_settlements(Ledger(spark, source))
        .filter(all_not_null("days_late"))
        .groupBy("company_no", trunc("due_day", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("invoices"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
