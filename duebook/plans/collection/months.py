"""Monthly billing and collection metrics. After the first aggregation, group sizes are bounded by the date range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
    when,
)

from duebook.functions.dates import (
    DateOrColumn,
    as_date,
    days_between,
    month_of,
    month_start,
    month_sequence,
)
from duebook.functions.money import null_to_zero, ratio, sum_money
from duebook.operators.settlements import (
    INVOICE_ENTRY,
    invoice_settlements,
    build_ledger_entries,
)
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.ledger import Ledger

# Number of trailing months of billing used to calculate days sales outstanding (DSO).
_SALES_WINDOW_MONTHS = 3


def days_sales_outstanding(
    spark: SparkSession,
    source: str,
    *,
    months: int = 24,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each company's monthly receivables roll-forward and days sales outstanding (DSO)."""
    first_month = month_start(as_of, 1 - months)
    opening_month = month_start(first_month, -_SALES_WINDOW_MONTHS)
    activity = (
        build_ledger_entries(invoice_settlements(Ledger(spark, source)))
        .groupBy(
            "company_no",
            greatest(month_of("entry_day"), as_date(opening_month)).alias("month"),
        )
        .agg(struct(*_sum_billed_and_collected()).alias("moved"))
        .groupBy("company_no")
        .agg(map_from_entries(collect_list(struct("month", "moved"))).alias("by_month"))
    )
    month_totals = try_element_at("by_month", col("month_start"))
    monthly = activity.withColumn(
        "month_start", explode(month_sequence(opening_month, as_of))
    ).select(
        "company_no",
        "month_start",
        *(
            null_to_zero(month_totals[name]).alias(name)
            for name in ("billed", "collected")
        ),
    )
    company_window = Window.partitionBy("company_no").orderBy("month_start")
    balance = F.sum(col("billed") - col("collected")).over(company_window)
    sales = F.sum("billed").over(
        company_window.rowsBetween(1 - _SALES_WINDOW_MONTHS, 0)
    )
    window_days = days_between(
        add_months("month_start", 1 - _SALES_WINDOW_MONTHS),
        add_months("month_start", 1),
    )
    roll_forward = monthly.withColumns(
        {"closing_balance": balance, "dso": ratio(balance * window_days, sales)}
    )
    return roll_forward.filter(col("month_start") >= as_date(first_month))


def collection_cohorts(
    spark: SparkSession,
    source: str,
    *,
    months: int = 12,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return cumulative collections for each monthly billing cohort, by months since billing."""
    cohort_key = ["company_no", "cohort_month"]
    is_invoice = col("entry_type") == INVOICE_ENTRY
    increments = (
        build_ledger_entries(invoice_settlements(Ledger(spark, source)))
        .withColumn("cohort_month", month_of("inv_day"))
        .groupBy(
            *cohort_key,
            greatest(_months_since_cohort("entry_day"), lit(0)).alias("counts_from"),
            when(is_invoice, _months_since_cohort("settled_day")).alias(
                "settled_after"
            ),
        )
        .agg(count_if(is_invoice).alias("invoices"), *_sum_billed_and_collected())
    )
    horizon = least(_months_since_cohort(as_of), lit(months))
    settled_count = when(col("settled_after") <= col("months_after"), col("invoices"))
    return (
        increments.filter(col("counts_from") <= horizon)
        .withColumn("months_after", explode(sequence("counts_from", horizon)))
        .groupBy(*cohort_key, "months_after")
        .agg(
            *(F.sum(name).alias(name) for name in ("invoices", "billed", "collected")),
            null_to_zero(F.sum(settled_count)).alias("settled_invoices"),
        )
        .withColumn("collected_share", ratio("collected", "billed"))
    )


def _sum_billed_and_collected() -> list[Column]:
    is_invoice = col("entry_type") == INVOICE_ENTRY
    amount = col("entry_amount")
    return [
        sum_money(amount, is_invoice).alias("billed"),
        sum_money(-amount, ~is_invoice).alias("collected"),
    ]


def _months_since_cohort(day: DateOrColumn) -> Column:
    return months_between(month_of(day), "cohort_month").cast("int")
