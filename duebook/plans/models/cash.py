"""Forecast cash collections on currently unpaid invoices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    product,
    sequence,
)

from duebook.functions.dates import DateOrColumn, as_date, days_between
from duebook.functions.money import null_to_zero, ratio, sum_money
from duebook.operators.settlements import (
    SETTLEMENT_THRESHOLD,
    invoice_settlements,
    sum_paid_before,
)
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint


def cash_collection_forecast(
    spark: SparkSession, source: str, *, weeks: int = 8, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each company's weekly collections on unpaid invoices, starting on the ``as_of`` date.

    This is a discrete-time survival model weighted by amount. It estimates a historical collection rate
    for each week of age, measured from the due date, and projects the open balances through those rates.
    ``actual`` is the amount the ledger records for the week, for backtesting with a past ``as_of``.
    """
    invoices = checkpoint(
        invoice_settlements(Ledger(spark, source))
        .filter(col("inv_day") < as_date(as_of))
        .select(
            *("doc_no", "company_no", "amount", "receipts"),
            _get_week_index(as_of, "inv_day").alias("issued"),
            _get_week_index(as_of, "due_day").alias("due"),
            (col("amount") - sum_paid_before(as_of)).alias("unpaid"),
        )
    )
    unpaid_invoices = invoices.filter(col("unpaid") >= SETTLEMENT_THRESHOLD)
    aged_balances = (
        unpaid_invoices.groupBy("company_no", "due")
        .agg(sum_money("unpaid").alias("unpaid"))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .withColumn("age", col("week") - col("due"))
        .join(_compute_collection_rates(invoices, as_of), "age", "left")
    )
    prior_weeks = (
        Window.partitionBy("company_no", "due")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_share = null_to_zero("rate") * coalesce(
        product(1 - null_to_zero("rate")).over(prior_weeks), lit(1.0)
    )
    forecast = aged_balances.withColumn("expected", col("unpaid") * expected_share)
    actuals = unpaid_invoices.select("company_no", inline("receipts")).withColumn(
        "week", _get_week_index(as_of, "day")
    )
    return (
        forecast.unionByName(
            actuals.filter(col("week").between(0, weeks - 1)), allowMissingColumns=True
        )
        .groupBy(
            "company_no", date_add(as_date(as_of), col("week") * 7).alias("week_start")
        )
        .agg(
            sum_money("unpaid").alias("unpaid_amount"),
            (floor(F.sum("expected") * 100) / 100).alias("forecast"),
            sum_money("amount").alias("actual"),
        )
    )


def _compute_collection_rates(invoices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the hazard ``rate`` for each ``age`` in weeks: the share of that week's opening balance collected."""
    invoice_window = Window.partitionBy("doc_no").orderBy("receipt.day")
    cumulative_paid = F.sum("receipt.amount").over(invoice_window)
    amount = col("amount")

    def clamp_to_invoice(paid: Column) -> Column:
        return least(greatest(paid, lit(0)), amount)

    past_receipts = invoices.withColumn("receipt", explode("receipts")).filter(
        col("receipt.day") < as_date(as_of)
    )
    collected = past_receipts.select(
        *(
            "issued",
            "due",
            _get_week_index(as_of, "receipt.day").alias("until"),
            lit(True).alias("came_in"),
        ),
        (
            clamp_to_invoice(cumulative_paid)
            - clamp_to_invoice(cumulative_paid - col("receipt.amount"))
        ).alias("money"),
    )
    outstanding = invoices.filter("unpaid > 0").select(
        "issued", "due", lit(-1), lit(False), least("unpaid", amount)
    )
    exposures = (
        collected.union(outstanding)
        .filter("until > issued")
        .groupBy(
            expr("issued + 1 - due").alias("first"),
            expr("until - due").alias("last"),
            "came_in",
        )
        .agg(F.sum("money").alias("money"))
    )
    paid = sum_money("money", col("came_in") & (col("age") == col("last")))
    # Adding 1 to the denominator keeps every rate below 1, so a forecast never exceeds the balance.
    rate = ratio(greatest(paid, lit(0)), greatest(sum_money("money"), paid) + 1)
    return (
        exposures.withColumn("age", explode(sequence("first", "last")))
        .groupBy("age")
        .agg(rate.alias("rate"))
    )


def _get_week_index(as_of: datetime, day: DateOrColumn) -> Column:
    """Return the index of the week containing ``day``, where week 0 starts on the ``as_of`` date."""
    return floor(days_between(as_of, day) / 7).cast("int")
