"""Predict whether, and by how much, new invoices will be paid late.

Both models train only on data known before ``learn_until`` and score the invoices issued from that
date through ``score_until``. The actual outcome is returned alongside each prediction for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    median,
    month,
    when,
    year,
)

from duebook.functions.columns import to_indicator
from duebook.functions.dates import as_date, days_between
from duebook.functions.money import null_to_zero
from duebook.operators.joins import lookup
from duebook.operators.settlements import invoice_settlements
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint

DEFAULT_TRAIN_UNTIL = date(2025, 3, 1)
DEFAULT_SCORE_UNTIL = date(2025, 5, 31)

# Smoothing weight, in invoices, that shrinks accounts with little history towards the global average.
_PRIOR_WEIGHT = 1.0
_RECENT_MONTHS = 6
_FEATURE_COLUMNS = ["record", "recent_record", "size", "born_overdue"]


def late_payment_risk(
    spark: SparkSession,
    source: str,
    *,
    grace_days: int = 30,
    learn_until: date = DEFAULT_TRAIN_UNTIL,
    score_until: date = DEFAULT_SCORE_UNTIL,
) -> DataFrame:
    """Predict the probability that each new invoice is still unpaid ``grace_days`` after its due date.

    Fits a logistic regression on the account's overall and recent payment history and the invoice size.
    To avoid leakage, training invoices use the history known when they were issued, as scored ones do.
    """
    outcome_day = greatest(date_add("due_day", grace_days), "inv_day")
    is_labelled = outcome_day < as_date(learn_until)
    is_new = _is_invoiced_between(learn_until, score_until)
    invoices = checkpoint(
        invoice_settlements(Ledger(spark, source))
        .filter(is_labelled | is_new)
        .select(
            *("doc_no", "acct_no", is_new.alias("is_new")),
            (isnull("days_late") | (col("days_late") > grace_days)).alias("is_bad"),
            (_get_month_index(outcome_day) + 1).alias("known_from"),
            (
                _get_month_index(least("inv_day", as_date(learn_until)))
                + to_indicator(is_new)
            ).alias("month"),
            F.round(log("amount")).alias("size"),
            to_indicator(days_between("due_day", "inv_day") > grace_days).alias(
                "born_overdue"
            ),
        )
    )
    base_rate = (
        invoices.filter("NOT is_new").agg(avg(to_indicator(col("is_bad")))).first()[0]
    )
    if base_rate in (None, 0.0, 1.0):
        risk = lit(0.5 if base_rate is None else base_rate)
    else:
        invoices = lookup(
            invoices,
            checkpoint(_compute_account_log_odds(invoices, base_rate)),
            ["acct_no", "month"],
            "inner",
        )
        risk = _fit_risk_model(invoices.filter("NOT is_new"))
    return invoices.filter("is_new").select(
        "doc_no", "acct_no", F.round(risk, 6).alias("risk"), "is_bad"
    )


def settlement_delay_estimate(
    spark: SparkSession,
    source: str,
    *,
    learn_until: date = DEFAULT_TRAIN_UNTIL,
    score_until: date = DEFAULT_SCORE_UNTIL,
) -> DataFrame:
    """Predict how many days after its due date each new invoice will be settled, assuming it is settled.

    The median minimises absolute error, so the estimate is the account's median delay, shrunk towards
    the global median if it has little history. A due date before the invoice date is a data entry error,
    so that delay is measured from the invoice date. Delays are whole days, which bounds the median's memory use.
    """
    effective_due_day = greatest("due_day", "inv_day")
    was_settled = col("settled_day") < as_date(learn_until)
    invoices = checkpoint(
        invoice_settlements(Ledger(spark, source)).select(
            *("doc_no", "acct_no", "inv_day", "due_day", "days_late"),
            when(was_settled, days_between(effective_due_day, "settled_day")).alias(
                "delay"
            ),
        )
    )
    global_median = invoices.agg(null_to_zero(median("delay"))).first()[0]
    account_weight = count("delay") / (count("delay") + _PRIOR_WEIGHT)
    account_offsets = invoices.groupBy("acct_no").agg(
        ((median("delay") - global_median) * account_weight).alias("habit")
    )
    prediction = (
        days_between("due_day", effective_due_day)
        + global_median
        + null_to_zero("habit")
    )
    return lookup(
        invoices.filter(_is_invoiced_between(learn_until, score_until)),
        account_offsets,
        "acct_no",
    ).select(
        "doc_no",
        "acct_no",
        "due_day",
        prediction.alias("predicted_days_late"),
        "days_late",
    )


def _is_invoiced_between(start_date: date, end_date: date) -> Column:
    return col("inv_day").between(as_date(start_date), as_date(end_date))


def _get_month_index(day: Column) -> Column:
    return year(day) * 12 + month(day)


def _compute_account_log_odds(invoices: DataFrame, base_rate: float) -> DataFrame:
    """Return each account's smoothed log-odds of late payment at the start of each month with an invoice or outcome."""
    outcomes = invoices.filter("NOT is_new").selectExpr(
        "acct_no", "known_from AS month", "is_bad"
    )
    account_months = outcomes.unionByName(
        invoices.select("acct_no", "month"), allowMissingColumns=True
    )
    counts = account_months.groupBy("acct_no", "month").agg(
        count("is_bad").alias("known"), count_if("is_bad").alias("bad")
    )
    account_window = Window.partitionBy("acct_no").orderBy("month")
    features = []
    for name, window in {
        "record": account_window,
        "recent_record": account_window.rangeBetween(1 - _RECENT_MONTHS, 0),
    }.items():
        bad_count = F.sum("bad").over(window) + _PRIOR_WEIGHT * base_rate
        total_count = F.sum("known").over(window) + _PRIOR_WEIGHT
        features.append(
            F.round(log(bad_count / (total_count - bad_count)), 1).alias(name)
        )
    return counts.select("acct_no", "month", *features)


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit on rounded features weighted by row count, so that each optimiser iteration scans a small table."""
    weighted_df = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(
        train_df.groupBy(
            *_FEATURE_COLUMNS, to_indicator(col("is_bad")).alias("label")
        ).count()
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-5
    ).fit(checkpoint(weighted_df))
    coefficients = zip(
        _FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True
    )
    log_odds = sum(
        (col(name) * coef for name, coef in coefficients), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
