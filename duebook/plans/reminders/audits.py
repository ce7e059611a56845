"""Reminder audits: duplicate reminders, consecutive reminder streaks and payments after a reminder.

Each audit reads the ledger's log, plus the runs in the ``runs`` folder if one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import as_date
from duebook.functions.money import ratio, sum_money
from duebook.operators.joins import lookup
from duebook.operators.messages import SUCCESS
from duebook.operators.run_history import matches_run_modes
from duebook.operators.settlements import receipts
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.reminders.delivery import read_full_history
from duebook.settings import RunMode
from duebook.sources.ledger import Ledger


def repeat_reminder_audit(
    spark: SparkSession, source: str, *, runs: str | None = None
) -> DataFrame:
    """Find customer addresses that received multiple reminders on one day; ``repeats`` counts the duplicates."""
    is_sent_to_customer = matches_run_modes(RunMode.PROD, RunMode.TRIAL) & (
        col("status") == SUCCESS
    )
    sent_df = read_full_history(Ledger(spark, source), runs).filter(is_sent_to_customer)
    deliveries = (
        sent_df.select(
            "run_label",
            *STATEMENT_KEY,
            "logged_at",
            explode(split("to_list", ",")).alias("address"),
        )
        .withColumn("address", lower(trim("address")))
        .filter(col("address") != "")
        .distinct()
    )
    return (
        deliveries.groupBy("address", as_date("logged_at").alias("sent_day"))
        .agg(
            count("*").alias("messages"),
            count_distinct(struct(*STATEMENT_KEY)).alias("statements"),
        )
        .filter("messages > 1")
        .withColumn("repeats", col("messages") - col("statements"))
    )


def reminder_streaks(
    spark: SparkSession, source: str, *, min_runs: int = 4, runs: str | None = None
) -> DataFrame:
    """Find escalation candidates: customers included on at least ``min_runs`` consecutive production run days.

    A week without a run does not break a streak. Each customer's rows are aggregated to one per day before
    sorting, so the window partition size is bounded by the number of calendar days.
    """
    history = read_full_history(Ledger(spark, source), runs)
    daily_statements = _get_live_statements(history).join(
        broadcast(_get_live_run_days(history)), "run_day"
    )
    row_number = F.row_number().over(
        Window.partitionBy(STATEMENT_KEY).orderBy("day_no")
    )
    streaks = (
        daily_statements.withColumn("days_missed", col("day_no") - row_number)
        .groupBy(*STATEMENT_KEY, "days_missed")
        .agg(
            F.min("run_day").alias("first_day"),
            F.max("run_day").alias("last_day"),
            count("*").alias("run_days"),
            count_if("reached").alias("days_reached"),
            F.max("amount").alias("peak_amount"),
        )
    )
    return streaks.filter(col("run_days") >= min_runs).drop("days_missed")


def reminder_effectiveness(
    spark: SparkSession, source: str, *, within_days: int = 7, runs: str | None = None
) -> DataFrame:
    """Count the customers who made a payment within ``within_days``, by production run day and delivery outcome."""
    ledger = Ledger(spark, source)
    history = read_full_history(ledger, runs)
    days_after_run = sequence(date_add("run_day", 1), date_add("run_day", within_days))
    attribution_days = _get_live_run_days(history).select(
        "run_day", explode(days_after_run).alias("day")
    )
    receipts_by_document = (
        receipts(ledger["check_lines"])
        .filter("amount > 0")
        .join(broadcast(attribution_days), as_date("applied_at") == col("day"))
        .groupBy("doc_no", "run_day")
        .agg(F.sum("amount").alias("amount"))
    )
    documents = ledger["ar_documents"].select(*STATEMENT_KEY, "doc_no").distinct()
    receipts_by_statement = (
        lookup(documents, receipts_by_document, "doc_no", "inner")
        .groupBy(*STATEMENT_KEY, "run_day")
        .agg(F.sum("amount").alias("received"))
    )
    statements = (
        _get_live_statements(history)
        .join(receipts_by_statement, [*STATEMENT_KEY, "run_day"], "left")
        .withColumn("outcome", when(col("reached"), "reached").otherwise("not_reached"))
    )
    return statements.groupBy("run_day", "outcome").agg(
        count("*").alias("statements"),
        count("received").alias("statements_paid"),
        sum_money("received").alias("amount_received"),
        ratio(count("received"), count("*")).alias("paid_share"),
    )


def _get_live_run_days(history: DataFrame) -> DataFrame:
    """Return the production run days, numbered in order. With at most one row per day, this is safe to broadcast."""
    sorted_days = sort_array(collect_set(as_date("logged_at")))
    run_days_df = history.filter(matches_run_modes(RunMode.PROD)).agg(
        sorted_days.alias("days")
    )
    return run_days_df.select(posexplode("days").alias("day_no", "run_day"))


def _get_live_statements(history: DataFrame) -> DataFrame:
    """Aggregate the production run logs to one row per customer, company and run day."""
    return (
        history.filter(matches_run_modes(RunMode.PROD) & all_not_null(*STATEMENT_KEY))
        .groupBy(*STATEMENT_KEY, as_date("logged_at").alias("run_day"))
        .agg(
            (count_if(col("status") == SUCCESS) > 0).alias("reached"),
            F.max("total_amount").alias("amount"),
        )
    )
