"""Streaming alerts for overused credits, reminder delivery failures and mail outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    window,
)

from duebook.functions.columns import all_not_null
from duebook.functions.money import MONEY_SUM_TYPE, null_to_zero, sum_money
from duebook.operators.credits import LINE_KEY, get_credit_cheques, filter_paid_refunds
from duebook.operators.joins import broadcast_if_small, lookup
from duebook.operators.messages import FAILED, SUCCESS
from duebook.operators.run_history import matches_run_modes, is_send_attempt
from duebook.operators.statements import STATEMENT_KEY
from duebook.settings import RunMode
from duebook.sources.ledger import Ledger, normalize_keys
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import checkpoint, resolve_output_folder
from duebook.streaming.feeds import (
    read_table_stream,
    run_available_now,
    create_empty_batch,
    create_batch_writer,
    create_update_writer,
)
from duebook.streaming.seen import BATCH_COLUMN, DeduplicationStore


def stream_credit_overuse(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Maintain an alert in ``out/alerts`` for each credit whose cheques and refunds exceed its value.

    The alert is deleted if a reversal brings the usage back within the credit's value.
    """
    output_dir = resolve_output_folder(spark, out, "credit-overuse")
    credits_df = Ledger(spark, source)["credits"].filter("doc_total < 0")
    credit_value = F.max(null_to_zero("void_total") - col("doc_total")).cast(
        MONEY_SUM_TYPE
    )
    credit_values_df = checkpoint(
        credits_df.groupBy(LINE_KEY).agg(credit_value.alias("worth"))
    )
    cheques_df = get_credit_cheques(
        normalize_keys(read_table_stream(spark, source, "check_headers"))
    ).select(*LINE_KEY, "applied")
    refunds_df = filter_paid_refunds(
        normalize_keys(read_table_stream(spark, source, "refunds"))
    ).select(*LINE_KEY, "doc_total")
    usage_df = cheques_df.union(refunds_df).filter(all_not_null(*LINE_KEY))
    totals_df = usage_df.groupBy(LINE_KEY).agg(
        count("*").alias("uses"), sum_money("applied").alias("used")
    )
    alerts_table = KeyedTable(spark, f"{output_dir}/alerts", LINE_KEY)

    def update_alerts(batch_df: DataFrame) -> None:
        changed_df = broadcast_if_small(batch_df)
        excess_df = credit_values_df.join(changed_df, LINE_KEY).withColumn(
            "excess", expr("used - worth")
        )
        alerts_table.replace_groups(
            changed_df.select(LINE_KEY), excess_df.filter("excess >= 0.01")
        )

    run_available_now(
        spark, create_update_writer(totals_df, update_alerts, f"{output_dir}/progress")
    )
    if not alerts_table.exists():
        update_alerts(create_empty_batch(totals_df))
    return alerts_table.read()


def stream_failure_alerts(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Maintain an alert in ``out/alerts`` for each customer with failed live reminders since their last success.

    A late-arriving success can resolve some failures and leave others open, so attempts are stored in a table
    and each micro-batch recomputes the alerts for the affected customers.
    """
    output_dir = resolve_output_folder(spark, out, "failure-alerts")
    is_live_attempt = (
        is_send_attempt()
        & matches_run_modes(RunMode.PROD, RunMode.TRIAL)
        & all_not_null(*STATEMENT_KEY)
    )
    attempts_table = KeyedTable(
        spark, f"{output_dir}/attempts", [*STATEMENT_KEY, "logged_at", "status"]
    )
    alerts_table = KeyedTable(spark, f"{output_dir}/alerts", STATEMENT_KEY)
    attempts_df = read_table_stream(spark, source, "reminder_log").filter(
        is_live_attempt
    )
    deduplicated_df = attempts_df.groupBy(attempts_table.key).agg(
        F.max("total_amount").alias("total_amount")
    )

    def update_alerts(batch_df: DataFrame) -> None:
        changed_df = checkpoint(batch_df)
        attempts_table.merge(changed_df)
        customers_df = broadcast_if_small(changed_df.select(STATEMENT_KEY).distinct())
        alerts_table.replace_groups(
            customers_df,
            summarize_unresolved_failures(
                checkpoint(attempts_table.read(among=customers_df))
            ),
        )

    run_available_now(
        spark,
        create_update_writer(deduplicated_df, update_alerts, f"{output_dir}/progress"),
    )
    if not alerts_table.exists():
        update_alerts(create_empty_batch(deduplicated_df))
    return alerts_table.read()


def summarize_unresolved_failures(attempts_df: DataFrame) -> DataFrame:
    """Summarize failures since the last success per customer and company. Expects deduplicated attempts."""
    successes_df = attempts_df.filter(col("status") == SUCCESS)
    last_success_df = successes_df.groupBy(STATEMENT_KEY).agg(
        F.max("logged_at").alias("last_success_at")
    )
    return (
        lookup(
            attempts_df.filter(col("status") == FAILED), last_success_df, STATEMENT_KEY
        )
        .filter("last_success_at IS NULL OR logged_at > last_success_at")
        .groupBy(STATEMENT_KEY)
        .agg(
            count("*").alias("failures"),
            F.min("logged_at").alias("first_failed_at"),
            F.max("logged_at").alias("last_failed_at"),
            F.max("last_success_at").alias("last_success_at"),
            max_by("total_amount", "logged_at").alias("total_amount"),
        )
    )


def stream_mail_outages(
    spark: SparkSession, source: str, *, min_attempts: int = 5, out: str | None = None
) -> DataFrame:
    """Maintain attempt and failure counts per run and 30-minute sliding window in ``out/windows``.

    A window is flagged as an outage if it has at least ``min_attempts`` attempts and half or more failed.
    """
    output_dir = resolve_output_folder(spark, out, "mail-outages")
    attempts_df = read_table_stream(spark, source, "reminder_log").filter(
        is_send_attempt()
    )
    dedup_store = DeduplicationStore(attempts_df, f"{output_dir}/seen", "logged_at")
    windows_table = KeyedTable(
        spark, f"{output_dir}/windows", ["run_label", "window_start"]
    )

    def update_windows(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = dedup_store.read(
            dedup_store.add(batch_df, batch_id), timedelta(minutes=30)
        )
        windows_table.merge(
            detect_outage_windows(
                candidates_df, min_attempts, col(BATCH_COLUMN) == batch_id
            )
        )

    run_available_now(
        spark,
        create_batch_writer(attempts_df, update_windows, f"{output_dir}/progress"),
    )
    return (
        windows_table.read()
        if windows_table.exists()
        else detect_outage_windows(
            create_empty_batch(attempts_df), min_attempts, lit(True)
        )
    )


def detect_outage_windows(
    attempts_df: DataFrame, min_attempts: int, is_new: Column
) -> DataFrame:
    """Return counts and an outage flag per run and window with a new attempt. Expects deduplicated attempts."""
    counts_df = attempts_df.groupBy(
        "run_label", window("logged_at", "30 minutes", "10 minutes")
    ).agg(
        count("*").alias("attempts"),
        count_if(col("status") == FAILED).alias("failures"),
        bool_or(is_new).alias("has_news"),
    )
    is_outage = (col("attempts") >= min_attempts) & (
        2 * col("failures") >= col("attempts")
    )
    return counts_df.filter("has_news").select(
        "run_label",
        col("window.start").alias("window_start"),
        "attempts",
        "failures",
        is_outage.alias("is_outage"),
    )
