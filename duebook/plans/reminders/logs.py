"""Run log jobs: summaries, next available run labels, CSV export and retention."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from duebook.functions.dates import as_date, as_timestamp
from duebook.operators import run_history
from duebook.operators.joins import lookup
from duebook.plans.reminders.delivery import read_full_history
from duebook.settings import DEFAULT_AS_OF, DEFAULT_MAIL, MailSettings, RunMode
from duebook.sources.ledger import Ledger
from duebook.sources.run_store import read_run_logs, write_run_logs
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import resolve_output_folder, write_table

logger = logging.getLogger(__name__)


def run_summary(
    spark: SparkSession, source: str, *, runs: str | None = None
) -> DataFrame:
    """Count the processed, sent, failed and skipped statements for each run in the log or the ``runs`` folder."""
    return run_history.summarize_runs(
        read_full_history(Ledger(spark, source), runs)
    ).drop("queued")


def trial_summary(
    spark: SparkSession,
    source: str,
    *,
    runs: str | None = None,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Summarize the simulated trial-list outcomes of each dry run in the log or the ``runs`` folder."""
    return run_history.summarize_trials(
        read_full_history(Ledger(spark, source), runs), mail.trial_targets
    )


def next_run_labels(
    spark: SparkSession,
    source: str,
    *,
    runs: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the next available run label per mode for the ``as_of`` date and every day in the log or ``runs``."""
    history = read_full_history(Ledger(spark, source), runs)
    days = (
        history.select(as_date("logged_at").alias("run_day"))
        .union(spark.range(1).select(as_date(as_of)))
        .distinct()
    )
    return run_history.get_next_run_labels(
        history, days, [*RunMode, run_history.DEFAULT_MODE_NAME]
    )


def run_log_csv_export(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Export each run's log as CSV to the new folder ``out``, then read the logs back and return them."""
    folder = resolve_output_folder(spark, out, "run-logs")
    write_run_logs(Ledger(spark, source)["reminder_log"], folder)
    return read_run_logs(spark, folder)


def run_log_retention(
    spark: SparkSession,
    source: str,
    *,
    keep_days: int = 90,
    as_of: datetime = DEFAULT_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Update the stored log in ``out/log``: ingest new rows, expire old runs and deduplicate.

    Before a run is removed, its totals are upserted into ``out/expired_runs`` and its archived letter names into
    ``out/letters_to_remove``, so the job can be interrupted at any point without losing either. The log is rewritten
    only if it has changed. Rows that are already expired at ingestion are never stored; other expired rows remain
    on disk until the superseded table versions, which the job logs, are deleted.
    """
    folder = resolve_output_folder(spark, out, "run-log-retention")
    log_table = KeyedTable(spark, f"{folder}/log")
    summary_table = KeyedTable(spark, f"{folder}/expired_runs", ["run_label"])
    combined_df = _append_new_rows(
        log_table, summary_table, Ledger(spark, source)["reminder_log"]
    )
    retention_cutoff = as_timestamp(as_of.date() - timedelta(days=keep_days))
    run_stats = write_table(
        combined_df.groupBy("run_label").agg(
            when(F.max("logged_at") < retention_cutoff, "expired")
            .otherwise("kept")
            .alias("outcome"),
            F.max("logged_at").alias("last_logged_at"),
            count("*").alias("rows_before"),
            bool_or("is_new").alias("has_news"),
        )
    )
    expired_labels = run_stats.filter("outcome = 'expired'").select("run_label")
    expired_df, retained_df = (
        lookup(combined_df.drop("is_new"), expired_labels, "run_label", how)
        for how in ("semi", "anti")
    )
    letters = (
        expired_df.filter(col("saved_file") != "")
        .select("run_label", "saved_file")
        .distinct()
    )

    if not (
        log_table.exists()
        and run_stats.filter("outcome = 'expired' OR has_news").isEmpty()
    ):
        KeyedTable(spark, f"{folder}/letters_to_remove", letters.columns).merge(letters)
        summary_table.merge(run_history.summarize_runs(expired_df))
        log_table.replace(retained_df.distinct().hint("rebalance", "run_label"))
        logger.info(
            "These copies of the log are no longer needed: %s", log_table.superseded()
        )

    return (
        run_stats.join(
            log_table.read().groupBy("run_label").agg(count("*").alias("rows_after")),
            "run_label",
            "left",
        )
        .join(
            letters.groupBy("run_label").agg(count("*").alias("letters_to_remove")),
            "run_label",
            "left",
        )
        .fillna(0, ["rows_after", "letters_to_remove"])
        .drop("has_news")
    )


def _append_new_rows(
    log_table: KeyedTable, summary_table: KeyedTable, source_df: DataFrame
) -> DataFrame:
    """Union the stored log with the ``source_df`` rows not already stored or purged, flagging them as ``is_new``."""
    if not log_table.exists():
        return source_df.withColumn("is_new", lit(True))
    run_end_times = source_df.groupBy("run_label").agg(
        F.max("logged_at").alias("latest")
    )
    purged_labels = (
        summary_table.read()
        .join(run_end_times, "run_label")
        .filter("latest <= ended_at")
        .select("run_label")
    )
    new_rows = lookup(source_df, purged_labels, "run_label", "left_anti").subtract(
        log_table.read().select(source_df.columns)
    )
    return (
        log_table.read()
        .withColumn("is_new", lit(False))
        .unionByName(write_table(new_rows).withColumn("is_new", lit(True)))
    )
