"""Overdue list history: an incrementally updated snapshot and a backfill of past weeks."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from duebook.functions.dates import as_date, days_between, as_timestamp, weekly_dates
from duebook.functions.money import sum_cents
from duebook.operators.timeline import AS_OF_COLUMN, get_overdue_by_cutoff
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from duebook.sources.ledger import Ledger
from duebook.sources.stored_tables import DailyTable, KeyedTable
from duebook.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)

SNAPSHOT_KEY = ["company_no", "customer_name", "invoice_no"]
DEFAULT_LAST_WEEK = DEFAULT_AS_OF.date()
DEFAULT_FIRST_WEEK = DEFAULT_LAST_WEEK - timedelta(weeks=25)
DEFAULT_RUN_TIME = DEFAULT_AS_OF.time()


def overdue_snapshot_merge(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    out: str | None = None,
) -> DataFrame:
    """Merge the current overdue list into the stored snapshot and report which invoices are new, changed or cleared.

    The snapshot is stored in ``out/snapshot`` and the change report in ``out/changes``. If no snapshot
    exists, it is first initialised as of one week before ``as_of``.
    """
    folder = resolve_output_folder(spark, out, "overdue-snapshot")
    snapshot_table = KeyedTable(spark, f"{folder}/snapshot", SNAPSHOT_KEY)
    cutoffs = (
        [as_of] if snapshot_table.exists() else [as_of - timedelta(weeks=1), as_of]
    )
    overdue = get_overdue_by_cutoff(Ledger(spark, source), cutoffs, rules)
    snapshots = checkpoint(
        overdue.groupBy(AS_OF_COLUMN, *SNAPSHOT_KEY).agg(
            sum_cents("c_oa").alias("amount")
        )
    )
    is_current = col(AS_OF_COLUMN) == as_timestamp(as_of)
    if not snapshot_table.exists():
        snapshot_table.replace(snapshots.filter(~is_current).drop(AS_OF_COLUMN))

    report_table = KeyedTable(spark, f"{folder}/changes")
    report_table.replace(
        compare_snapshots(snapshot_table.read(), snapshots.filter(is_current))
    )
    report = report_table.read()
    changes = report.filter("change_type != 'unchanged'").withColumnRenamed(
        "new_amount", "amount"
    )
    snapshot_table.merge(changes, delete=col("change_type") == "cleared")
    return report


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return every invoice in either snapshot with its old amount, new amount and change type."""
    combined = old_df.select(
        *SNAPSHOT_KEY, col("amount").alias("old_amount")
    ).unionByName(
        new_df.select(*SNAPSHOT_KEY, col("amount").alias("new_amount")),
        allowMissingColumns=True,
    )
    before = F.max("old_amount")
    after = F.max("new_amount")
    change_type = (
        when(before.isNull(), "new")
        .when(after.isNull(), "cleared")
        .when(before != after, "changed")
    )
    return combined.groupBy(SNAPSHOT_KEY).agg(
        change_type.otherwise("unchanged").alias("change_type"),
        before.alias("old_amount"),
        after.alias("new_amount"),
    )


def overdue_weekly_backfill(
    spark: SparkSession,
    source: str,
    *,
    first_week: date = DEFAULT_FIRST_WEEK,
    last_week: date = DEFAULT_LAST_WEEK,
    run_time: time = DEFAULT_RUN_TIME,
    recompute: bool = False,
    weeks_per_pass: int = 9,
    rules: Rules = DEFAULT_RULES,
    out: str | None = None,
) -> DataFrame:
    """Backfill the overdue list for every week in a range and return weekly totals by company.

    Weeks already stored are skipped, so an interrupted backfill resumes where it stopped;
    ``recompute`` overwrites them instead. The ledger is processed once for all weeks, and the
    result is committed in batches of ``weeks_per_pass`` weeks.
    """
    weeks = weekly_dates(first_week, last_week)
    if not weeks:
        raise ValueError(
            f"the first week {first_week} lies after the last week {last_week}"
        )
    ledger = Ledger(spark, source)
    history_table = DailyTable(
        spark, resolve_output_folder(spark, out, "overdue-weeks"), "as_of_day"
    )
    pending_weeks = weeks if recompute else sorted(set(weeks) - history_table.days())
    if pending_weeks:
        overdue = get_overdue_by_cutoff(
            ledger,
            [datetime.combine(day, run_time) for day in pending_weeks],
            rules,
            reusable=True,
        )
        snapshots = overdue.withColumn("as_of_day", as_date(AS_OF_COLUMN)).drop(
            AS_OF_COLUMN
        )
        for start in range(0, len(pending_weeks), weeks_per_pass):
            batch_dates = pending_weeks[start : start + weeks_per_pass]
            history_table.store(
                snapshots.filter(col("as_of_day").isin(batch_dates)), batch_dates
            )
            logger.info(
                "Stored %d weeks from %s to %s.",
                len(batch_dates),
                batch_dates[0],
                batch_dates[-1],
            )

    return (
        history_table.read()
        .filter(col("as_of_day").isin(weeks))
        .groupBy("as_of_day", "company_no")
        .agg(
            count("*").alias("invoice_rows"),
            count_distinct("customer_name").alias("customers"),
            sum_cents("oa").alias("total_oa"),
            sum_cents("c_oa").alias("total_c_oa"),
            F.max(days_between("due_date", "as_of_day")).alias("max_days_overdue"),
        )
    )
