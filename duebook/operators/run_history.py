"""Query the audit logs of previous reminder runs for run totals and the next available run labels."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)

from duebook.functions.columns import any_of
from duebook.functions.money import null_to_zero, sum_cents
from duebook.functions.text import string_array
from duebook.operators.messages import DRY_RUN, FAILED, QUEUED, SKIPPED, SUCCESS
from duebook.operators.statements import STATEMENT_KEY, Targets, is_in_targets
from duebook.settings import RunMode

DEFAULT_MODE_NAME = "run"

_RUN_LABEL_PATTERN = r"\A(.+) ([1-9][0-9]{0,8})\)\z"


def run_label(run_date: date, mode: str, run_no: int) -> str:
    """The name of a run, like ``2025-06-30 (dry-run 2)``."""
    return f"{run_date.isoformat()} ({_normalize_mode_name(mode)} {run_no})"


def matches_run_modes(*modes: RunMode) -> Column:
    """Return a condition matching log rows from runs in any of the given modes."""
    return any_of(col("run_label").contains(f"({mode} ") for mode in modes)


def matches_run_day_and_mode(run_date: date, mode: str) -> Column:
    """Return a condition matching log rows from runs with the given date and mode."""
    return col("run_label").startswith(
        f"{run_date.isoformat()} ({_normalize_mode_name(mode)} "
    )


def is_send_attempt() -> Column:
    """Return a condition matching log rows for messages submitted to the mail server, successfully or not."""
    return col("status").isin(SUCCESS, FAILED)


def get_next_run_labels(
    run_log: DataFrame, run_days: DataFrame, modes: Iterable[str]
) -> DataFrame:
    """Return the label with the lowest unused run number for each ``run_day`` in ``run_days`` and each mode."""
    day_modes = run_days.select(
        "run_day",
        explode(string_array(dict.fromkeys(map(_normalize_mode_name, modes)))).alias(
            "run_mode"
        ),
    )
    day_modes = day_modes.withColumn(
        "stem", format_string("%s (%s", col("run_day").cast("string"), "run_mode")
    )
    labels = (
        run_log.select("run_label")
        .distinct()
        .filter(col("run_label").rlike(_RUN_LABEL_PATTERN))
    )
    used = labels.select(
        regexp_extract("run_label", _RUN_LABEL_PATTERN, 1).alias("stem"),
        regexp_extract("run_label", _RUN_LABEL_PATTERN, 2)
        .try_cast("int")
        .alias("run_no"),
    )
    # The lowest unused run number is either 1 or a used number plus 1.
    candidates = day_modes.select("stem", lit(1).alias("run_no")).union(
        used.selectExpr("stem", "run_no + 1")
    )
    next_unused = (
        candidates.join(used, ["stem", "run_no"], "left_anti")
        .groupBy("stem")
        .agg(F.min("run_no").alias("run_no"))
    )
    label = format_string("%s %d)", "stem", "run_no").alias("run_label")
    return day_modes.join(next_unused, "stem").select(
        "run_day", "run_mode", "run_no", label
    )


def build_outcome_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Build outcome counts over log rows, optionally filtered by ``condition``. Dry-run rows count as successes."""
    is_included = lit(True) if condition is None else condition
    status = col("status")
    return {
        "statements": count_if(is_included),
        "succeeded": count_if(is_included & status.isin(SUCCESS, DRY_RUN)),
        "queued": count_if(is_included & (status == QUEUED)),
        "failed": count_if(is_included & (status == FAILED)),
        "skipped": count_if(is_included & (status == SKIPPED)),
        "invoice_count": null_to_zero(F.sum(when(is_included, col("invoice_count")))),
    }


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return the totals for each run after deduplicating log rows."""
    return (
        run_log.distinct()
        .groupBy("run_label")
        .agg(
            *(
                aggregate.alias(name)
                for name, aggregate in build_outcome_aggregates().items()
            ),
            sum_cents("total_amount").alias("total_amount"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )


def summarize_trials(run_log: DataFrame, targets: Targets) -> DataFrame:
    """Summarize the projected outcomes of the trial target statements for each dry run."""
    dry_runs = run_log.filter(matches_run_modes(RunMode.DRY_RUN))
    is_target = is_in_targets(targets)
    # Non-target rows only contribute their run label, so they are deduplicated before the shuffle.
    rows = (
        dry_runs.filter(is_target)
        .unionByName(dry_runs.select("run_label"), allowMissingColumns=True)
        .distinct()
    )
    counts = build_outcome_aggregates(is_target)
    target_count = lit(len(set(targets))).cast("long")
    return rows.groupBy("run_label").agg(
        target_count.alias("configured_targets"),
        counts["statements"].alias("matched_statements"),
        counts["invoice_count"].alias("matched_invoices"),
        counts["succeeded"].alias("would_send"),
        counts["failed"].alias("would_fail"),
        counts["skipped"].alias("skipped"),
        (target_count - count_distinct(when(is_target, struct(*STATEMENT_KEY)))).alias(
            "missing_targets"
        ),
    )


def _normalize_mode_name(mode: str) -> str:
    return mode.strip() or DEFAULT_MODE_NAME
