"""Queries over stored run output: the run catalog and the letters archived by dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    max_by,
    min_by,
    when,
)

from duebook.functions.columns import all_of
from duebook.functions.money import null_to_zero, sum_cents
from duebook.operators import run_history
from duebook.operators.messages import DRY_RUN
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.reminders.delivery import read_stored_logs
from duebook.sources.ledger import Ledger
from duebook.sources.paths import SharedPath
from duebook.sources.run_store import ARCHIVE, LOG, OUTBOX, SAVED_FILE_FORMAT, RunStore
from duebook.sources.workspace import checkpoint

_LETTER_KEY = ["run_label", "message_id"]


def run_catalog(
    spark: SparkSession, runs: str, *, ledger: str | None = None
) -> DataFrame:
    """List the runs in the ``runs`` folder with their totals and output paths, without starting a new run.

    ``letters`` and ``messages`` count only the complete letters present in storage. If ``ledger`` is given,
    runs found only in its log are also listed, with origin ``imported``.
    """
    store = RunStore(spark, runs)
    catalog = run_history.summarize_runs(read_stored_logs(store)).withColumn(
        "origin", lit("own")
    )
    for name, dataset in {"letters": ARCHIVE, "messages": OUTBOX}.items():
        counts = (
            _summarize_complete_letters(store, dataset)
            .groupBy("run_label")
            .agg(count("*").alias(name))
        )
        catalog = catalog.join(counts, "run_label", "left").withColumn(
            name, null_to_zero(name)
        )
    for dataset in (LOG, ARCHIVE, OUTBOX):
        folder = concat(lit(str(store.folder(dataset, ""))), "run_label")
        catalog = catalog.withColumn(
            f"{dataset}_path",
            when(col("run_label").isin(store.labels(dataset)), folder),
        )
    if ledger is not None:
        imported = run_history.summarize_runs(
            Ledger(spark, ledger)["reminder_log"]
        ).join(catalog, "run_label", "left_anti")
        catalog = catalog.unionByName(
            imported.withColumn("origin", lit("imported")), allowMissingColumns=True
        )
    return catalog.select(
        "run_label",
        "origin",
        *catalog.drop("run_label", "origin", "started_at", "ended_at").columns,
    )


def archived_letter_lookup(
    spark: SparkSession,
    runs: str,
    *,
    label: str | None = None,
    customer: str | None = None,
    company: int | None = None,
    html_file: str | None = None,
) -> DataFrame:
    """Join the log rows of stored dry runs to their archived letters and return a summary of each letter.

    ``label``, ``customer`` and ``company`` are optional filters. If exactly one letter matches, it can be written
    to ``html_file``, which must not exist yet. Raises ``FileNotFoundError`` if a letter is missing or incomplete.
    """
    store = RunStore(spark, runs)
    filters = {
        "run_label": label,
        "customer_name": customer,
        "company_no": company,
        "status": DRY_RUN,
    }
    log_df = store.read_logs().filter(
        all_of(
            col(name) == value for name, value in filters.items() if value is not None
        )
    )
    letters = _summarize_complete_letters(store, ARCHIVE).filter(
        lit(label is None) | (col("run_label") == label)
    )
    files_df = letters.withColumn(
        "saved_file", format_string(SAVED_FILE_FORMAT, *_LETTER_KEY, "file_name")
    ).drop("run_label")
    joined_df = checkpoint(
        log_df.select("run_label", *STATEMENT_KEY, "saved_file").join(
            files_df, "saved_file", "left"
        )
    )
    if (
        unmatched_row := joined_df.filter("message_id IS NULL")
        .select("run_label", *STATEMENT_KEY, "saved_file")
        .first()
    ):
        raise FileNotFoundError(
            f"the letter of {unmatched_row.asDict()} is missing or incomplete"
        )
    if html_file is not None:
        _write_letter(store, joined_df, SharedPath(spark, html_file))
    summary_columns = (
        "file_name",
        "letter_rows",
        "letter_amount",
        "first_invoice",
        "last_invoice",
    )
    return joined_df.select("run_label", *STATEMENT_KEY, "saved_file", *summary_columns)


def _summarize_complete_letters(store: RunStore, dataset: str) -> DataFrame:
    """Summarize each stored letter that has an envelope and every part exactly once, without reading the HTML."""
    parts = (
        store.read_parts(dataset)
        .groupBy(_LETTER_KEY)
        .agg(
            count("*").alias("parts"),
            F.sum("part_no").alias("part_numbers"),
            F.sum(col("last_line") - col("first_line") + 1).alias("letter_rows"),
            sum_cents("part_amount").alias("letter_amount"),
            min_by("first_invoice", "part_no").alias("first_invoice"),
            max_by("last_invoice", "part_no").alias("last_invoice"),
        )
    )
    letters = (
        store.read_envelopes(dataset)
        .select(*_LETTER_KEY, "file_name", "part_count")
        .join(parts, _LETTER_KEY)
    )
    return letters.filter(
        "parts = part_count AND 2 * part_numbers = parts * (parts + 1)"
    )


def _write_letter(store: RunStore, letters: DataFrame, output_path: SharedPath) -> None:
    letter_keys = letters.select(_LETTER_KEY).take(2)
    if len(letter_keys) != 1:
        raise ValueError(
            "label, customer and company must name exactly one letter to write"
        )
    ((label, message_id),) = letter_keys
    parts = (
        store.read_parts(ARCHIVE, label)
        .filter(col("message_id") == message_id)
        .orderBy("part_no")
    )
    temp_path = output_path.draft()
    temp_path.create(part.html for part in parts.select("html").toLocalIterator())
    temp_path.move_to(output_path)
