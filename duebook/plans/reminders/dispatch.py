"""Steps shared by all reminder run modes: claiming a run label and writing the letters, log and totals.

This module does not send email. A run writes an outbox table for a mail relay to consume.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from duebook.operators import letters, messages, run_history
from duebook.operators.joins import join_nulls_equal
from duebook.operators.letters import CellSpec, Template
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.reminders.files import build_message_files
from duebook.settings import MailSettings, RunMode
from duebook.sources.paths import read_text
from duebook.sources.run_store import ARCHIVE, LOG, OUTBOX, RunStore
from duebook.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LetterTemplate:
    """The HTML template, column layout and subject line for one type of letter."""

    template: Template
    layout: Sequence[CellSpec]
    subject: str

    @classmethod
    def reminder(cls, spark: SparkSession, mail: MailSettings) -> LetterTemplate:
        """Load the reminder template, which has eight columns and uses the invoice currency."""
        template = Template.parse(read_text(spark, mail.template, "reminder.html"))
        return cls(template, letters.REMINDER_LAYOUT, messages.REMINDER_SUBJECT)

    @classmethod
    def basic(cls, spark: SparkSession, mail: MailSettings) -> LetterTemplate:
        """Load the basic account statement template, which has six columns and uses the base currency."""
        template = Template.parse(
            read_text(spark, mail.basic_template, "basic_statement.html")
        )
        return cls(template, letters.BASIC_LAYOUT, messages.BASIC_SUBJECT)


@dataclass(frozen=True)
class ReminderRun:
    """A uniquely labeled run and its output. ``statements`` is populated on the instance returned by ``write``."""

    store: RunStore
    label: str
    mode: RunMode
    run_time: datetime
    mail: MailSettings
    statements: DataFrame | None = None

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        mode: RunMode,
        run_time: datetime,
        mail: MailSettings,
        out: str | None,
        history: DataFrame | None = None,
        restartable: bool = False,
    ) -> ReminderRun:
        """Start a run by claiming the day's first label not used in ``history`` or by another run under ``out``.

        A ``restartable`` run reuses the label of an interrupted run, even if that label is already in the history.
        """
        run_day = run_time.date()
        used_labels: set[str] = set()
        if history is not None:
            same_day_df = (
                history.filter(run_history.matches_run_day_and_mode(run_day, mode))
                .select("run_label")
                .distinct()
            )
            used_labels = {row.run_label for row in same_day_df.collect()}
        candidates = (
            run_history.run_label(run_day, mode, number) for number in count(1)
        )
        store = RunStore(spark, resolve_output_folder(spark, out, "reminder-runs"))
        external_labels = used_labels - set(store.labels(OUTBOX))
        label = store.claim(
            (label for label in candidates if label not in external_labels),
            "restart" if restartable else None,
        )
        return cls(store, label, mode, run_time, mail)

    @property
    def letter_dataset(self) -> str:
        """The target dataset for letters: the archive for dry runs, otherwise the outbox."""
        return ARCHIVE if self.mode is RunMode.DRY_RUN else OUTBOX

    def write(
        self,
        statements: DataFrame,
        invoices: DataFrame,
        letter_template: LetterTemplate,
    ) -> ReminderRun:
        """Write the letters, audit log and totals for the addressed statements.

        Each output is written atomically, and outputs completed by an interrupted attempt are kept.
        """
        composed_df = checkpoint(self.compose(statements, letter_template))
        if not self.store.folder(self.letter_dataset, self.label).exists():
            self.write_letters(composed_df, invoices, letter_template)
        if not self.store.folder(LOG, self.label).exists():
            self.store.write_log(
                self.label,
                messages.build_run_log(composed_df, self.label, self.run_time),
            )
        totals = self._count(composed_df)
        self.store.write_totals(self.label, totals)
        logger.info("Run %s wrote %s: %s", self.label, self.folders(), totals)
        return replace(self, statements=composed_df)

    def folders(self) -> dict[str, str]:
        """Return the paths of the run's log and its outbox or archive, keyed by dataset."""
        return {
            dataset: str(self.store.folder(dataset, self.label))
            for dataset in (LOG, self.letter_dataset)
        }

    def compose(
        self, statements: DataFrame, letter_template: LetterTemplate
    ) -> DataFrame:
        """Add this run's status, message headers and file name to the addressed statements."""
        composed_df = messages.compose_messages(
            statements, self.mode, self.label, self.mail, letter_template.subject
        )
        return letters.statement_file_name(composed_df, self.run_time)

    def write_letters(
        self,
        composed_df: DataFrame,
        invoices: DataFrame,
        letter_template: LetterTemplate,
    ) -> None:
        """Render a letter for each statement that is not skipped and write it to the outbox or archive."""
        addressed_df = composed_df.filter(messages.is_addressed())
        rows_per_part = self.mail.rows_per_part
        envelopes = addressed_df.withColumns(
            {
                "part_count": letters.get_part_number("invoice_count", rows_per_part),
                "files": build_message_files(self.store.spark, self.mail),
            }
        )
        parts = letters.render_letters(
            addressed_df,
            invoices,
            letter_template.template,
            self.run_time.year,
            rows_per_part,
            letter_template.layout,
        )
        self.store.write_letters(self.letter_dataset, self.label, envelopes, parts)

    def log(self) -> DataFrame:
        """Read the run's audit log."""
        return self.store.read_log(self.label)

    def letter_parts(self) -> DataFrame:
        """Read the rendered letter bodies, one row per part."""
        return self.store.read_parts(self.letter_dataset, self.label)

    def envelopes(self) -> DataFrame:
        """Read the message metadata, one row per message, without the body."""
        return self.store.read_envelopes(self.letter_dataset, self.label)

    def totals(self) -> dict[str, object]:
        """Read the run's totals, with the totals for trial-list statements nested under ``trial_list``."""
        return self.store.read_totals(self.label)

    def report(self) -> DataFrame:
        """Return the audit log joined with each statement's message headers."""
        headers = [
            name
            for name in ("message_id", *messages.HEADER_COLUMNS)
            if name not in ("to_list", "cc_list")
        ]
        return join_nulls_equal(
            self.log(), self.envelopes().select(*STATEMENT_KEY, *headers), STATEMENT_KEY
        ).select(
            *("run_label", *STATEMENT_KEY, "trial", "status"),
            *("message_id", *messages.HEADER_COLUMNS, "invoice_count", "total_amount"),
        )

    def _count(self, composed_df: DataFrame) -> dict[str, object]:
        overall_aggs, trial_aggs = (
            [
                agg.alias(name)
                for name, agg in run_history.build_outcome_aggregates(condition).items()
            ]
            for condition in (None, col("is_trial"))
        )
        target_count = lit(len(set(self.mail.trial_targets))).alias(
            "configured_targets"
        )
        return (
            composed_df.agg(
                *overall_aggs, struct(target_count, *trial_aggs).alias("trial_list")
            )
            .first()
            .asDict(recursive=True)
        )
