"""Traceable pipeline steps from overdue invoices to messages, letters and the audit log."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, octet_length

from duebook.functions.dates import as_date
from duebook.functions.text import format_address_header
from duebook.operators import contacts, letters, messages, run_history, statements
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.reminders.dispatch import ReminderRun, LetterTemplate
from duebook.plans.reminders.runs import RunOptions, run_reminders
from duebook.plans.trace.stages import TraceOptions, PipelineStages
from duebook.settings import RunMode
from duebook.sources.run_store import read_run_logs, write_run_logs
from duebook.sources.workspace import checkpoint, resolve_output_folder

PREVIEW_LABEL = "preview"

_CELL_COLUMNS = [
    *STATEMENT_KEY,
    "invoice_no",
    "due_date",
    *(cell.name for cell in letters.REMINDER_LAYOUT),
]
_PART_COLUMNS = ["part_no", "part_count", "html"]


def contacts_to(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the contacts used as To recipients of reminders."""
    return _get_contacts_in_role(PipelineStages(spark, source, **options), contacts.TO)


def contacts_cc(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the contacts used as CC recipients, including internal sender mailboxes."""
    return _get_contacts_in_role(PipelineStages(spark, source, **options), contacts.CC)


def contacts_from(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the internal contacts used as reminder senders."""
    return _get_contacts_in_role(
        PipelineStages(spark, source, **options), contacts.FROM
    )


def statement_groups(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the aggregated statements before email addresses are added."""
    return PipelineStages(spark, source, **options).groups


def statement_totals(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the invoice count and total amount for each statement."""
    return PipelineStages(spark, source, **options).groups.select(
        *STATEMENT_KEY, "invoice_count", "total_amount"
    )


def statement_account(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the account used to look up each statement's recipients, along with its source invoice."""
    invoices = PipelineStages(spark, source, **options).invoices
    first_accounts = invoices.groupBy(STATEMENT_KEY).agg(
        statements.get_first_account(invoices).alias("first")
    )
    return first_accounts.select(*STATEMENT_KEY, "first.*")


def select_statements(
    spark: SparkSession,
    source: str,
    *,
    customer: str | None = "Quorvanth Airways",
    company: int | None = None,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Return the statements that a single-customer preview would include."""
    return statements.select_statements(
        PipelineStages(spark, source, **options).groups, customer, company
    )


def trial_targets(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return all statements, flagging those that a trial run would include."""
    stages = PipelineStages(spark, source, **options)
    return statements.trial_targets(
        stages.groups.select(STATEMENT_KEY), stages.mail.trial_targets
    )


def company_reply_to(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the Reply-To address for each statement."""
    stages = PipelineStages(spark, source, **options)
    statement_keys = stages.groups.select(STATEMENT_KEY)
    return statements.add_company_reply_to(
        statement_keys, stages.mail.reply_addresses, stages.mail.default_reply_address
    )


def attach_recipients(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the To, CC and From address lists of each statement's account."""
    addressed = PipelineStages(spark, source, **options).addressed
    return addressed.select(
        *STATEMENT_KEY,
        "acct_no",
        *_format_address_lists(*statements.CONTACT_LIST_COLUMNS),
    )


def merge_cc(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each statement's CC list before and after merging in the global CC addresses."""
    return PipelineStages(spark, source, **options).addressed.select(
        *STATEMENT_KEY, *_format_address_lists("contact_cc", "cc")
    )


def resolve_sender(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each statement's sender and the Reply-To address used as its fallback."""
    return PipelineStages(spark, source, **options).addressed.select(
        *STATEMENT_KEY, "reply_to", "from_address"
    )


def skip_without_recipient(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return each statement's status in a production run, with the reason if it would be skipped."""
    with_status = messages.skip_without_recipient(
        PipelineStages(spark, source, **options).addressed, RunMode.PROD
    )
    return with_status.select(*STATEMENT_KEY, "status", "error_message")


def route_by_mode(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.TEST,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Return each statement's effective To and CC recipients in the given run mode."""
    return _compose_preview_messages(
        PipelineStages(spark, source, **options), mode
    ).select(*STATEMENT_KEY, "to_list", "cc_list")


def message_headers(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.PROD,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Return the email headers of each addressed message in the given run mode."""
    messages_df = _compose_preview_messages(
        PipelineStages(spark, source, **options), mode
    )
    return messages_df.filter(messages.is_addressed()).select(
        *STATEMENT_KEY, *messages.HEADER_COLUMNS
    )


def statement_file_name(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Return the archive file name for each letter."""
    stages = PipelineStages(spark, source, **options)
    return letters.statement_file_name(
        stages.groups.select(STATEMENT_KEY), stages.as_of
    )


def format_invoice_cells(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Format each overdue invoice line as table cell strings."""
    return letters.format_invoice_cells(
        PipelineStages(spark, source, **options).invoices
    ).select(_CELL_COLUMNS)


def render_invoice_rows(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Render each overdue invoice line as an HTML table row."""
    cells = letters.format_invoice_cells(
        PipelineStages(spark, source, **options).invoices
    )
    return letters.render_invoice_rows(cells).select(*_CELL_COLUMNS, "row_html")


def render_statement(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Render every statement as a reminder for template review, including those without recipients."""
    stages = PipelineStages(spark, source, **options)
    return _render_letter_parts(
        stages, LetterTemplate.reminder(spark, stages.mail), stages.invoices
    )


def render_basic_statement(
    spark: SparkSession, source: str, **options: Unpack[TraceOptions]
) -> DataFrame:
    """Render every statement in the basic six-column layout for template review."""
    stages = PipelineStages(spark, source, **options)
    return _render_letter_parts(
        stages, LetterTemplate.basic(spark, stages.mail), stages.invoices.drop("c_oa")
    )


def next_run_label(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.DRY_RUN,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Return the next available run label for the given mode and as-of date, based on the log history."""
    stages = PipelineStages(spark, source, **options)
    run_day_df = spark.range(1).select(as_date(stages.as_of).alias("run_day"))
    return run_history.get_next_run_labels(
        stages.ledger["reminder_log"], run_day_df, [mode]
    )


def run_log(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.PROD,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Build the audit log that a run would write, without reserving a run label or rendering letters."""
    stages = PipelineStages(spark, source, **options)
    messages_df = letters.statement_file_name(
        _compose_preview_messages(stages, mode), stages.as_of
    )
    return messages.build_run_log(messages_df, PREVIEW_LABEL, stages.as_of)


def write_run_log(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.PROD,
    out: str | None = None,
    **options: Unpack[TraceOptions],
) -> DataFrame:
    """Write the preview audit log as CSV to the new folder ``out`` and read it back."""
    folder = resolve_output_folder(spark, out, "preview-log")
    write_run_logs(run_log(spark, source, mode=mode, **options), folder)
    return read_run_logs(spark, folder)


def write_statement_archive(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Execute a dry run and return its stored archive: one row per letter, with its total HTML size."""
    return _read_stored_messages(
        run_reminders(spark, source, RunMode.DRY_RUN, **options), "file_name"
    )


def write_outbox(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.TEST,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Execute a run and return the outbox for the mail relay: one row per message, with its total HTML size."""
    files = array_join("files.display_name", ";").alias("files")
    return _read_stored_messages(
        run_reminders(spark, source, mode, **options), *messages.HEADER_COLUMNS, files
    )


def _read_stored_messages(run: ReminderRun, *columns: Column | str) -> DataFrame:
    sizes = (
        run.letter_parts()
        .groupBy("message_id")
        .agg(F.sum(octet_length("html")).alias("html_bytes"))
    )
    messages_df = run.envelopes().join(sizes, "message_id")
    return messages_df.select(
        "run_label", "message_id", *columns, "part_count", "html_bytes"
    )


def _get_contacts_in_role(stages: PipelineStages, role: str) -> DataFrame:
    return contacts.filter_contacts_by_role(
        stages.ledger.raw("contacts"), role, stages.rules
    )


def _format_address_lists(*column_names: str) -> list[Column]:
    return [format_address_header(name).alias(name) for name in column_names]


def _compose_preview_messages(stages: PipelineStages, mode: str) -> DataFrame:
    mode = messages.validate_run_mode(mode, stages.mail)
    target_statements = statements.trial_targets(
        stages.addressed, stages.mail.trial_targets, mode.listed_only
    )
    return messages.compose_messages(
        target_statements, mode, PREVIEW_LABEL, stages.mail
    )


def _render_letter_parts(
    stages: PipelineStages, letter_template: LetterTemplate, invoices: DataFrame
) -> DataFrame:
    invoices, mail = checkpoint(invoices), stages.mail
    statements_df = statements.aggregate_statements(invoices)
    with_reply_to = statements.add_company_reply_to(
        statements_df, mail.reply_addresses, mail.default_reply_address
    )
    year = stages.as_of.year
    parts = letters.render_letters(
        with_reply_to,
        invoices,
        letter_template.template,
        year,
        mail.rows_per_part,
        letter_template.layout,
    )
    return parts.select(*STATEMENT_KEY, *_PART_COLUMNS)
