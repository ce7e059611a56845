"""The weekly reminder run in its five modes, plus special-purpose reminder jobs.

Jobs that send to customers require both ``as_of`` and ``out``. When called from Python with neither, the jobs
named after a live mode do a demo run at the sample ledger's cutoff and write to a temporary folder.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from typing import TypedDict, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    lit,
    posexplode,
    size,
    when,
)

from duebook.functions.money import money_text, null_to_zero
from duebook.functions.text import format_address_header
from duebook.operators import messages, overdue, statements
from duebook.operators.contacts import filter_contacts_for_accounts
from duebook.operators.joins import join_nulls_equal
from duebook.operators.letters import assemble_letters
from duebook.operators.run_history import matches_run_day_and_mode, is_send_attempt
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.reminders.delivery import read_full_history
from duebook.plans.reminders.dispatch import ReminderRun, LetterTemplate
from duebook.plans.statements.grouping import read_report
from duebook.settings import (
    DEFAULT_AS_OF,
    DEFAULT_MAIL,
    DEFAULT_RULES,
    MailSettings,
    Rules,
    RunMode,
)
from duebook.sources.file_columns import require_columns
from duebook.sources.ledger import Ledger
from duebook.sources.run_store import ARCHIVE, OUTBOX
from duebook.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)


class RunOptions(TypedDict, total=False):
    """The keyword arguments of :func:`run_reminders`."""

    as_of: datetime
    rules: Rules
    mail: MailSettings
    report: str | None
    out: str | None


class CachedLedger(Ledger):
    """A ledger that caches intermediate results for reuse across consecutive runs.

    Runs see a snapshot of each table as of its first read. Create a new instance to pick up newer rows.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._terms: tuple[datetime, Rules, MailSettings] | None = None
        self._worklists: dict[bool, tuple[DataFrame, DataFrame]] = {}

    def worklist(
        self, trial_only: bool, as_of: datetime, rules: Rules, mail: MailSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Return a run's invoices and statements with recipients, cached until the cutoff or settings change."""
        if self._terms != (as_of, rules, mail):
            self._terms, self._worklists = (as_of, rules, mail), {}
        if trial_only not in self._worklists:
            invoices_df, statements_df = _build_invoices_and_statements(
                self._spark, self, trial_only, as_of, rules, mail
            )
            self._worklists[trial_only] = invoices_df, checkpoint(statements_df)
        return self._worklists[trial_only]


def run_reminders(
    spark: SparkSession,
    source: str | CachedLedger,
    mode: str = RunMode.DRY_RUN,
    *,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    report: str | None = None,
    out: str | None = None,
) -> ReminderRun:
    """Write one reminder per customer and company with overdue invoices, plus an audit log and run totals.

    Invoices are read from the ledger, or from the exported CSV ``report`` if one is given. The cutoff is
    also used as the run timestamp. Live runs require both ``as_of`` and ``out``. An unknown mode, incomplete
    settings, a missing table or an unreadable report fails the run before it reserves a run label or writes
    anything. Pass the same :class:`CachedLedger` as ``source`` to reuse results across consecutive runs.
    """
    mode = messages.validate_run_mode(mode, mail)
    if mode.is_live:
        _validate_live_run_args(mode, as_of, out)
    as_of = as_of or DEFAULT_AS_OF
    template = LetterTemplate.reminder(spark, mail)
    ledger = source if isinstance(source, CachedLedger) else Ledger(spark, source)
    if isinstance(ledger, CachedLedger) and not report:
        invoices_df, statements_df = ledger.worklist(
            mode.listed_only, as_of, rules, mail
        )
    else:
        invoices_df, statements_df = _build_invoices_and_statements(
            spark, ledger, mode.listed_only, as_of, rules, mail, report
        )
    run = ReminderRun.start(spark, mode, as_of, mail, out, ledger["reminder_log"])
    return run.write(statements_df, invoices_df, template)


def reminder_run(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.DRY_RUN,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Run the weekly reminders in dry-run, test, trial-safe, trial or prod mode and return the audit log."""
    return run_reminders(spark, source, mode, **options).log()


def reminder_dry_run(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Dry-run the weekly reminders: archive every letter, queue nothing, and return the audit log."""
    return reminder_run(spark, source, mode=RunMode.DRY_RUN, **options)


def reminder_test_run(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue every reminder, redirected to the internal test address."""
    return run_reminders(spark, source, RunMode.TEST, **options).report()


def reminder_trial_safe_run(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue reminders for the trial list, redirected to the internal safe addresses."""
    return run_reminders(spark, source, RunMode.TRIAL_SAFE, **options).report()


def reminder_trial_run(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue reminders for the trial list to their real contacts."""
    return run_reminders(
        spark, source, RunMode.TRIAL, **_apply_demo_defaults(spark, options)
    ).report()


def reminder_prod_run(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue every reminder to its real contacts."""
    return run_reminders(
        spark, source, RunMode.PROD, **_apply_demo_defaults(spark, options)
    ).report()


def reminder_attachments(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue every reminder with the configured logo and attachments, and return one row per message and file."""
    envelopes_df = run_reminders(
        spark, source, RunMode.PROD, **_apply_demo_defaults(spark, options)
    ).envelopes()
    files_df = envelopes_df.select(
        *STATEMENT_KEY, "message_id", posexplode("files").alias("place", "file")
    )
    return files_df.select(
        *STATEMENT_KEY, "message_id", (col("place") + 1).alias("file_no"), "file.*"
    )


def edited_report_run(
    spark: SparkSession,
    source: str,
    *,
    mode: str = RunMode.DRY_RUN,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Run reminders from a manually edited CSV ``report`` and return the status of each statement.

    The files may have any line ending, a byte-order mark, dates like 05/31/2025 and amounts like 1,234.50.
    """
    if not options.get("report"):
        raise ValueError("this run needs a report")
    return run_reminders(spark, source, mode, **options).statements.select(
        *STATEMENT_KEY,
        "acct_no",
        "status",
        "to_list",
        "invoice_count",
        "total_amount",
        "max_days_overdue",
    )


def reminder_resume_after_stop(
    spark: SparkSession, source: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Resume the day's interrupted live run under a new label, retrying failures without sending duplicates.

    Previous attempts are read from the ledger's log and from the runs and delivery results under ``out``.
    A statement whose message is queued there with no delivery result is ``ALREADY_QUEUED``. If this job is
    itself interrupted and restarted, it completes its existing output instead of queuing the messages again.
    """
    return _resume_run(spark, source, **_apply_demo_defaults(spark, options))


def single_customer_test_send(
    spark: SparkSession,
    source: str,
    *,
    customer: str | None = "Quorvanth Airways",
    company: int | None = None,
    recipient: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    out: str | None = None,
) -> DataFrame:
    """Preview one customer's reminders by queuing them to ``recipient``, by default the test address.

    The contacts table is not used. If the customer has no overdue invoices, log some customers that do.
    """
    mail = replace(mail, test_to=(recipient,)) if recipient else mail
    mode = messages.validate_run_mode(RunMode.TEST, mail)
    template = LetterTemplate.reminder(spark, mail)
    ledger = Ledger(spark, source)
    customer_filter = (
        None if customer is None else statements.matches_customer(customer, company)
    )
    invoices_df = checkpoint(
        _get_overdue_invoices(ledger, as_of, rules, customer_filter)
    )
    run = ReminderRun.start(spark, mode, as_of, mail, out)
    run.write(_build_test_statements(invoices_df, mail), invoices_df, template)
    if not run.totals()["statements"]:
        suggested_names = [
            row.customer_name
            for row in overdue.get_first_customers(
                _get_overdue_invoices(ledger, as_of, rules)
            ).collect()
        ]
        logger.warning(
            "Nothing is overdue for %r in company %s. Try one of %s.",
            customer,
            company or "any",
            suggested_names,
        )
    return run.envelopes().select(
        *STATEMENT_KEY,
        *("from_header", "to_list", "cc_list", "reply_to", "subject"),
        *("invoice_count", "total_amount", "max_days_overdue"),
    )


def basic_statement_send(
    spark: SparkSession,
    source: str,
    *,
    recipient: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    out: str | None = None,
) -> DataFrame:
    """Queue one basic account statement per customer, across companies and in base currency.

    All messages go to ``recipient``, by default the test address, with no CC.
    """
    mail = replace(
        mail, test_to=(recipient,) if recipient else mail.test_to, global_cc=()
    )
    mode = messages.validate_run_mode(RunMode.TEST, mail)
    template = LetterTemplate.basic(spark, mail)
    base_currency_df = _get_overdue_invoices(Ledger(spark, source), as_of, rules).drop(
        "c_doc_total", "c_oa", "currency"
    )
    invoices_df = checkpoint(
        base_currency_df.withColumn("company_no", lit(None).cast("int"))
    )
    run = ReminderRun.start(spark, mode, as_of, mail, out)
    run.write(_build_test_statements(invoices_df, mail), invoices_df, template)
    return assemble_letters(run.envelopes(), run.letter_parts()).select(
        *("customer_name", "to_list", "subject", "invoice_count"),
        col("total_amount").alias("total_balance"),
        money_text("total_amount").alias("total_text"),
        "html",
    )


def statement_archive(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    out: str | None = None,
) -> DataFrame:
    """Render a letter for every statement with a recipient, write them to a new archive, and read them back."""
    run = _run_archive(spark, source, as_of, rules, mail, out)
    return assemble_letters(run.envelopes(), run.letter_parts()).select(
        *STATEMENT_KEY,
        "file_name",
        "invoice_count",
        money_text("total_amount").alias("total_text"),
        "html",
    )


def statement_letter_parts(
    spark: SparkSession,
    source: str,
    *,
    lines_per_part: int = 10,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    out: str | None = None,
) -> DataFrame:
    """Archive every letter in parts of ``lines_per_part`` lines and return one row per part.

    No column value holds more than one part, so row size stays bounded however many invoices a customer has.
    """
    run = _run_archive(
        spark, source, as_of, rules, replace(mail, rows_per_part=lines_per_part), out
    )
    parts_df = run.letter_parts().join(
        run.envelopes().select("message_id", *STATEMENT_KEY), "message_id"
    )
    line_range_cols = (col(name).cast("int") for name in ("first_line", "last_line"))
    html_col = col("html").alias("html_part")
    return parts_df.select(
        *STATEMENT_KEY,
        "part_no",
        "part_count",
        *line_range_cols,
        "part_amount",
        html_col,
    )


def _validate_live_run_args(
    mode: RunMode, as_of: datetime | None, out: str | None
) -> None:
    if as_of is None or out is None:
        raise ValueError(
            f"a {mode} run reaches customers, so it needs a cut-off, as_of, and a lasting folder, out"
        )


def _apply_demo_defaults(spark: SparkSession, options: RunOptions) -> RunOptions:
    """If neither ``as_of`` nor ``out`` is given, use the default cutoff and a new folder that no mail relay reads."""
    if "as_of" in options or "out" in options:
        return options
    logger.warning(
        "Without as_of and out this is a specimen run as of %s. Do not send it.",
        DEFAULT_AS_OF,
    )
    return options | {
        "as_of": DEFAULT_AS_OF,
        "out": resolve_output_folder(spark, None, "specimen-run"),
    }


def _resume_run(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
    report: str | None = None,
    out: str | None = None,
) -> DataFrame:
    _validate_live_run_args(RunMode.PROD, as_of, out)
    template = LetterTemplate.reminder(spark, mail)
    ledger = Ledger(spark, source)
    invoices_df = checkpoint(
        _read_report_invoices(spark, report, as_of)
        if report
        else _get_overdue_invoices(ledger, as_of, rules)
    )
    statements_df = statements.customer_statements(
        invoices_df, ledger["contacts"], rules, mail
    )
    run = ReminderRun.start(
        spark, RunMode.PROD, as_of, mail, out, ledger["reminder_log"], restartable=True
    )

    history_df = read_full_history(ledger, out)
    attempts_df = (
        history_df.filter(
            matches_run_day_and_mode(as_of.date(), RunMode.PROD)
            & (col("run_label") != run.label)
        )
        .groupBy(STATEMENT_KEY)
        .agg(
            count_distinct(when(is_send_attempt(), col("logged_at"))).alias("attempts"),
            bool_or(is_send_attempt()).alias("tried"),
            bool_or(col("status") == messages.SUCCESS).alias("delivered"),
        )
    )
    # Use the outboxes as the source of truth, since a run can stop between writing its outbox and its log.
    queued_df = run.store.read_envelopes(OUTBOX).filter(
        matches_run_day_and_mode(as_of.date(), RunMode.PROD)
    )
    unattempted_df = queued_df.join(
        history_df.filter(is_send_attempt()), ["run_label", *STATEMENT_KEY], "left_anti"
    )
    pending_df = unattempted_df.filter(col("run_label") != run.label).select(
        *STATEMENT_KEY, lit(True).alias("waiting")
    )
    outcome = (
        when(col("delivered"), "ALREADY_SENT")
        .when(col("waiting"), "ALREADY_QUEUED")
        .when(size("contact_to") == 0, messages.SKIPPED)
        .when(col("tried"), "RETRY")
        .otherwise("SEND")
    )
    joined_df = join_nulls_equal(
        join_nulls_equal(statements_df, attempts_df, STATEMENT_KEY),
        pending_df.distinct(),
        STATEMENT_KEY,
    )
    outcomes_df = checkpoint(joined_df.withColumn("outcome", outcome))
    run.write(outcomes_df.filter("outcome NOT LIKE 'ALREADY%'"), invoices_df, template)
    return outcomes_df.select(
        *STATEMENT_KEY,
        "outcome",
        null_to_zero("attempts").alias("earlier_attempts"),
        format_address_header("contact_to").alias("to_list"),
        *("invoice_count", "total_amount"),
    )


def _run_archive(
    spark: SparkSession,
    source: str,
    as_of: datetime,
    rules: Rules,
    mail: MailSettings,
    out: str | None,
) -> ReminderRun:
    template = LetterTemplate.reminder(spark, mail)
    ledger = Ledger(spark, source)
    invoices_df = checkpoint(_get_overdue_invoices(ledger, as_of, rules))
    statements_df = statements.customer_statements(
        invoices_df, ledger["contacts"], rules, mail
    )
    run = ReminderRun.start(spark, RunMode.DRY_RUN, as_of, mail, out)
    run.write_letters(
        checkpoint(run.compose(statements_df, template)), invoices_df, template
    )
    logger.info("The letters are in %s.", run.store.folder(ARCHIVE, run.label))
    return run


def _build_invoices_and_statements(
    spark: SparkSession,
    ledger: Ledger,
    trial_only: bool,
    as_of: datetime,
    rules: Rules,
    mail: MailSettings,
    report: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    trial_filter = statements.is_in_targets(mail.trial_targets) if trial_only else None
    invoices_df = (
        _read_report_invoices(spark, report, as_of)
        if report
        else _get_overdue_invoices(ledger, as_of, rules, trial_filter)
    )
    invoices_df = checkpoint(
        statements.trial_targets(invoices_df, mail.trial_targets, trial_only)
    )
    contacts_df = (
        filter_contacts_for_accounts(ledger["contacts"], invoices_df)
        if trial_only
        else ledger["contacts"]
    )
    return invoices_df, statements.customer_statements(
        invoices_df, contacts_df, rules, mail
    )


def _get_overdue_invoices(
    ledger: Ledger, as_of: datetime, rules: Rules, predicate: Column | None = None
) -> DataFrame:
    invoices_df = overdue.overdue_invoices(ledger, as_of, rules, predicate).drop(
        "open_balance", "c_open_balance", "post_gl_date"
    )
    return overdue.days_overdue(invoices_df, as_of)


def _read_report_invoices(
    spark: SparkSession, report: str, as_of: datetime
) -> DataFrame:
    report_df = read_report(spark, report, as_of)
    require_columns(report_df.columns, ["acct_no", "due_date"], report)
    return report_df.filter("days_overdue > 0")


def _build_test_statements(invoices_df: DataFrame, mail: MailSettings) -> DataFrame:
    statements_df = statements.override_recipients(
        statements.aggregate_statements(invoices_df), mail.test_to
    )
    return statements.add_envelope_fields(statements_df, mail)
