"""Build messages and audit log rows from addressed statements: skip rules, recipient routing and headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    sha2,
    size,
    when,
)

from duebook.functions.dates import as_timestamp
from duebook.functions.text import format_address_header, null_to_empty, string_array
from duebook.operators.letters import statement_id
from duebook.operators.statements import STATEMENT_KEY, clean_addresses
from duebook.settings import MailSettings, RunMode
from duebook.sources.run_store import SAVED_FILE_FORMAT

# Audit log statuses. QUEUED changes to SUCCESS or FAILED once the delivery result is available.
DRY_RUN = "DRY_RUN"
QUEUED = "QUEUED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED_NO_EMAIL"

# Subject line prefixes; the customer name is appended.
REMINDER_SUBJECT = "[REMINDER] Outstanding Invoices - "
BASIC_SUBJECT = "[Test] Statement of Accounts - Overdue Balance - "

HEADER_COLUMNS = [
    "from_header",
    "to_list",
    "cc_list",
    "recipients",
    "reply_to",
    "subject",
]


def validate_run_mode(mode: str, mail_settings: MailSettings) -> RunMode:
    """Parse ``mode`` as a ``RunMode``. Raise ``ValueError`` if it is unknown or a required setting is missing."""
    if mode not in list(RunMode):
        raise ValueError(f"there is no mode {mode!r}; choose from {', '.join(RunMode)}")
    mode = RunMode(mode)
    if mode.listed_only and not mail_settings.trial_targets:
        raise ValueError(f"a {mode} run needs trial_targets")
    if mode is RunMode.TRIAL_SAFE and not clean_addresses(mail_settings.safe_to):
        raise ValueError("a trial-safe run needs safe_to")
    if mode is RunMode.TEST and not clean_addresses(mail_settings.test_to):
        raise ValueError("a test run needs test_to")
    return mode


def skip_without_recipient(statements: DataFrame, mode: RunMode) -> DataFrame:
    """Add ``status`` and ``error_message``. Statements with no ``contact_to`` address are skipped in every mode."""
    has_no_recipient = size("contact_to") == 0
    skip_reason = concat(
        lit("No addressee for account "), coalesce("acct_no", lit("(none)"))
    )
    return statements.withColumns(
        {
            "status": when(has_no_recipient, SKIPPED).otherwise(
                DRY_RUN if mode is RunMode.DRY_RUN else QUEUED
            ),
            "error_message": when(has_no_recipient, skip_reason).otherwise(""),
        }
    )


def route_by_mode(
    statements: DataFrame, mode: RunMode, mail_settings: MailSettings
) -> DataFrame:
    """Set the ``to`` and ``cc`` arrays. Test and trial-safe runs replace customer contacts with internal addresses.

    Skipped statements get an empty ``to`` but keep the account's CC addresses for the audit log.
    """
    redirects = {
        RunMode.TEST: (mail_settings.test_to, ()),
        RunMode.TRIAL_SAFE: (mail_settings.safe_to, mail_settings.safe_cc),
    }
    to, cc = col("contact_to"), col("cc")
    if mode in redirects:
        internal_to, internal_cc = redirects[mode]
        to = string_array(clean_addresses(internal_to))
        cc = string_array(clean_addresses([*mail_settings.global_cc, *internal_cc]))
    return statements.withColumns(
        {
            "to": when(is_addressed(), to).otherwise(string_array([])),
            "cc": when(is_addressed(), cc).otherwise(col("contact_cc")),
        }
    )


def add_message_headers(
    statements: DataFrame,
    run_label: str,
    sender_name: str,
    subject_prefix: str = REMINDER_SUBJECT,
) -> DataFrame:
    """Add email headers and a deterministic ``message_id`` derived from the run label, customer name and company."""
    headers = {
        "message_id": sha2(concat(lit(run_label), statement_id()), 256),
        "from_header": concat(lit(f"{sender_name} <"), "from_address", lit(">")),
        "recipients": format_address_header(concat("to", "cc")),
        "reply_to": col("reply_to"),
        "subject": concat(lit(subject_prefix), null_to_empty("customer_name")),
    }
    has_recipient = is_addressed()
    return statements.withColumns(
        {"to_list": format_address_header("to"), "cc_list": format_address_header("cc")}
        | {name: when(has_recipient, header) for name, header in headers.items()}
    )


def compose_messages(
    statements: DataFrame,
    mode: RunMode,
    run_label: str,
    mail_settings: MailSettings,
    subject_prefix: str = REMINDER_SUBJECT,
) -> DataFrame:
    """Set each statement's status and recipients for the run mode, then add the message headers."""
    routed = route_by_mode(
        skip_without_recipient(statements, mode), mode, mail_settings
    )
    return add_message_headers(
        routed, run_label, mail_settings.sender_name, subject_prefix
    )


def is_addressed() -> Column:
    """Return a condition matching statements that were not skipped and therefore have a message."""
    return col("status") != SKIPPED


def build_run_log(messages: DataFrame, run_label: str, run_time: datetime) -> DataFrame:
    """Return one audit log row per statement. In a dry run, ``saved_file`` points to its archived letter."""
    letter_path = format_string(
        SAVED_FILE_FORMAT, lit(run_label), "message_id", "file_name"
    )
    saved_file = when(col("status") == DRY_RUN, letter_path).otherwise("")
    return messages.select(
        lit(run_label).alias("run_label"),
        as_timestamp(run_time).alias("logged_at"),
        *STATEMENT_KEY,
        when(col("is_trial"), "Y").otherwise("N").alias("trial"),
        *("to_list", "cc_list", "status", "invoice_count", "total_amount"),
        saved_file.alias("saved_file"),
        "error_message",
    )
