"""Group overdue invoices into statements by customer name and company, and resolve their recipients."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lower,
    struct,
    trim,
    when,
)

from duebook.functions.columns import all_not_null, translate_code
from duebook.functions.money import sum_cents
from duebook.functions.text import empty_to_null, string_array
from duebook.operators.contacts import build_account_email_lists
from duebook.operators.joins import lookup
from duebook.operators.overdue import get_owed_amount
from duebook.settings import DEFAULT_MAIL, DEFAULT_RULES, MailSettings, Rules
from duebook.sources.file_columns import require_columns
from duebook.sources.headings import (
    coerce_company_no,
    standardize_report_columns,
    cast_report_columns,
)

logger = logging.getLogger(__name__)

STATEMENT_KEY = ["customer_name", "company_no"]
CONTACT_LIST_COLUMNS = ["contact_to", "contact_cc", "contact_from"]

Targets = Collection[tuple[str, int]]
"""Pairs of (exact customer name, company number)."""


def conform_report(report: DataFrame) -> DataFrame:
    """Prepare an external overdue report for grouping by standardizing column names and casting types."""
    df = cast_report_columns(standardize_report_columns(report))
    require_columns(df.columns, ["customer_name"], "the overdue report")
    if "acct_no" in df.columns:
        df = df.withColumn("acct_no", trim("acct_no"))
    if "company_no" in df.columns:
        return coerce_company_no(df)
    logger.warning(
        "The report has no company, so statements are grouped by customer alone."
    )
    return df.withColumn("company_no", lit(None).cast("int"))


def get_first_account(invoices: DataFrame) -> Column:
    """Return an aggregate selecting the earliest invoice with an account. Its ``acct_no`` determines the recipients."""
    sort_columns = [
        name for name in ("due_date", "invoice_no") if name in invoices.columns
    ]
    account = _column_or_null(invoices, "acct_no", "string")
    return F.min(
        when(account.isNotNull(), struct(*sort_columns, account.alias("acct_no")))
    )


def aggregate_statements(invoices: DataFrame) -> DataFrame:
    """Return one row per statement with its account and totals. Null names and companies are grouped together.

    Invoices are aggregated rather than collected into a list, so a statement can be of any size.
    ``is_mixed`` flags statements that span multiple accounts or currencies.
    """
    invoices = cast_report_columns(invoices)
    amount = get_owed_amount(invoices)
    account = _column_or_null(invoices, "acct_no", "string")
    currency = _column_or_null(invoices, "currency", "string")
    is_mixed = (F.min(account) != F.max(account)) | (F.min(currency) != F.max(currency))
    return invoices.groupBy(STATEMENT_KEY).agg(
        get_first_account(invoices)["acct_no"].alias("acct_no"),
        count("*").alias("invoice_count"),
        sum_cents(lit(0) if amount is None else amount).alias("total_amount"),
        F.max(_column_or_null(invoices, "days_overdue", "int")).alias(
            "max_days_overdue"
        ),
        is_mixed.eqNullSafe(True).alias("is_mixed"),
    )


def matches_customer(customer: str, company: int | None = None) -> Column:
    """Return a predicate matching the exact customer name and, if given, the company."""
    name_matches = col("customer_name") == customer
    return (
        name_matches
        if company is None
        else name_matches & (col("company_no") == company)
    )


def select_statements(
    rows: DataFrame, customer: str | None = None, company: int | None = None
) -> DataFrame:
    """Filter to one customer and, optionally, one company. Return all rows if no customer is given."""
    return (
        rows if customer is None else rows.filter(matches_customer(customer, company))
    )


def is_in_targets(targets: Targets) -> Column:
    """Return a predicate matching exact (name, company) pairs in ``targets``. Uses a set lookup, not a join."""
    composite_key = concat(col("company_no").cast("string"), lit(":"), "customer_name")
    return all_not_null(*STATEMENT_KEY) & composite_key.isin(
        [f"{company}:{name}" for name, company in targets]
    )


def trial_targets(
    rows: DataFrame, targets: Targets, listed_only: bool = False
) -> DataFrame:
    """Flag rows on the trial list with ``is_trial``, and keep only those if ``listed_only`` is set."""
    flagged = rows.withColumn("is_trial", is_in_targets(targets))
    return flagged.filter("is_trial") if listed_only else flagged


def attach_recipients(statements: DataFrame, email_lists: DataFrame) -> DataFrame:
    """Join each statement to its account's email lists. Unmatched accounts get empty arrays."""
    empty_array = string_array([])
    return lookup(statements, email_lists, "acct_no").withColumns(
        {n: coalesce(n, empty_array) for n in CONTACT_LIST_COLUMNS}
    )


def override_recipients(statements: DataFrame, recipients: Iterable[str]) -> DataFrame:
    """Replace the account contacts on every statement with the given recipients."""
    empty_contacts = dict.fromkeys(CONTACT_LIST_COLUMNS, string_array([]))
    return statements.withColumns(
        empty_contacts | {"contact_to": string_array(clean_addresses(recipients))}
    )


def add_company_reply_to(
    statements: DataFrame, addresses: Mapping[int, str], default: str
) -> DataFrame:
    """Add ``reply_to``: the address of the statement's company, falling back to ``default``."""
    return statements.withColumn(
        "reply_to", coalesce(translate_code("company_no", addresses), lit(default))
    )


def resolve_sender(statements: DataFrame, mailbox: str) -> DataFrame:
    """Add ``from_address``: the first ``contact_from`` address, falling back to ``reply_to``, then ``mailbox``."""
    sender = coalesce(get("contact_from", 0), empty_to_null("reply_to"), lit(mailbox))
    return statements.withColumn("from_address", sender)


def merge_cc(statements: DataFrame, global_cc: Iterable[str]) -> DataFrame:
    """Add ``cc``: the global CC addresses, then any account CC addresses not among them (case-insensitive)."""
    global_addresses = clean_addresses(global_cc)
    lowercase_addresses = [address.lower() for address in global_addresses]
    account_cc = F.filter(
        "contact_cc", lambda address: ~lower(address).isin(lowercase_addresses)
    )
    return statements.withColumn(
        "cc", concat(string_array(global_addresses), account_cc)
    )


def clean_addresses(entries: Iterable[str]) -> list[str]:
    """Split configured addresses on commas, strip whitespace, drop blanks and deduplicate case-insensitively."""
    unique_addresses: dict[str, str] = {}
    for entry in entries:
        for address in filter(None, map(str.strip, entry.split(","))):
            unique_addresses.setdefault(address.lower(), address)
    return list(unique_addresses.values())


def add_envelope_fields(statements: DataFrame, mail: MailSettings) -> DataFrame:
    """Add the reply-to, sender, CC and trial flag columns to statements that already have their contact lists."""
    return (
        add_company_reply_to(
            statements, mail.reply_addresses, mail.default_reply_address
        )
        .transform(resolve_sender, mail.mailbox)
        .transform(merge_cc, mail.global_cc)
        .transform(trial_targets, mail.trial_targets)
    )


def customer_statements(
    invoices: DataFrame,
    contacts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Build one fully addressed statement per customer name and company from the overdue invoices."""
    return add_envelope_fields(
        attach_recipients(
            aggregate_statements(invoices), build_account_email_lists(contacts, rules)
        ),
        mail,
    )


def _column_or_null(rows: DataFrame, name: str, data_type: str) -> Column:
    return col(name) if name in rows.columns else lit(None).cast(data_type)
