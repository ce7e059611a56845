"""Intermediate pipeline results used as inputs to the traced steps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import aging, balances, credits, overdue, statements
from duebook.operators.skew import HotGroups
from duebook.settings import (
    DEFAULT_AS_OF,
    DEFAULT_MAIL,
    DEFAULT_RULES,
    MailSettings,
    Rules,
)
from duebook.sources.ledger import Ledger

LINE_COLUMNS = ["doc_no", "line_no", "invoice_no", "doc_status"]


class TraceOptions(TypedDict, total=False):
    """Keyword arguments accepted by every traced step."""

    as_of: datetime
    rules: Rules
    mail: MailSettings


@dataclass
class PipelineStages:
    """Report pipeline stages for one ledger, each built lazily on first access."""

    spark: SparkSession
    source: str
    as_of: datetime = DEFAULT_AS_OF
    rules: Rules = DEFAULT_RULES
    mail: MailSettings = DEFAULT_MAIL

    @cached_property
    def ledger(self) -> Ledger:
        """The source tables."""
        return Ledger(self.spark, self.source)

    @cached_property
    def documents(self) -> DataFrame:
        """All document lines."""
        return self.ledger["ar_documents"]

    @cached_property
    def with_postings(self) -> DataFrame:
        """All document lines joined with their payment totals."""
        return balances.join_payment_totals(
            self.documents, balances.payment_totals(self.ledger["payments"], self.as_of)
        )

    @cached_property
    def open_lines(self) -> DataFrame:
        """Open document lines."""
        return balances.get_open_documents(self.ledger, self.as_of)

    @cached_property
    def applied(self) -> DataFrame:
        """Applied cheque totals per open invoice number."""
        return balances.get_applied_cheques(self.open_lines, self.ledger, self.as_of)

    @cached_property
    def owed(self) -> DataFrame:
        """Open document lines with their open amounts."""
        return balances.open_amount(self.open_lines, self.applied)

    @cached_property
    def invoices(self) -> DataFrame:
        """Overdue invoices with the number of days overdue."""
        return overdue.days_overdue(
            overdue.overdue_invoices(self.ledger, self.as_of, self.rules), self.as_of
        )

    @cached_property
    def issued(self) -> DataFrame:
        """Credit lines issued up to the as-of date."""
        return credits.get_issued_credits(self.ledger["credits"], self.as_of)

    @cached_property
    def busy(self) -> HotGroups:
        """Hot keys: credit lines with enough changes to cause data skew."""
        return credits.detect_hot_credits(self.ledger)

    @cached_property
    def events(self) -> DataFrame:
        """Refund and cheque application events for the issued credits."""
        return credits.build_credit_events(self.ledger, self.as_of, bool(self.busy))

    @cached_property
    def changes(self) -> DataFrame:
        """Credit events aggregated by timestamp."""
        return credits.aggregate_credit_changes(self.events)

    @cached_property
    def numbered_changes(self) -> DataFrame:
        """Sequenced credit changes with running totals."""
        return credits.attach_credit_running_total(self.changes, self.busy)

    @cached_property
    def history(self) -> DataFrame:
        """Credit changes with their balances, classified as before or after the as-of date."""
        return credits.credit_history(self.ledger, self.as_of)

    @cached_property
    def items(self) -> DataFrame:
        """Open invoices and unused credits, with no minimum amount filter."""
        invoices = aging.get_open_invoice_items(self.ledger, self.as_of)
        unused_credits = aging.get_open_credit_items(self.ledger, self.as_of)
        return aging.union_items(invoices, unused_credits)

    @cached_property
    def groups(self) -> DataFrame:
        """Aggregated statements before email addresses are added."""
        return statements.aggregate_statements(self.invoices)

    @cached_property
    def addressed(self) -> DataFrame:
        """Statements with all email addresses resolved."""
        return statements.customer_statements(
            self.invoices, self.ledger["contacts"], self.rules, self.mail
        )
