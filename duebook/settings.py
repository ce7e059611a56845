"""Business rules and mail settings. Defaults match the sample ledger and can be overridden in a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime
from decimal import Decimal
from enum import StrEnum

DEFAULT_AS_OF = datetime(2025, 6, 30, 12)

# Ledger document status codes and their display labels in reports.
VOID_STATUS = 11
STATUS_LABELS = {1: "Pending", 11: "Void", 13: "Posted(GL)", 21: "Invoice(A/R)"}


class RunMode(StrEnum):
    """Run modes that control who receives reminders, ordered from safest to production."""

    DRY_RUN = "dry-run"
    TEST = "test"
    TRIAL_SAFE = "trial-safe"
    TRIAL = "trial"
    PROD = "prod"

    @property
    def listed_only(self) -> bool:
        """Whether the run is restricted to customers on the trial list."""
        return self in (RunMode.TRIAL, RunMode.TRIAL_SAFE)

    @property
    def is_live(self) -> bool:
        """Whether the run sends messages to real customers."""
        return self in (RunMode.TRIAL, RunMode.PROD)


@dataclass(frozen=True)
class Rules:
    """Business rules for overdue invoices, aging buckets and reminder contacts.

    Attributes:
        excluded_companies: Companies whose invoices are excluded from reminders.
        affiliate_patterns: Case-insensitive substrings of a customer name that identify an affiliate.
        minimum_open_amount: Minimum converted open amount that qualifies for a reminder.
        shipping_companies: Companies that ship goods, whose invoices require shipping documents.
        age_edges: Inclusive upper bound of each aging bucket in days; a final bucket holds older items.
        contact_division, contact_department: Division and department used to filter reminder contacts.
        to_roles, cc_roles, from_roles: Case-insensitive regexes matched anywhere in a contact's role code.
    """

    excluded_companies: tuple[int, ...] = (3, 7)
    affiliate_patterns: tuple[str, ...] = ("affiliate",)
    minimum_open_amount: Decimal = Decimal(1)
    shipping_companies: tuple[int, ...] = (1, 2)
    age_edges: tuple[int, ...] = (30, 60, 90, 180, 360)
    contact_division: str = "AVA"
    contact_department: str = "320"
    to_roles: str = "SA1[0-9]"
    cc_roles: str = "SA[2-9][0-9]|SA01"
    from_roles: str = "SA01"

    def __post_init__(self) -> None:
        _validate_list_fields(self)
        edges = list(self.age_edges)
        if not edges or edges[0] < 0 or edges != sorted(set(edges)):
            raise ValueError(
                f"age_edges must be increasing day counts, not {self.age_edges}"
            )


@dataclass(frozen=True)
class MailSettings:
    """Email addresses, templates and the trial list for reminder runs.

    Attributes:
        sender_name: Display name in the From header.
        mailbox: Fallback sender address, used when no other is available.
        reply_addresses: Reply-To address by company number.
        default_reply_address: Reply-To address for companies not in ``reply_addresses``.
        global_cc: Addresses added to the CC list of every message.
        test_to: Recipients of every message in a test run.
        safe_to, safe_cc: To and CC recipients of every message in a trial-safe run.
        trial_targets: Exact (customer name, company) pairs included in trial runs.
        template, basic_template: Paths to UTF-8 letter templates; default to the packaged templates.
        logo_path: Path to the image that the mail relay embeds in each message.
        attachments: Files that the mail relay attaches, each a path or a (path, display name) pair.
        granted_senders: Mailboxes that the mail account is authorized to send as.
        rows_per_part: Maximum number of invoice rows in one stored letter part.
    """

    sender_name: str = "Accounts Receivable Department"
    mailbox: str = "ar@example.org"
    reply_addresses: Mapping[int, str] = field(
        default_factory=lambda: {
            company: f"ar{company}@example.org" for company in range(1, 9)
        }
    )
    default_reply_address: str = "ar@example.org"
    global_cc: tuple[str, ...] = ("audit@example.org",)
    test_to: tuple[str, ...] = ("test@example.org",)
    safe_to: tuple[str, ...] = ("safe@example.org",)
    safe_cc: tuple[str, ...] = ("safecc@example.org",)
    trial_targets: tuple[tuple[str, int], ...] = (
        ("Quorvanth Airways", 1),
        ("Belmizar Rotors", 2),
        ("Ostrevyk Cargo", 6),
        ("Tazmurel Avionics", 8),
    )
    template: str | None = None
    basic_template: str | None = None
    logo_path: str | None = None
    attachments: tuple[str | tuple[str, str], ...] = ()
    granted_senders: tuple[str, ...] = (
        "ar@example.org",
        *(f"ar{company}@example.org" for company in range(1, 9)),
        *(f"Desk{number}@example.org" for number in range(1, 7)),
    )
    rows_per_part: int = 10_000

    def __post_init__(self) -> None:
        _validate_list_fields(self)
        if self.rows_per_part < 1:
            raise ValueError("rows_per_part must be at least 1")


def load_settings(path: str) -> tuple[Rules, MailSettings]:
    """Load the ``[rules]`` and ``[mail]`` sections of a TOML file, raising on unknown sections or keys."""
    with open(path, "rb") as file:
        sections = tomllib.load(file, parse_float=Decimal)
    if unknown_sections := sections.keys() - {"rules", "mail"}:
        raise ValueError(f"{path} has unknown sections: {sorted(unknown_sections)}")
    rules, mail = (
        {
            name: _lists_to_tuples(value)
            for name, value in sections.get(section, {}).items()
        }
        for section in ("rules", "mail")
    )
    if "reply_addresses" in mail:
        mail["reply_addresses"] = {
            int(company): address
            for company, address in mail["reply_addresses"].items()
        }
    return Rules(**rules), MailSettings(**mail)


def _validate_list_fields(settings: Rules | MailSettings) -> None:
    """Reject a string where a list is expected, since it would be iterated character by character."""
    for setting in fields(settings):
        if isinstance(setting.default, tuple) and isinstance(
            getattr(settings, setting.name), str
        ):
            raise TypeError(f"{setting.name} must be a list")


def _lists_to_tuples(value: object) -> object:
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_RULES = Rules()
DEFAULT_MAIL = MailSettings()
