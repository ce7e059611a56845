"""Parse email addresses for each account from free-text contact fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    lower,
    posexplode,
    regexp_count,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from duebook.functions.text import WHITESPACE_PATTERN, strip
from duebook.operators.joins import broadcast_if_small
from duebook.operators.skew import HotGroups
from duebook.settings import DEFAULT_RULES, Rules

TO = "to"
CC = "cc"
FROM = "from"

_DOMAIN_PATTERN = r"\A[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"


def explode_contact_roles(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode reminder contacts with a non-blank ``email`` into one row per ``role`` their role code matches."""
    reminder_contacts = contacts.filter(
        (trim("division") == rules.contact_division)
        & (trim("department") == rules.contact_department)
        & (trim("email") != "")
    )
    patterns = {TO: rules.to_roles, CC: rules.cc_roles, FROM: rules.from_roles}
    roles = array(
        *(
            when(col("role_code").rlike(f"(?i){pattern}"), role)
            for role, pattern in patterns.items()
        )
    )
    return reminder_contacts.select(
        "contact_id", "acct_no", "email", explode(roles).alias("role")
    ).filter("role IS NOT NULL")


def filter_contacts_by_role(
    contacts: DataFrame, role: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep contacts with the given role: recipients (``TO``), copied recipients (``CC``) or senders (``FROM``)."""
    return (
        explode_contact_roles(contacts, rules).filter(col("role") == role).drop("role")
    )


def split_addresses(contacts: DataFrame) -> DataFrame:
    """Split ``email`` into one row per trimmed, non-empty ``address``, with its 1-based position in ``piece_no``."""
    exploded = contacts.select(
        "*", posexplode(split("email", "[;,]")).alias("piece_no", "address")
    )
    cleaned = exploded.withColumns(
        {"piece_no": col("piece_no") + 1, "address": strip("address")}
    )
    return cleaned.filter(col("address") != "").drop("email")


def get_account_addresses(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per address occurrence and role, dropping null or blank account numbers."""
    addresses = split_addresses(
        explode_contact_roles(contacts, rules).withColumn("acct_no", strip("acct_no"))
    )
    return addresses.filter(col("acct_no") != "")


def filter_contacts_for_accounts(contacts: DataFrame, df: DataFrame) -> DataFrame:
    """Keep contacts whose account appears in ``df``. A small account list is broadcast to avoid shuffling contacts."""
    accounts = broadcast_if_small(
        df.select(col("acct_no").alias("named_acct_no")).distinct()
    )
    return contacts.join(
        accounts, strip("acct_no") == col("named_acct_no"), "left_semi"
    )


def build_account_email_lists(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the ``contact_to``, ``contact_cc`` and ``contact_from`` arrays per account, in contact order.

    Addresses are deduplicated case-insensitively, keeping the first occurrence. This happens before the
    lists are collected, so a task holds only the addresses needed for the email header. Unless an
    account is a hot key, both aggregations share one shuffle.
    """
    addresses = get_account_addresses(contacts, rules)
    if not HotGroups(addresses, ["acct_no"]):
        addresses = addresses.repartition("acct_no")
    first_occurrence = F.min(struct("contact_id", "piece_no", "address")).alias("first")
    deduplicated = addresses.groupBy(
        "acct_no", "role", lower("address").alias("mailbox")
    ).agg(first_occurrence)
    address_lists = (
        sort_array(collect_list(when(col("role") == role, col("first"))))[
            "address"
        ].alias(f"contact_{role}")
        for role in (TO, CC, FROM)
    )
    return deduplicated.groupBy("acct_no").agg(*address_lists)


def address_validation_error(address: Column) -> Column:
    """Return the validation error code for a trimmed email address, or null if it is well formed."""
    return (
        when(address.rlike(WHITESPACE_PATTERN), "white_space")
        .when(regexp_count(address, lit("@")) != 1, "at_sign")
        .when(address.startswith("@"), "no_mailbox")
        .when(~substring_index(address, "@", -1).rlike(_DOMAIN_PATTERN), "bad_domain")
    )
