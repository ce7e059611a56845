"""Email address lists, and data quality checks for contact issues that block reminder delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    size,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.money import null_to_zero, sum_cents
from duebook.functions.text import format_address_header, strip, string_array
from duebook.operators import contacts, statements
from duebook.operators.contacts import CC, FROM, TO
from duebook.operators.overdue import overdue_invoices
from duebook.settings import (
    DEFAULT_AS_OF,
    DEFAULT_MAIL,
    DEFAULT_RULES,
    MailSettings,
    Rules,
)
from duebook.sources.ledger import Ledger
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import resolve_output_folder


def account_email_lists(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each account's deduplicated To, CC and From addresses, in contact order."""
    email_lists_df = contacts.build_account_email_lists(
        Ledger(spark, source)["contacts"], rules
    )
    return email_lists_df.select(
        "acct_no",
        *(
            format_address_header(f"contact_{role}").alias(f"{role}_list")
            for role in (TO, CC, FROM)
        ),
    )


def contact_address_validation(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Write valid addresses to ``out/addresses`` and invalid ones to ``out/quarantine``; return the invalid ones."""
    folder = resolve_output_folder(spark, out, "contact-addresses")
    addresses_df = contacts.split_addresses(Ledger(spark, source).raw("contacts"))
    validation_error = contacts.address_validation_error(col("address")).alias(
        "problem"
    )
    validated_df = addresses_df.select(
        "contact_id", "piece_no", "acct_no", "address", validation_error
    )
    KeyedTable(spark, f"{folder}/addresses").replace(
        validated_df.filter("problem IS NULL").drop("problem")
    )
    quarantine_table = KeyedTable(spark, f"{folder}/quarantine")
    quarantine_table.replace(validated_df.filter(all_not_null("problem")))
    return quarantine_table.read()


def contact_gaps(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return accounts with overdue invoices that are missing contacts, a To address or a From address."""
    ledger = Ledger(spark, source)
    overdue_totals_df = (
        overdue_invoices(ledger, as_of, rules)
        .filter(col("acct_no") != "")
        .groupBy("acct_no")
        .agg(
            count("*").alias("invoice_count"),
            sum_cents("oa").alias("overdue_amount"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )
    contact_accounts_df = ledger["contacts"].select(
        strip("acct_no").alias("acct_no"), lit("any").alias("role")
    )
    address_roles_df = contacts.get_account_addresses(ledger["contacts"], rules).select(
        "acct_no", "role"
    )
    role = col("role")
    coverage_df = (
        contact_accounts_df.union(address_roles_df)
        .groupBy("acct_no")
        .agg(
            bool_or(role == TO).alias("has_addressee"),
            bool_or(role == FROM).alias("has_sender"),
        )
    )
    gap_type = (
        when(isnull("has_addressee"), "no_contacts")
        .when(~col("has_addressee"), "no_addressee")
        .when(~col("has_sender"), "no_sender")
    )
    gaps_df = overdue_totals_df.join(coverage_df, "acct_no", "left").select(
        "acct_no", gap_type.alias("gap"), *overdue_totals_df.columns[1:]
    )
    return gaps_df.filter(all_not_null("gap"))


def sender_permission_check(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Check the From mailboxes of a live run against ``granted_senders`` before anything is queued.

    A mailbox is ``not_granted`` if its reminders would be rejected, and ``unused`` if no reminder uses it.
    Fallback messages are those for accounts with no From address of their own.
    """
    ledger = Ledger(spark, source)
    statements_df = statements.customer_statements(
        overdue_invoices(ledger, as_of, rules), ledger["contacts"], rules, mail
    )
    granted_df = spark.range(1).select(
        explode(string_array(mail.granted_senders)).alias("from_address")
    )
    senders_df = statements_df.filter(size("contact_to") > 0).unionByName(
        granted_df, allowMissingColumns=True
    )
    message_count = count("invoice_count")
    permission_status = (
        when(message_count == count("*"), "not_granted")
        .when(message_count == 0, "unused")
        .otherwise("granted")
    )
    return senders_df.groupBy(lower("from_address").alias("mailbox")).agg(
        permission_status.alias("finding"),
        message_count.alias("messages"),
        count_if(size("contact_from") == 0).alias("fallback_messages"),
        null_to_zero(F.sum("invoice_count")).alias("invoice_count"),
        sum_cents("total_amount").alias("total_amount"),
    )
