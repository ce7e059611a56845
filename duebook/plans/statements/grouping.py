"""Build statements from the ledger or exported reports, and flag those that need review before sending."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from duebook.functions.money import sum_cents
from duebook.functions.text import format_address_header
from duebook.operators import letters, statements
from duebook.operators.joins import lookup
from duebook.operators.overdue import days_overdue, overdue_invoices
from duebook.operators.statements import STATEMENT_KEY
from duebook.settings import (
    DEFAULT_AS_OF,
    DEFAULT_MAIL,
    DEFAULT_RULES,
    MailSettings,
    Rules,
)
from duebook.sources.csv_files import read_csv
from duebook.sources.ledger import Ledger
from duebook.sources.paths import SharedPath
from duebook.sources.workspace import checkpoint


def customer_statements(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Return one statement per customer and company with overdue invoices, including totals and addresses."""
    ledger = Ledger(spark, source)
    statements_df = statements.customer_statements(
        overdue_invoices(ledger, as_of, rules), ledger["contacts"], rules, mail
    )
    return statements_df.select(
        *STATEMENT_KEY,
        *("acct_no", "invoice_count", "total_amount"),
        format_address_header("contact_to").alias("to_list"),
        format_address_header("contact_cc").alias("contact_cc"),
        format_address_header("cc").alias("cc_list"),
        *("from_address", "reply_to", "is_trial"),
    )


def statement_lines(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the lines of every statement, numbered and formatted as the customer sees them."""
    invoices_df = days_overdue(
        overdue_invoices(Ledger(spark, source), as_of, rules), as_of
    )
    projected_df = invoices_df.select(
        *STATEMENT_KEY, *(cell.source for cell in letters.REMINDER_LAYOUT)
    )
    lines_df = letters.statement_lines(checkpoint(projected_df))
    cell_names = (cell.name for cell in letters.REMINDER_LAYOUT)
    return lines_df.select(
        *STATEMENT_KEY, col("line_pos").cast("int"), *cell_names, "row_html"
    )


def statement_holds(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return subtotals by account and currency for statements that span multiple accounts or currencies.

    ``is_addressed`` flags the account whose contacts would receive all invoices on the statement.
    """
    invoices_df = overdue_invoices(Ledger(spark, source), as_of, rules)
    subtotals_df = checkpoint(
        invoices_df.groupBy(*STATEMENT_KEY, "acct_no", "currency").agg(
            count("*").alias("invoice_count"),
            sum_cents("c_oa").alias("open_amount"),
            statements.get_first_account(invoices_df).alias("first"),
        )
    )
    holds_df = (
        subtotals_df.groupBy(STATEMENT_KEY)
        .agg(
            count_distinct("acct_no").alias("account_count"),
            count_distinct("currency").alias("currency_count"),
            F.min("first")["acct_no"].alias("addressed"),
        )
        .filter("account_count > 1 OR currency_count > 1")
    )
    is_addressed = (col("acct_no") == col("addressed")).eqNullSafe(True)
    flagged_df = lookup(
        subtotals_df.drop("first"), holds_df, STATEMENT_KEY, "inner"
    ).withColumn("is_addressed", is_addressed)
    return flagged_df.drop("addressed")


def read_report(spark: SparkSession, path: str, as_of: datetime) -> DataFrame:
    """Read an overdue report exported as CSV, identifying columns by header name only.

    An overdue invoice always has a customer, so a blank customer name is read as an empty string, not null.
    """
    report_df = read_csv(spark, path)
    return days_overdue(
        statements.conform_report(report_df).fillna("", ["customer_name"]), as_of
    )


def report_files_to_statements(
    spark: SparkSession, reports: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute statement totals from a folder of exported overdue reports; each file or subfolder is one layout."""
    layouts = SharedPath(spark, reports).names()
    if not layouts:
        raise FileNotFoundError(f"there are no reports at {reports}")
    totals_dfs = (
        statements.aggregate_statements(
            read_report(spark, f"{reports}/{layout}", as_of)
        ).select(
            lit(layout).alias("layout"),
            *STATEMENT_KEY,
            "invoice_count",
            "total_amount",
            "max_days_overdue",
        )
        for layout in layouts
    )
    return reduce(DataFrame.unionByName, totals_dfs)
