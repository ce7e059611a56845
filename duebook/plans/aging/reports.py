"""Jobs that produce the aging report and its underlying datasets."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import aging, credits
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from duebook.sources.catalog import publish_table
from duebook.sources.csv_files import create_csv_writer, read_own_csv
from duebook.sources.headings import with_aging_headings
from duebook.sources.ledger import Ledger
from duebook.sources.paths import SharedPath
from duebook.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def aging_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    single_po: bool = False,
    table: str = "aging_report",
    out: str | None = None,
) -> DataFrame:
    """Publish the aging report as a named table, ordered by customer and document date."""
    report = aging.aging_report(Ledger(spark, source), as_of, rules, single_po)
    return publish_table(aging.order_by_document_date(report), table, out)


def aging_report_export(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    single_po: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Export the aging report to CSV with display headers for accountants, and return the data read back from it."""
    report = aging.order_by_document_date(
        aging.aging_report(Ledger(spark, source), as_of, rules, single_po)
    )
    output_dir = SharedPath(spark, resolve_output_folder(spark, out, "aging-report"))
    export_df = with_aging_headings(report)
    output_dir.write_once(create_csv_writer(export_df))
    logger.info("The aging report is in %s.", output_dir)
    return (
        read_own_csv(spark, str(output_dir), export_df.schema)
        .toDF(*report.columns)
        .fillna("")
    )


def open_items(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all open invoices and unused credits with their age buckets, before report exclusions."""
    return aging.get_open_items(Ledger(spark, source), as_of, rules)


def credit_history(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each credit's refunds and cheque applications, with the balance before and after each one."""
    return credits.credit_history(Ledger(spark, source), as_of)


def credit_balances(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the remaining balance of each prepayment and return as of the cut-off."""
    return credits.get_credit_balances(Ledger(spark, source), as_of)


def unshipped_invoices(
    spark: SparkSession,
    source: str,
    *,
    rules: Rules = DEFAULT_RULES,
    table: str = "unshipped_invoices",
    out: str | None = None,
) -> DataFrame:
    """Publish the invoice numbers billed without shipping documents as a named table."""
    headers = Ledger(spark, source)["invoice_headers"]
    return publish_table(
        aging.unshipped_invoices(headers, rules.shipping_companies), table, out
    )
