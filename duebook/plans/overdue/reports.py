"""The overdue invoice report and the reports derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from duebook.functions.money import ratio, sum_cents
from duebook.operators import balances, overdue
from duebook.settings import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from duebook.sources.catalog import scan_query
from duebook.sources.csv_files import create_csv_writer, read_own_csv
from duebook.sources.headings import standardize_report_columns, with_report_headings
from duebook.sources.ledger import Ledger
from duebook.sources.paths import SharedPath, read_text
from duebook.sources.workspace import checkpoint, resolve_output_folder

DEFAULT_LOOKUP_KEYS = ("10000010", "10000020", "10000030", "10000080")


def overdue_invoices(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    out: str | None = None,
) -> DataFrame:
    """Write outstanding past-due invoices to Parquet, ordered by customer and due date.

    ``rules`` specifies the excluded companies and the patterns that identify a group company.
    """
    overdue_df = overdue.order_by_due_date(
        overdue.overdue_invoices(Ledger(spark, source), as_of, rules)
    )
    folder = resolve_output_folder(spark, out, "overdue-invoices")
    SharedPath(spark, folder).write_once(overdue_df.write.format("parquet"))
    return spark.read.schema(overdue_df.schema).parquet(folder)


def overdue_report_export(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    out: str | None = None,
) -> DataFrame:
    """Export the overdue report as CSV with human-readable headers, then read it back and return it.

    After credit control removes the rows that should not trigger a reminder, the files can be passed to a
    reminder run as its ``report``.
    """
    overdue_df = overdue.order_by_due_date(
        overdue.overdue_invoices(Ledger(spark, source), as_of, rules)
    )
    folder = resolve_output_folder(spark, out, "overdue-report")
    report_df = with_report_headings(overdue_df)
    SharedPath(spark, folder).write_once(create_csv_writer(report_df))
    return standardize_report_columns(read_own_csv(spark, folder, report_df.schema))


def open_invoices(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the document lines not yet settled by payment postings, with both balances unrounded."""
    return balances.get_open_documents(Ledger(spark, source), as_of).select(
        *(
            "doc_no",
            "line_no",
            "invoice_no",
            "company_no",
            "acct_no",
            "customer_name",
            "doc_status",
        ),
        *("currency_state", "currency", "doc_date", "due_date", "post_gl_date"),
        *("doc_total", "c_doc_total", "open_balance", "c_open_balance"),
    )


def invoice_lookup(
    spark: SparkSession,
    source: str,
    *,
    invoice_nos: Sequence[str] = DEFAULT_LOOKUP_KEYS,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Look up open invoice balances by printed invoice number, whether or not they are overdue."""
    return overdue.order_by_due_date(
        overdue.invoice_lookup(Ledger(spark, source), as_of, invoice_nos, rules)
    )


def overdue_from_view(spark: SparkSession, view: str) -> DataFrame:
    """Return the positive balances in the given table or view, ordered by customer and due date."""
    return overdue.order_by_due_date(
        overdue.select_overdue_from_view(spark.table(view))
    )


def stored_query_payment_totals(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    query_file: str | None = None,
    tables: Sequence[str] = ("payments",),
) -> DataFrame:
    """Run a stored Spark SQL query, which defaults to the active and voided payment totals per document.

    The query can reference the ledger ``tables`` by name and the cutoff as the ``:as_of`` parameter.
    """
    ledger = Ledger(spark, source)
    sql = read_text(spark, query_file, "payment_totals.sql")
    return scan_query(
        spark, sql, {name: ledger[name] for name in tables}, {"as_of": as_of}
    )


def customer_summary(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each customer's overdue total, invoice count and oldest due date across all companies."""
    return overdue.customer_summary(
        overdue.overdue_invoices(Ledger(spark, source), as_of, rules)
    )


def first_overdue_customers(
    spark: SparkSession,
    source: str,
    *,
    count: int = 15,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first ``count`` customers with overdue invoices, ordered by name, as candidates for previews."""
    return overdue.get_first_customers(
        overdue.overdue_invoices(Ledger(spark, source), as_of, rules), count
    )


def top_debtors(
    spark: SparkSession,
    source: str,
    *,
    count: int = 20,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each company's top debtors by overdue amount in base currency, with their share of the company total.

    Spark limits each partition to its top N rows before ranking, so no task sorts all of a company's rows.
    """
    debtors = checkpoint(
        overdue.overdue_invoices(Ledger(spark, source), as_of, rules)
        .groupBy("company_no", "customer_name")
        .agg(
            sum_cents("oa").alias("overdue_amount"), F.count("*").alias("invoice_count")
        )
        .filter("overdue_amount > 0")
    )
    totals = debtors.groupBy("company_no").agg(
        F.sum("overdue_amount").alias("company_total")
    )
    rank_window = Window.partitionBy("company_no").orderBy(
        desc("overdue_amount"), "customer_name"
    )
    top_df = debtors.withColumn("debtor_rank", row_number().over(rank_window)).filter(
        col("debtor_rank") <= count
    )
    return (
        top_df.withColumn("cumulative", F.sum("overdue_amount").over(rank_window))
        .join(totals, "company_no")
        .select(
            *(
                "company_no",
                "debtor_rank",
                "customer_name",
                "overdue_amount",
                "invoice_count",
            ),
            ratio("overdue_amount", "company_total").alias("company_share"),
            ratio("cumulative", "company_total").alias("cumulative_share"),
        )
    )
