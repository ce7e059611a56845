"""Map the display headers of views and exported reports to standard column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, format_string, when

from duebook.functions.parsing import parse_amount, parse_time
from duebook.functions.text import strip

# Headers in an exported overdue report, keyed by standard column name.
REPORT_HEADINGS = {
    "company_no": ("CompanyNo", "Company No."),
    "invoice_no": ("InvoiceNo", "Invoice No."),
    "acct_no": ("ACCTNO", "AcctNo"),
    "customer_name": ("CustomerName", "Customer Name"),
    "currency": ("Currency", "Converted Currency"),
    "doc_date": ("DocumentDate", "Document Date"),
    "due_date": ("DueDate", "Due Date"),
    "doc_total": ("InvoiceTotal", "Invoice Total"),
    "c_doc_total": ("ConvertedInvoiceTotal", "Converted Invoice Total"),
    "open_balance": ("OpenBalance", "Open Balance"),
    "c_open_balance": ("ConvertedOpenBalance", "Converted Open Balance"),
    "oa": ("OA",),
    "c_oa": ("COA", "C_OA"),
    "post_gl_date": ("ApplyToPeriod", "Apply to Period"),
    "customer_po": ("CustomerPO", "Customer PO"),
    "customer_email": ("CustomerEmail", "Customer Email"),
}

# Column aliases in existing balance views, keyed by standard column name and listed in priority order.
VIEW_HEADINGS = {
    "customer_name": ("CustomerName", "Customer Name", "cust_name"),
    "invoice_no": ("InvoiceNo", "Invoice #", "InvoiceNo.", "inv_no"),
    "balance": ("Balance", "BalanceAmount", "Outstanding"),
    "due_date": ("DueDate", "Due Date"),
    "doc_date": ("DocumentDate", "InvoiceDate", "Invoice Date"),
    "customer_po": ("PO_Number", "PO#", "PO No"),
}

# Headers in an exported aging report, keyed by column name. Aging bucket headers are derived from their bounds.
AGING_HEADINGS = {
    "as_of": "As of Day",
    "company_no": "Company No.",
    "sub_code": "SUBC",
    "customer_key": "KeyCustCode",
    "customer_name": "Customer Name",
    "sales_region": "SalesRegion",
    "acct_no": "Account No.",
    "invoice_no": "Invoice No.",
    "status": "Status",
    "sales_order_no": "S.O.No",
    "salesperson": "Sls",
    "doc_date": "Doc Date",
    "due_date": "Due Date",
    "doc_total": "Invoice Total",
    "oa": "Open Amount",
    "post_gl_date": "Apply to Period",
    "is_intercompany": "Is_Intercom",
    "is_not_shipped": "Is_Not_Shipped",
    "customer_po": "CUSTOMER PO",
}

_AMOUNT_COLUMNS = (
    "doc_total",
    "c_doc_total",
    "open_balance",
    "c_open_balance",
    "oa",
    "c_oa",
)
_DATE_COLUMNS = ("doc_date", "due_date", "post_gl_date")


def standardize_column_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]] = VIEW_HEADINGS
) -> DataFrame:
    """Rename the first matching alias of each missing standard column, leaving other columns unchanged."""
    renames = {}
    for standard_name, candidates in aliases.items():
        if matches := [
            name for name in (standard_name, *candidates) if name in df.columns
        ]:
            renames[matches[0]] = standard_name
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def standardize_report_columns(df: DataFrame) -> DataFrame:
    """Rename the headers of an exported overdue report to standard column names."""
    return standardize_column_aliases(df, REPORT_HEADINGS)


def with_report_headings(df: DataFrame) -> DataFrame:
    """Rename standard columns to display headers; the inverse of :func:`standardize_report_columns`."""
    return df.toDF(*(REPORT_HEADINGS.get(name, (name,))[-1] for name in df.columns))


def with_aging_headings(df: DataFrame) -> DataFrame:
    """Rename aging report columns to their accounting display headers, such as ``== 00 - 30 ==`` for a bucket."""

    def format_bucket_heading(column: str) -> str:
        start, end = column.removeprefix("age_").split("_")
        return f"== OVER {end} ==" if start == "over" else f"== {start:0>2} - {end} =="

    return df.toDF(
        *(
            AGING_HEADINGS.get(name) or format_bucket_heading(name)
            for name in df.columns
        )
    )


def cast_report_columns(df: DataFrame) -> DataFrame:
    """Parse a report's string-typed amount and date columns, converting blank values to null.

    Validation is eager: any other unparseable value raises, regardless of which rows and columns are used
    downstream. Treating it as null would produce an incorrect total in a letter.
    """
    parsers = dict.fromkeys(_AMOUNT_COLUMNS, parse_amount) | dict.fromkeys(
        _DATE_COLUMNS, parse_time
    )
    parsed_columns = {
        name: parsers[name](name)
        for name, dtype in df.dtypes
        if name in parsers and dtype == "string"
    }
    if not parsed_columns:
        return df
    parse_errors = (
        when(value.isNull() & (strip(name) != ""), format_string(f"{name} '%s'", name))
        for name, value in parsed_columns.items()
    )
    if invalid_value := df.agg(F.min(coalesce(*parse_errors))).first()[0]:
        raise ValueError(f"the report has the unreadable {invalid_value}")
    return df.withColumns(parsed_columns)


def coerce_company_no(df: DataFrame) -> DataFrame:
    """Cast ``company_no`` to an integer, accepting values such as ``1`` or ``1.0``; anything else becomes null."""
    number = col("company_no").try_cast("decimal(38,18)")
    return df.withColumn(
        "company_no", when(number == floor(number), number.try_cast("int"))
    )
