"""Select the overdue invoices that are eligible for reminders, and summarize them."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    sort_array,
    trim,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import DateOrColumn, as_date, days_between
from duebook.functions.money import CENTS_SUM_TYPE, sum_cents, round_to_cents
from duebook.functions.text import contains_any, isin_strings
from duebook.operators import joins
from duebook.operators.balances import (
    DOCUMENT_NUMBERS,
    fill_null_document_keys,
    join_payment_totals,
    get_open_documents,
    open_lines,
    compute_open_amounts,
    payment_totals,
)
from duebook.operators.skew import find_skewed_tables, sort_with_salt
from duebook.settings import DEFAULT_RULES, VOID_STATUS, Rules
from duebook.sources.file_columns import require_columns
from duebook.sources.headings import (
    VIEW_HEADINGS,
    standardize_column_aliases,
    cast_report_columns,
)
from duebook.sources.ledger import Tables
from duebook.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

_DOCUMENT_KEYS = {
    "ar_documents": "doc_no",
    "invoice_headers": "doc_no",
    "invoice_orders": "doc_no",
    "payments": "pay_doc_no",
    "check_lines": "pay_doc_no",
}
_MOST_SPOT_CHECKED = 1000


def filter_past_due(rows: DataFrame, as_of: DateOrColumn) -> DataFrame:
    """Return rows with a due date before the ``as_of`` date."""
    return rows.filter(col("due_date") < as_date(as_of))


def minimum_open_amount(rows: DataFrame, minimum: Decimal) -> DataFrame:
    """Return rows with an open amount of at least ``minimum`` in the converted currency."""
    return rows.filter(col("c_oa") >= minimum)


def is_intercompany(patterns: Collection[str]) -> Column:
    """Return a condition matching intercompany customers. A null customer name counts as intercompany."""
    return isnull("customer_name") | contains_any("customer_name", patterns)


def exclude_intercompany(rows: DataFrame, patterns: Collection[str]) -> DataFrame:
    """Drop rows with an intercompany customer or a null customer name."""
    return rows.filter(~is_intercompany(patterns))


def company_scope(
    rows: DataFrame,
    include: Collection[int] | None = None,
    exclude: Collection[int] = (),
) -> DataFrame:
    """Keep companies in ``include`` (default: all) and not in ``exclude``. Rows with a null company are dropped."""
    company = col("company_no")
    is_included = (
        company.isNotNull() if include is None else company.isin(list(include))
    )
    return rows.filter(is_included & ~company.isin(list(exclude)))


def mark_voided_documents(
    rows: DataFrame, documents: DataFrame, skewed: bool = True
) -> DataFrame:
    """Add ``is_voided``: true if any line of the row's document has a void or null status, regardless of date."""
    status = col("doc_status")
    voided = (
        documents.filter(status.isNull() | (status == VOID_STATUS))
        .select("doc_no")
        .distinct()
    )
    return joins.lookup(
        rows, voided.withColumn("is_voided", lit(True)), "doc_no", skewed=skewed
    )


def exclude_voided_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_no`` is null or whose document has a void or null-status line, regardless of date."""
    return _filter_not_voided(mark_voided_documents(rows, documents))


def customer_po(invoice_orders: DataFrame) -> DataFrame:
    """Return one purchase order per document, taking the maximum of the trimmed strings."""
    return invoice_orders.groupBy("doc_no").agg(
        F.max(trim("customer_po")).alias("customer_po")
    )


def attach_customer_po(
    rows: DataFrame,
    headers: DataFrame,
    purchase_orders: DataFrame,
    hot: Collection[str] | None = None,
) -> DataFrame:
    """Left join each header's purchase order on ``invoice_no``, producing one row per matching header.

    ``hot`` is the result of :func:`crowded_keys`, if already computed.
    """
    if hot is None:
        hot = {"invoice_no"} | find_skewed_tables(
            {"headers": headers.select("invoice_no").dropna()}
        )
    po_by_invoice = headers.join(purchase_orders, "doc_no", "left").select(
        "invoice_no", "customer_po"
    )
    return joins.left_join_one_to_many(
        rows, po_by_invoice, ["invoice_no"], "headers" in hot, "invoice_no" in hot
    )


def crowded_keys(tables: Tables, **extra_keys: DataFrame) -> set[str]:
    """Return the names of the skewed join keys.

    Checks the lines' ``doc_no`` and ``invoice_no``, the invoice number in ``headers``, and any ``extra_keys``.
    """
    documents = fill_null_document_keys(tables)
    lookup_keys = {
        "headers": tables["invoice_headers"].select("invoice_no")
    } | extra_keys
    document_keys = {key: documents.select(key) for key in DOCUMENT_NUMBERS}
    return find_skewed_tables(
        document_keys | {name: keys.dropna() for name, keys in lookup_keys.items()}
    )


def chased(
    owing: DataFrame,
    tables: Tables,
    as_of: datetime,
    rules: Rules,
    hot: Collection[str] | None = None,
) -> DataFrame:
    """Return the open lines eligible for a reminder, joined to their purchase orders.

    ``owing`` must already include the open amounts and ``is_voided``.
    """
    candidates = (
        filter_past_due(_filter_not_voided(owing), as_of)
        .transform(company_scope, exclude=rules.excluded_companies)
        .transform(exclude_intercompany, rules.affiliate_patterns)
        .transform(minimum_open_amount, rules.minimum_open_amount)
    )
    return attach_customer_po(
        candidates,
        tables["invoice_headers"],
        customer_po(tables["invoice_orders"]),
        hot,
    )


def get_report_columns() -> list[Column | str]:
    """Return the overdue report columns, with monetary amounts rounded to cents."""
    amount_cols = (
        "doc_total",
        "c_doc_total",
        "open_balance",
        "c_open_balance",
        "oa",
        "c_oa",
    )
    base_cols = (
        "company_no",
        "invoice_no",
        "acct_no",
        "customer_name",
        "currency",
        "doc_date",
        "due_date",
    )
    return [
        *base_cols,
        *(round_to_cents(name).alias(name) for name in amount_cols),
        "post_gl_date",
        "customer_po",
    ]


def prune_tables_for_lines(tables: Tables, lines: DataFrame) -> Tables:
    """Prune the ledger tables to the rows needed to compute the amounts of ``lines``.

    Each table is filtered at the scan, so a query for a few invoices shuffles very little data.
    The tables are returned unchanged if there are too many lines to broadcast.
    """
    line_keys = checkpoint(lines.select("doc_no", "invoice_no"))
    if line_keys.count() > joins.MOST_BROADCAST_ROWS:
        return tables
    all_keys = (
        tables["ar_documents"]
        .select(line_keys.columns)
        .union(tables["invoice_headers"].select(line_keys.columns))
    )
    same_invoice_keys = all_keys.join(
        broadcast(line_keys.select("invoice_no")), "invoice_no", "left_semi"
    )
    doc_nos = joins.broadcast_if_small(
        line_keys.unionByName(same_invoice_keys).select("doc_no").distinct()
    )
    return {
        table: joins.join_nulls_equal(
            tables[table], doc_nos.toDF(key), [key], "left_semi"
        )
        for table, key in _DOCUMENT_KEYS.items()
    }


def overdue_invoices(
    tables: Tables,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    only: Column | None = None,
) -> DataFrame:
    """Return the invoice lines that are past due and still outstanding at ``as_of``, in no particular order.

    ``only`` is a predicate on customer, account or company. It is much cheaper than filtering the result.
    """
    if only is not None:
        return overdue_invoices(
            prune_tables_for_lines(tables, tables["ar_documents"].filter(only)),
            as_of,
            rules,
        ).filter(only)
    hot = crowded_keys(tables)
    with_payments = join_payment_totals(
        fill_null_document_keys(tables),
        payment_totals(tables["payments"], as_of),
        "doc_no" in hot,
    )
    # Apply the eligibility filters last: ineligible lines still affect the cheque totals for their invoice number.
    flagged = mark_voided_documents(
        open_lines(with_payments, as_of), tables["ar_documents"], "doc_no" in hot
    )
    balances = compute_open_amounts(
        joins.restore_null_keys(flagged, ["doc_no"]), tables, as_of, "invoice_no" in hot
    )
    return joins.restore_null_keys(
        chased(balances, tables, as_of, rules, hot), ["invoice_no"]
    ).select(get_report_columns())


def invoice_lookup(
    tables: Tables,
    as_of: datetime,
    invoice_nos: Collection[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the balances of the open lines matching ``invoice_nos``, regardless of reminder eligibility.

    Excluded companies are filtered out first, so their lines do not affect the cheque totals. A typical
    lookup covers few documents, so every table is filtered at the scan and no key can be skewed.
    """
    is_requested = isin_strings(
        "invoice_no", {number.strip(" ") for number in invoice_nos}
    )
    lines = company_scope(
        tables["ar_documents"], exclude=rules.excluded_companies
    ).filter(is_requested)
    pruned = ChainMap(
        {
            "ar_documents": lines,
            "invoice_headers": tables["invoice_headers"].filter(is_requested),
        },
        tables,
    )
    matched_docs = lines.select("doc_no").union(
        pruned["invoice_headers"].select("doc_no")
    )
    doc_nos = [
        row.doc_no
        for row in matched_docs.orderBy("doc_no")
        .limit(_MOST_SPOT_CHECKED + 1)
        .collect()
    ]
    if exceeds_limit := len(doc_nos) > _MOST_SPOT_CHECKED:
        pruned = prune_tables_for_lines(pruned, lines)
    else:
        for table in ("payments", "check_lines", "invoice_orders"):
            pruned[table] = tables[table].filter(
                isin_strings(_DOCUMENT_KEYS[table], set(doc_nos) - {None})
            )
    balances = compute_open_amounts(
        get_open_documents(pruned, as_of), pruned, as_of, exceeds_limit
    )
    purchase_orders = customer_po(pruned["invoice_orders"])
    with_po = attach_customer_po(
        balances,
        pruned["invoice_headers"],
        purchase_orders,
        None if exceeds_limit else (),
    )
    return with_po.select(get_report_columns()).drop("acct_no")


def select_overdue_from_view(view: DataFrame) -> DataFrame:
    """Return rows with a positive balance from a precomputed balance view, using standard column names."""
    rows = standardize_column_aliases(view, VIEW_HEADINGS)
    require_columns(
        rows.columns, ["customer_name", "balance", "due_date"], "the balance view"
    )
    return rows.filter(col("balance") > 0).select(
        [name for name in VIEW_HEADINGS if name in rows.columns]
    )


def order_by_due_date(rows: DataFrame) -> DataFrame:
    """Sort by customer, then due date, breaking ties by invoice number if that column exists."""
    return sort_with_salt(
        rows,
        [
            name
            for name in ("customer_name", "due_date", "invoice_no")
            if name in rows.columns
        ],
    )


def days_overdue(rows: DataFrame, as_of: DateOrColumn) -> DataFrame:
    """Add the calendar days since ``due_date``. Return the input unchanged if that column is missing."""
    if "due_date" not in rows.columns:
        logger.warning("The report has no due date, so days overdue are unknown.")
        return rows
    return cast_report_columns(rows).withColumn(
        "days_overdue", days_between("due_date", as_of)
    )


def get_owed_amount(rows: DataFrame) -> Column | None:
    """Return the converted open amount column, falling back to the base amount, or ``None`` if neither exists."""
    return next(
        (
            col(name).cast(CENTS_SUM_TYPE)
            for name in ("c_oa", "oa")
            if name in rows.columns
        ),
        None,
    )


def customer_summary(rows: DataFrame) -> DataFrame:
    """Return the overdue total, invoice count and oldest due date per non-null customer name.

    Null invoice numbers are not counted. The result is empty if the input has no open amount column.
    """
    rows = cast_report_columns(rows)
    amount = get_owed_amount(rows)
    valid_rows = rows.filter(all_not_null("customer_name") & lit(amount is not None))
    return valid_rows.groupBy("customer_name").agg(
        sum_cents(lit(0) if amount is None else amount).alias("total_overdue"),
        F.count("invoice_no").alias("invoice_count"),
        F.min("due_date").alias("oldest_due_date"),
    )


def get_distinct_customers(rows: DataFrame) -> DataFrame:
    """Return the distinct customer names."""
    return rows.select("customer_name").distinct()


def get_first_customers(rows: DataFrame, count: int = 15) -> DataFrame:
    """Return the first ``count`` distinct customer names in code point order, with their 1-based rank."""
    customers = (
        get_distinct_customers(rows)
        .filter(all_not_null("customer_name"))
        .orderBy("customer_name")
        .limit(count)
    )
    sorted_names = customers.agg(
        sort_array(collect_list("customer_name")).alias("names")
    )
    indexed_names = sorted_names.select(
        posexplode("names").alias("place", "customer_name")
    )
    return indexed_names.select((col("place") + 1).alias("name_rank"), "customer_name")


def _filter_not_voided(flagged: DataFrame) -> DataFrame:
    return flagged.filter("doc_no IS NOT NULL AND is_voided IS NULL").drop("is_voided")
