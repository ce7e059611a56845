"""Assign open invoices and unused credits to aging buckets and build the aging report."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    trim,
    when,
)

from duebook.functions.columns import to_indicator, all_not_null, translate_code
from duebook.functions.dates import DateOrColumn, days_between, as_timestamp
from duebook.functions.money import CENTS_TYPE, sum_cents
from duebook.operators.balances import (
    DOCUMENT_NUMBERS,
    fill_null_document_keys,
    join_payment_totals,
    open_lines,
    compute_open_amounts,
    payment_totals,
)
from duebook.operators.credits import get_credit_balances, join_credit_documents
from duebook.operators.joins import (
    left_join_one_to_many,
    salt_null_keys,
    lookup,
    restore_null_keys,
)
from duebook.operators.overdue import (
    company_scope,
    crowded_keys,
    customer_po,
    is_intercompany,
)
from duebook.operators.skew import sort_with_salt
from duebook.settings import DEFAULT_RULES, STATUS_LABELS, VOID_STATUS, Rules
from duebook.sources.ledger import Tables

ITEM_COLUMNS = [
    "doc_no",
    "line_no",
    "invoice_no",
    "company_no",
    "acct_no",
    "sub_code",
    "customer_name",
    "doc_status",
    "parent_category",
    "parent_doc_no",
    "salesperson",
    "doc_date",
    "due_date",
    "post_gl_date",
    "doc_total",
    "oa",
]


def bucket_names(edges: Sequence[int]) -> list[str]:
    """Return the aging bucket names, such as ``0_30``, ``31_60`` and ``over_60``."""
    starts = [0, *(edge + 1 for edge in edges[:-1])]
    return [
        *(f"{start}_{end}" for start, end in zip(starts, edges, strict=True)),
        f"over_{edges[-1]}",
    ]


def bucket_columns(edges: Sequence[int]) -> list[str]:
    """Return the amount column name for each aging bucket."""
    return [f"age_{name}" for name in bucket_names(edges)]


def age_bucket(age: Column, edges: Sequence[int]) -> Column:
    """Map an age in days to its bucket name, or to null if the age is negative or null."""
    *bounded_buckets, overflow_bucket = bucket_names(edges)
    bucket = when(age > edges[-1], overflow_bucket).when(age < 0, None)
    for edge, name in zip(edges, bounded_buckets, strict=True):
        bucket = bucket.when(age <= edge, name)
    return bucket


def bucket_aggregates(edges: Sequence[int]) -> list[Column]:
    """Return aggregate expressions for the item count, total open amount and open amount per bucket."""
    return [
        count("*").alias("item_count"),
        *(sum_cents(name).alias(name) for name in ("oa", *bucket_columns(edges))),
    ]


def attach_aging(
    items: DataFrame, as_of: DateOrColumn, edges: Sequence[int]
) -> DataFrame:
    """Add the days since posting and one column per bucket: ``oa`` in the matching bucket, 0 in the others."""
    with_age = items.withColumn("age_days", days_between("post_gl_date", as_of))
    with_bucket = with_age.withColumn("bucket", age_bucket(col("age_days"), edges))
    bucket_amounts = {
        f"age_{name}": expr(f"if(bucket = '{name}', oa, 0)")
        for name in bucket_names(edges)
    }
    return with_bucket.withColumns(bucket_amounts).drop("bucket")


def filter_material_items(items: DataFrame) -> DataFrame:
    """Keep invoices with an open amount of at least 1 and credits with any remaining balance."""
    total, amount = col("doc_total"), col("oa")
    is_material = ((total > 0) & (amount >= 1)) | ((total < 0) & (amount < 0))
    return items.filter(is_material).withColumn("oa", amount.cast(CENTS_TYPE))


def get_open_invoice_items(
    tables: Tables, as_of: datetime, hot_keys: Collection[str] | None = None
) -> DataFrame:
    """Return lines whose open balance rounds to at least one cent, with their open amounts.

    ``hot_keys`` names the skewed join keys. They are detected from ``tables`` if omitted.
    """
    hot_keys = crowded_keys(tables) if hot_keys is None else hot_keys
    joined = join_payment_totals(
        fill_null_document_keys(tables),
        payment_totals(tables["payments"], as_of),
        "doc_no" in hot_keys,
    )
    open_items = compute_open_amounts(
        open_lines(joined, as_of, rounded=True), tables, as_of, "invoice_no" in hot_keys
    )
    return restore_null_keys(open_items, DOCUMENT_NUMBERS)


def get_open_credit_items(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the document lines of unused credits, with the remaining balance as the open amount."""
    return join_credit_documents(
        get_credit_balances(tables, as_of), tables["ar_documents"]
    )


def union_items(
    invoices: DataFrame, credits: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union invoices and credits, tagging each row with its ``item_type``."""
    tagged_dfs = (
        items.select(*keep, lit(item_type).alias("item_type"), *ITEM_COLUMNS)
        for item_type, items in (("invoice", invoices), ("credit", credits))
    )
    return DataFrame.unionByName(*tagged_dfs)


def get_open_items(
    tables: Tables,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    hot_keys: Collection[str] | None = None,
) -> DataFrame:
    """Return all material open invoices and unused credits at the cutoff, aged from their posting date."""
    items = union_items(
        get_open_invoice_items(tables, as_of, hot_keys),
        get_open_credit_items(tables, as_of),
    )
    return attach_aging(filter_material_items(items), as_of, rules.age_edges)


def unshipped_invoices(headers: DataFrame, companies: Collection[int]) -> DataFrame:
    """Return the distinct invoice numbers that have a non-zero unit price and blank airbills.

    A null airbill is treated as unknown rather than missing, so it does not count as blank.
    """
    has_blank_airbills = (trim("house_airbill") == "") & (trim("master_airbill") == "")
    has_price = (array_max("unit_prices") != 0) | (array_min("unit_prices") != 0)
    unshipped = company_scope(headers, include=companies).filter(
        has_blank_airbills & has_price & all_not_null("invoice_no")
    )
    return unshipped.select("invoice_no").distinct()


def unshipped_flag(rows: DataFrame, unshipped: DataFrame) -> DataFrame:
    """Add ``is_not_shipped``: 1 if the invoice number is in ``unshipped``, otherwise 0."""
    flagged = lookup(
        rows, unshipped.withColumn("is_not_shipped", lit(True)), "invoice_no"
    )
    return flagged.withColumn("is_not_shipped", to_indicator(col("is_not_shipped")))


def exclude_unshipped(
    rows: DataFrame, unshipped: DataFrame, skewed: bool = True
) -> DataFrame:
    """Drop rows whose invoice number is in ``unshipped`` and set ``is_not_shipped`` to 0 on the rest."""
    return lookup(rows, unshipped, "invoice_no", "left_anti", skewed).withColumn(
        "is_not_shipped", lit(0)
    )


def intercompany_flag(rows: DataFrame, patterns: Collection[str]) -> DataFrame:
    """Add ``is_intercompany``: 1 for an affiliate or a customer with no name, otherwise 0."""
    return rows.withColumn("is_intercompany", to_indicator(is_intercompany(patterns)))


def get_reportable_items(tables: Tables, as_of: datetime, rules: Rules) -> DataFrame:
    """Return the open items, excluding intercompany customers and unshipped invoices."""
    return _filter_reportable(
        get_open_items(tables, as_of, rules), tables, rules, skewed=True
    )


def attach_all_customer_pos(
    headers: DataFrame, invoice_orders: DataFrame, skewed: bool = False
) -> DataFrame:
    """Left join headers to their purchase orders, returning one row per order. Unmatched headers appear once."""
    orders = invoice_orders.select("doc_no", trim("customer_po").alias("customer_po"))
    return left_join_one_to_many(headers, orders, ["doc_no"], skewed)


def exclude_void_header(
    rows: DataFrame,
    headers: DataFrame,
    keep: Sequence[str] = (),
    skewed: bool = False,
    rows_skewed: bool = True,
) -> DataFrame:
    """Join each row to every non-void header with the same invoice number, adding the ``keep`` columns.

    Rows with no header appear once. Rows with only void headers are dropped.
    """
    flagged_headers = headers.select(
        "invoice_no", (col("doc_status") == VOID_STATUS).alias("void_header"), *keep
    )
    joined = left_join_one_to_many(
        rows, flagged_headers, ["invoice_no"], skewed, rows_skewed
    )
    return joined.filter("void_header IS NOT TRUE").drop("void_header")


def filter_customer_listings(customer_search: DataFrame) -> DataFrame:
    """Keep sub-account listings whose party type is customer (C) or both customer and supplier (B)."""
    return customer_search.filter(col("party_type").isin("C", "B")).select(
        "acct_no", "sub_code", "sales_region"
    )


def sales_region(
    rows: DataFrame, customer_search: DataFrame, skewed: bool = False
) -> DataFrame:
    """Add ``sales_region`` with a left join on sub-account, returning one row per matching customer listing."""
    return left_join_one_to_many(
        rows, filter_customer_listings(customer_search), ["acct_no", "sub_code"], skewed
    )


def sales_order_lineage(rows: DataFrame, order_documents: DataFrame) -> DataFrame:
    """Add ``sales_order_no`` by joining each row to its shipping ticket, and the ticket to its sales order."""
    parent_key = ["parent_category", "parent_doc_no"]
    parent_columns = [
        col("doc_category").alias(parent_key[0]),
        col("doc_no").alias(parent_key[1]),
        "sales_order_no",
    ]
    orders = order_documents.filter(col("doc_category") == "SO").select(parent_columns)
    tickets = order_documents.filter(col("doc_category") == "TK").drop("sales_order_no")
    return lookup(
        rows, lookup(tickets, orders, parent_key).select(parent_columns), parent_key
    )


def status_label(rows: DataFrame) -> DataFrame:
    """Add ``status``: the label for the status code, falling back to the code itself if it is unmapped."""
    code = col("doc_status")
    return rows.withColumn(
        "status", coalesce(translate_code(code, STATUS_LABELS), code.cast("string"))
    )


def customer_key(rows: DataFrame) -> DataFrame:
    """Add ``customer_key`` by concatenating ``sub_code`` and ``acct_no``, skipping nulls."""
    return rows.withColumn("customer_key", concat_ws("", "sub_code", "acct_no"))


def order_by_document_date(rows: DataFrame) -> DataFrame:
    """Sort by customer name and document date, with the invoice number as a tiebreaker."""
    return sort_with_salt(rows, ["customer_name", "doc_date", "invoice_no"])


def detect_report_hot_keys(tables: Tables) -> set[str]:
    """Detect skewed join keys, extending ``crowded_keys`` with ``orders`` per invoice and ``listings`` per sub-account."""
    orders = tables["invoice_orders"]
    listings = tables["customer_search"]
    return crowded_keys(
        tables,
        orders=orders.select("doc_no"),
        listings=listings.select("acct_no", "sub_code"),
    )


def aging_report(
    tables: Tables,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    single_po: bool = False,
) -> DataFrame:
    """Build the aging report. Row order is not guaranteed.

    Each item appears once per purchase order, so summing the report overstates the amount owed.
    ``single_po`` keeps only the maximum purchase order number per invoice, as the overdue report does.
    """
    orders = (
        customer_po(tables["invoice_orders"]) if single_po else tables["invoice_orders"]
    )
    hot_keys = detect_report_hot_keys(tables)
    headers = tables["invoice_headers"].select("doc_no", "invoice_no", "doc_status")
    po_headers = attach_all_customer_pos(headers, orders, "orders" in hot_keys)
    items = salt_null_keys(
        get_open_items(tables, as_of, rules, hot_keys),
        ["invoice_no"],
        ["doc_no", "doc_date"],
    )
    report = (
        _filter_reportable(items, tables, rules, "invoice_no" in hot_keys)
        .transform(
            exclude_void_header,
            po_headers,
            ["customer_po"],
            bool({"headers", "orders"} & hot_keys),
            "invoice_no" in hot_keys,
        )
        .transform(restore_null_keys, ["invoice_no"])
        .transform(sales_region, tables["customer_search"], "listings" in hot_keys)
        .transform(sales_order_lineage, tables["order_documents"])
        .transform(status_label)
        .transform(customer_key)
    )
    return report.select(
        as_timestamp(as_of).alias("as_of"),
        *(
            "company_no",
            "sub_code",
            "customer_key",
            "customer_name",
            "sales_region",
            "acct_no",
        ),
        *(
            "invoice_no",
            "status",
            "sales_order_no",
            "salesperson",
            "doc_date",
            "due_date",
            "doc_total",
            "oa",
        ),
        *bucket_columns(rules.age_edges),
        *("post_gl_date", "is_intercompany", "is_not_shipped", "customer_po"),
    )


def _filter_reportable(
    items: DataFrame, tables: Tables, rules: Rules, skewed: bool
) -> DataFrame:
    external_items = intercompany_flag(items, rules.affiliate_patterns).filter(
        "is_intercompany = 0"
    )
    return exclude_unshipped(
        external_items,
        unshipped_invoices(tables["invoice_headers"], rules.shipping_companies),
        skewed,
    )
