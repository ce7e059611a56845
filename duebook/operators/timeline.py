"""Compute the overdue list and open items at multiple cut-offs in a single pass over the ledger.

A balance only changes when a payment arrives, so it is computed per *interval*: a half-open range of
cut-off indexes ``[since, until)`` over which nothing changes. Most lines have one or two intervals, and
none has more intervals than there are cut-offs. All joins run on intervals. Only the final rows are
expanded to one row per cut-off, which is stored in the ``as_of`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lead, least, lit, when

from duebook.functions.columns import all_not_null
from duebook.functions.dates import as_timestamp, instant_sql
from duebook.operators import aging, balances, credits, overdue
from duebook.operators.joins import lookup
from duebook.settings import DEFAULT_RULES, VOID_STATUS, Rules
from duebook.sources.ledger import Tables
from duebook.sources.workspace import write_table

AS_OF_COLUMN = "as_of"


def get_overdue_by_cutoff(
    tables: Tables,
    cutoffs: Sequence[datetime],
    rules: Rules = DEFAULT_RULES,
    *,
    reusable: bool = False,
) -> DataFrame:
    """Return the overdue list as of each cut-off.

    If ``reusable`` is set, the intervals are materialized in a scratch table, so any cut-off can be read without a shuffle.
    """
    cutoffs = sorted(set(cutoffs))
    open_intervals = _build_open_intervals(tables, cutoffs, rounded=False)
    flagged = overdue.mark_voided_documents(open_intervals, tables["ar_documents"])
    outstanding = balances.open_amount(
        flagged, _build_paid_intervals(open_intervals, tables, cutoffs)
    )
    dunning_candidates = overdue.chased(outstanding, tables, cutoffs[-1], rules)
    expand_by_cutoff = (
        _expand_by_cutoff_from_scratch_table if reusable else _explode_by_cutoff
    )
    return overdue.filter_past_due(
        expand_by_cutoff(dunning_candidates, overdue.get_report_columns(), cutoffs),
        AS_OF_COLUMN,
    )


def get_open_items_by_cutoff(
    tables: Tables, cutoffs: Sequence[datetime], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the aged open invoices and unused credits as of each cut-off."""
    cutoffs = sorted(set(cutoffs))
    open_intervals = _build_open_intervals(tables, cutoffs, rounded=True)
    outstanding = balances.open_amount(
        open_intervals, _build_paid_intervals(open_intervals, tables, cutoffs)
    )
    invoices = _explode_by_cutoff(outstanding, aging.ITEM_COLUMNS, cutoffs)

    history = credits.credit_history(tables, cutoffs[-1]).withColumn(
        AS_OF_COLUMN, explode(_build_cutoff_array(cutoffs))
    )
    issued_credits = credits.attach_cutoff_side(
        balances.filter_as_of(history, "doc_date", AS_OF_COLUMN), AS_OF_COLUMN
    )
    unused_credits = credits.compute_credit_open_balance(
        credits.select_credit_row_as_of(issued_credits, per=[AS_OF_COLUMN])
    )
    credit_lines = credits.join_credit_documents(
        unused_credits, tables["ar_documents"], per=[AS_OF_COLUMN]
    )

    items = aging.filter_material_items(
        aging.union_items(invoices, credit_lines, keep=[AS_OF_COLUMN])
    )
    return aging.attach_aging(items, AS_OF_COLUMN, rules.age_edges)


def _build_open_intervals(
    tables: Tables, cutoffs: Sequence[datetime], rounded: bool
) -> DataFrame:
    """Return one row per document line and interval in which it is invoiced, not void and has a constant open balance."""
    postings = balances.filter_as_of(
        balances.postings(tables["payments"]), "period_date", cutoffs[-1]
    )
    # Add a null delta at the first cut-off so that a document also has an interval before its first posting.
    deltas = postings.withColumn(
        "seen", _get_first_cutoff_index("period_date", cutoffs)
    ).selectExpr(
        *balances.POSTING_KEY,
        "stack(2, seen, posted, c_posted, 0, NULL, NULL) AS (since, posted, c_posted)",
    )
    posted_intervals = _build_balance_intervals(
        deltas, balances.POSTING_KEY, ["posted", "c_posted"]
    )

    invoiced = balances.filter_as_of(tables["ar_documents"], "inv_date", cutoffs[-1])
    joined = balances.join_payment_totals(
        balances.exclude_voided_as_of(invoiced, cutoffs[0]), posted_intervals
    )
    void_index = when(
        col("doc_status") == VOID_STATUS, _get_first_cutoff_index("updated_at", cutoffs)
    )
    interval_bounds = {
        "since": greatest("since", _get_first_cutoff_index("inv_date", cutoffs)),
        "until": least("until", void_index, lit(len(cutoffs))),
    }
    unpaid = balances.filter_open_by_currency(balances.open_balance(joined, rounded))
    return unpaid.withColumns(interval_bounds).filter("since < until")


def _build_paid_intervals(
    open_intervals: DataFrame, tables: Tables, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the amount to deduct from each open line of an invoice number over ``[paid_since, paid_until)``."""
    cheques = balances.filter_as_of(
        balances.get_invoice_cheques(tables["check_lines"]), "applied_at", cutoffs[-1]
    )
    cheques = cheques.select(
        "doc_no",
        "amount",
        "c_amount",
        _get_first_cutoff_index("applied_at", cutoffs).alias("since"),
    )
    invoice_cheques = lookup(
        cheques,
        tables["invoice_headers"].select("doc_no", "invoice_no"),
        "doc_no",
        "inner",
    )
    open_line_deltas = open_intervals.selectExpr(
        "invoice_no", "stack(2, since, 1, until, -1) AS (since, open_lines)"
    )
    deltas = invoice_cheques.unionByName(
        open_line_deltas, allowMissingColumns=True
    ).filter(all_not_null("invoice_no"))
    intervals = _build_balance_intervals(
        deltas, ["invoice_no"], ["open_lines", "amount", "c_amount"]
    ).filter("open_lines > 0")
    return balances.scale_by_open_lines(intervals).withColumnsRenamed(
        {"since": "paid_since", "until": "paid_until"}
    )


def _build_balance_intervals(
    deltas: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Convert deltas to running totals per interval. The last interval of each key has a null ``until``."""
    net_deltas = deltas.groupBy(*keys, "since").agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    window = Window.partitionBy(*keys).orderBy("since")
    running_totals = {
        name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for name in amount_columns
    }
    return net_deltas.withColumns(
        running_totals | {"until": lead("since").over(window)}
    )


def _explode_by_cutoff(
    rows: DataFrame, columns: Sequence[Column | str], cutoffs: Sequence[datetime]
) -> DataFrame:
    """Select ``columns`` and explode to one row per cut-off that falls in both the open and the paid interval."""
    since, until = _intersect_open_and_paid_intervals()
    active_cutoffs = F.slice(
        _build_cutoff_array(cutoffs), since + 1, greatest(until - since, lit(0))
    )
    return (
        rows.filter(since < until)
        .select(active_cutoffs.alias(AS_OF_COLUMN), *columns)
        .withColumn(AS_OF_COLUMN, explode(AS_OF_COLUMN))
    )


def _expand_by_cutoff_from_scratch_table(
    rows: DataFrame, columns: Sequence[Column | str], cutoffs: Sequence[datetime]
) -> DataFrame:
    """Like :func:`_explode_by_cutoff`, but scan stored intervals per cut-off, so no task emits more rows than it reads."""
    since, until = _intersect_open_and_paid_intervals()
    intervals = write_table(
        rows.filter(since < until).select(
            since.alias("since"), until.alias("until"), *columns
        )
    )
    snapshots = (
        intervals.filter(f"since <= {index} AND {index} < until").select(
            as_timestamp(cutoff).alias(AS_OF_COLUMN), "*"
        )
        for index, cutoff in enumerate(cutoffs)
    )
    return reduce(DataFrame.union, snapshots).drop("since", "until")


def _intersect_open_and_paid_intervals() -> tuple[Column, Column]:
    return greatest("since", "paid_since"), least("until", "paid_until")


def _get_first_cutoff_index(
    timestamp_column: str, cutoffs: Sequence[datetime]
) -> Column:
    """Return the index of the first cut-off at or after the timestamp, or null if there is none."""
    when_clauses = (
        f"WHEN {timestamp_column} <= {instant_sql(cutoff)} THEN {index}"
        for index, cutoff in enumerate(cutoffs)
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def _build_cutoff_array(cutoffs: Sequence[datetime]) -> Column:
    return expr(f"array({', '.join(map(instant_sql, cutoffs))})")
