"""Compute the history of each credit (prepayment or return) and its remaining balance at a cutoff.

The ledger does not store credit balances, so they are reconstructed from refunds and cheque applications.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import DateOrColumn, as_timestamp
from duebook.functions.money import MONEY_SUM_TYPE, null_to_zero, round_to_cents
from duebook.operators.balances import filter_as_of
from duebook.operators.joins import left_join_one_to_many, lookup
from duebook.operators.running import RowNumber, Total, add_window_columns
from duebook.operators.skew import HotGroups
from duebook.sources.ledger import Tables

LINE_KEY = ["acct_no", "doc_no", "line_no"]
REFUND_KEY = [*LINE_KEY, "invoice_no"]
CREDIT_KEY = [*REFUND_KEY, "doc_date"]
TOTAL_COLUMNS = ["doc_total", "c_doc_total", "void_total", "c_void_total"]
CHANGE_AMOUNT_COLUMNS = ["change_amount", "c_change_amount"]
BALANCE_COLUMNS = [
    "balance_before",
    "balance_after",
    "c_balance_before",
    "c_balance_after",
]

FUTURE = "future"
PAST = "past"
UNDATED = "undated"


def get_issued_credits(credits: DataFrame, as_of: datetime) -> DataFrame:
    """Return distinct credit lines with a negative total issued by the cutoff, with their row count in ``copies``.

    Only undated changes need the line's ``updated_at``. Each line therefore appears once with ``for_dated``
    true, aggregated across its versions, and once per version with ``for_dated`` false. This avoids a
    many-to-many join between versions and change dates.
    """
    issued = filter_as_of(credits.filter(col("doc_total") < 0), "doc_date", as_of)
    stack_expr = "stack(2, true, NULL, false, updated_at) AS (for_dated, updated_at)"
    stacked = issued.selectExpr(*CREDIT_KEY, *TOTAL_COLUMNS, stack_expr)
    return stacked.groupBy(stacked.columns).agg(count("*").alias("copies"))


def filter_paid_refunds(refunds: DataFrame) -> DataFrame:
    """Keep the accounts payable (AP) entries, which represent paid credit refunds."""
    return refunds.filter(col("ledger") == "AP")


def get_credit_cheques(check_headers: DataFrame) -> DataFrame:
    """Return cheques keyed by the credit line they apply."""
    return check_headers.withColumnsRenamed(
        {"credit_doc_no": "doc_no", "credit_line_no": "line_no"}
    )


def build_refund_events(issued: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build one event per credit line and refund timestamp, including refunds after the cutoff."""
    refund_totals = (
        filter_paid_refunds(refunds)
        .groupBy(*REFUND_KEY, col("doc_date").alias("refunded_at"))
        .agg(
            F.sum("doc_total").alias("refunded"),
            F.sum("c_doc_total").alias("c_refunded"),
        )
    )
    joined = lookup(issued.filter("for_dated"), refund_totals, REFUND_KEY, "inner")
    return _select_change_columns(
        joined, col("refunded_at"), col("refunded"), col("c_refunded")
    )


def build_application_events(
    issued: DataFrame, check_headers: DataFrame, skewed: bool = False
) -> DataFrame:
    """Build one event per credit line and cheque date, or a zero-amount event for a line with no cheques.

    The event date falls back to the line's ``updated_at`` when there is no cheque date.
    """
    # Each cheque also emits an undated marker row, so the join can tell whether a version's line has any cheques.
    cheque_rows = get_credit_cheques(check_headers).selectExpr(
        *LINE_KEY,
        "stack(2, check_date IS NOT NULL, check_date, 1, applied, c_applied, false, NULL, 0, NULL, NULL)"
        " AS (for_dated, check_date, cheques, applied, c_applied)",
    )
    totals = cheque_rows.groupBy(*LINE_KEY, "for_dated", "check_date").agg(
        *(F.sum(name).alias(name) for name in ("cheques", "applied", "c_applied"))
    )
    joined = left_join_one_to_many(
        issued, totals, [*LINE_KEY, "for_dated"], skewed
    ).filter("coalesce(cheques > 0, NOT for_dated)")
    return _select_change_columns(
        joined,
        coalesce("check_date", "updated_at"),
        null_to_zero("applied"),
        null_to_zero("c_applied"),
    )


def build_credit_events(
    tables: Tables, as_of: datetime, skewed: bool = False
) -> DataFrame:
    """Union the refund and cheque application events for credits issued by the cutoff."""
    issued = get_issued_credits(tables["credits"], as_of)
    applications = build_application_events(issued, tables["check_headers"], skewed)
    return build_refund_events(issued, tables["refunds"]).unionByName(applications)


def aggregate_credit_changes(events: DataFrame) -> DataFrame:
    """Sum events into one change per credit, set of totals and timestamp. Undated events are grouped together."""
    return events.groupBy(*CREDIT_KEY, *TOTAL_COLUMNS, "change_date").agg(
        *(F.sum(n).alias(n) for n in CHANGE_AMOUNT_COLUMNS)
    )


def attach_credit_running_total(
    changes: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Add ``seq`` and the running totals ``used`` and ``c_used`` per credit.

    Changes are ordered by date with nulls last, then by descending amount.
    """
    order_by = [
        asc_nulls_last("change_date"),
        desc_nulls_last("change_amount"),
        *map(asc_nulls_last, TOTAL_COLUMNS),
    ]
    window_columns = {
        "seq": RowNumber(),
        "used": Total("change_amount"),
        "c_used": Total("c_change_amount"),
    }
    return add_window_columns(
        changes, CREDIT_KEY, order_by, window_columns, hot_groups
    ).withColumn("seq", col("seq").cast("int"))


def attach_event_balances(changes: DataFrame) -> DataFrame:
    """Add the balance before and after each change, in both currencies. Null amounts propagate."""
    balances = {}
    for prefix in ("", "c_"):
        balance_after = (
            col(f"{prefix}doc_total")
            - col(f"{prefix}void_total")
            + col(f"{prefix}used")
        )
        balances[f"{prefix}balance_before"] = balance_after - col(
            f"{prefix}change_amount"
        )
        balances[f"{prefix}balance_after"] = balance_after
    return changes.withColumns(balances)


def attach_cutoff_side(changes: DataFrame, as_of: DateOrColumn) -> DataFrame:
    """Add ``side``: ``FUTURE`` after the cutoff, ``PAST`` at or before it, and null for undated changes."""
    is_future = col("change_date") > as_timestamp(as_of)
    return changes.withColumn("side", when(is_future, FUTURE).when(~is_future, PAST))


def detect_hot_credits(tables: Tables) -> HotGroups:
    """Detect credit lines that may have too many changes for one task.

    The estimate assumes the worst-case fan-out, where every row of a line joins to every refund and cheque.
    """
    sources = (
        tables["credits"],
        tables["refunds"],
        get_credit_cheques(tables["check_headers"]),
    )
    credits, refunds, cheques = (df.select(LINE_KEY) for df in sources)
    usages = refunds.union(cheques).filter(
        all_not_null(*LINE_KEY) & (col("doc_no") != "")
    )
    combined = credits.withColumn("is_use", lit(False)).union(
        usages.withColumn("is_use", lit(True))
    )
    return HotGroups(
        combined, LINE_KEY, expr("count_if(NOT is_use) * (1D + count_if(is_use))")
    )


def credit_history(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the sequenced changes of every credit issued by the cutoff, with the balance before and after each."""
    hot_groups = detect_hot_credits(tables)
    events = build_credit_events(tables, as_of, bool(hot_groups))
    # With no hot keys, repartition once so the aggregation and the running totals share a shuffle.
    changes = attach_credit_running_total(
        aggregate_credit_changes(
            events if hot_groups else events.repartition(*CREDIT_KEY)
        ),
        hot_groups,
    )
    history = attach_cutoff_side(attach_event_balances(changes), as_of)
    return history.select(
        *CREDIT_KEY,
        "seq",
        *TOTAL_COLUMNS,
        "change_date",
        "side",
        *CHANGE_AMOUNT_COLUMNS,
        *BALANCE_COLUMNS,
    )


def rank_credit_events(
    history: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Keep dated changes and ``rank`` them by distance from the cutoff, per credit and ``side``."""
    return _rank_by_cutoff_distance(history.filter(all_not_null("side")), hot_groups)


def rank_changes_after_cutoff(
    history: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Return the changes after the cutoff, ranked earliest first."""
    return _rank_by_cutoff_distance(history.filter(col("side") == FUTURE), hot_groups)


def rank_changes_through_cutoff(
    history: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Return the changes at or before the cutoff, ranked latest first."""
    return _rank_by_cutoff_distance(history.filter(col("side") == PAST), hot_groups)


def attach_event_ranks(
    history: DataFrame, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Add ``future_rank`` and ``past_rank`` to all changes. Both are null if any credit key column is null."""
    ranks = {
        f"{side}_rank": when(
            (col("side") == side) & all_not_null(*CREDIT_KEY), col("rank")
        )
        for side in (FUTURE, PAST)
    }
    return _rank_by_cutoff_distance(history, hot_groups).withColumns(ranks).drop("rank")


def select_credit_row_as_of(history: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select the change that determines the balance at the cutoff, for each credit and ``per`` group.

    Prefer the first future change, then the last past change, then the first undated change with a non-zero
    ``balance_before``. Dated changes with a null in the credit key are excluded as unreliable. Spark keeps
    only the top row per group in each partition before the shuffle, so long histories do not cause skew.
    """
    is_dated = col("side").isNotNull()
    eligible = history.filter(
        when(is_dated, all_not_null(*CREDIT_KEY)).otherwise(col("balance_before") != 0)
    )
    priority = when(col("side") == FUTURE, 1).when(is_dated, 2).otherwise(3)
    window = Window.partitionBy(*CREDIT_KEY, *per).orderBy(
        priority, *_cutoff_distance_order()
    )
    return (
        eligible.withColumn("rank", row_number().over(window))
        .filter(col("rank") == 1)
        .drop("rank")
    )


def compute_credit_open_balance(selected_changes: DataFrame) -> DataFrame:
    """Derive ``balance``, rounded to cents, from the selected changes and keep credits with an unused balance."""
    raw_balance = when(col("side") == PAST, col("balance_after")).otherwise(
        col("balance_before")
    )
    open_credits = selected_changes.filter(F.round(raw_balance, 2) < 0)
    return open_credits.withColumns(
        {
            "picked_from": coalesce("side", lit(UNDATED)),
            "balance": round_to_cents(raw_balance),
        }
    )


def get_credit_balances(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the unused balance of each open credit at the cutoff, as a negative amount."""
    balances = compute_credit_open_balance(
        select_credit_row_as_of(credit_history(tables, as_of))
    )
    return balances.select(*CREDIT_KEY, "picked_from", "change_date", "balance")


def join_credit_documents(
    balances: DataFrame, documents: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Inner join negative document lines to open credits on invoice and line number, with each balance as ``oa``."""
    amounts = balances.select("invoice_no", "line_no", *per, col("balance").alias("oa"))
    return lookup(
        documents.filter(col("doc_total") < 0),
        amounts,
        ["invoice_no", "line_no"],
        "inner",
    )


def _select_change_columns(
    df: DataFrame, change_date: Column, amount: Column, c_amount: Column
) -> DataFrame:
    return df.select(
        *CREDIT_KEY,
        *TOTAL_COLUMNS,
        change_date.alias("change_date"),
        (amount * col("copies")).cast(MONEY_SUM_TYPE).alias("change_amount"),
        (c_amount * col("copies")).cast(MONEY_SUM_TYPE).alias("c_change_amount"),
    )


def _cutoff_distance_order() -> list[Column]:
    return [when(col("side") == PAST, col("change_date")).desc(), col("seq")]


def _rank_by_cutoff_distance(
    history: DataFrame, hot_groups: HotGroups | None
) -> DataFrame:
    return add_window_columns(
        history,
        [*CREDIT_KEY, "side"],
        _cutoff_distance_order(),
        {"rank": RowNumber()},
        hot_groups,
    )
