"""Tests for the overdue invoice rules, with one invoice per rule and hand-calculated expected values."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from duebook import Ledger, Rules
from duebook.definitions import get_sql_definition
from duebook.operators import joins, overdue, timeline
from duebook.plans.aging.reports import open_items
from duebook.plans.overdue import reports
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.file_columns import MissingColumnsError
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.ledgers import at, cheque, document, header, make_posting

DOCUMENTS = [
    *map(
        document,
        [
            "plain",
            "part paid",
            "paid at cut-off",
            "paid a second late",
            "owes 0.99",
            "owes 1.00",
        ],
    ),
    *map(
        document,
        [
            "other status",
            "two lines",
            "two headers",
            "void elsewhere",
            "supplier cheque",
        ],
    ),
    document("two lines", line_no="2"),
    document("void elsewhere", line_no="2", doc_status=11, inv_date=at("08-01")),
    document("due today", due_date=at("06-30")),
    document("due last night", due_date=at("06-29 23:59")),
    document("voided later", doc_status=11, updated_at=at("07-15")),
    document("company 3", company_no=3),
    document("no name", customer_name=None),
    document("affiliate", customer_name="Acme AFFILIATE"),
    document("state 2", currency_state=2),
    document("half a cent", "100.005"),
    document(" padded  "),
    document(None, doc_status=11),
]
PAID_AMOUNTS = {
    "part paid": 40,
    "owes 0.99": "99.01",
    "owes 1.00": 99,
    "two lines": 30,
    "padded": 10,
}

# Invoice number -> (open balance, converted open amount) for each expected row.
EXPECTED = {
    "plain": [(100, 100)],
    "part paid": [(60, 60)],
    "paid at cut-off": [],
    "paid a second late": [(100, 100)],
    "owes 0.99": [],
    "owes 1.00": [(1, 1)],
    "other status": [(100, 60)],
    "two lines": [(70, 40), (70, 40)],
    "two headers": [(100, 75), (100, 75)],
    "void elsewhere": [],
    "supplier cheque": [(100, 100)],
    "due today": [],
    "due last night": [(100, 100)],
    "voided later": [],
    "company 3": [],
    "no name": [],
    "affiliate": [],
    "state 2": [],
    "half a cent": [(Decimal("100.01"), Decimal("100.01"))],
    "padded": [(90, 90)],
}


@pytest.fixture(scope="module")
def source(ledger):
    payment_times = {
        "paid at cut-off": at("06-30 12:00"),
        "paid a second late": at("06-30 12:00:01"),
    }
    return ledger(
        ar_documents=DOCUMENTS,
        invoice_headers=[
            *map(header, EXPECTED),
            header("namesake", invoice_no="two headers"),
        ],
        payments=[
            *(make_posting(doc_no, amount) for doc_no, amount in PAID_AMOUNTS.items()),
            *(
                make_posting(doc_no, 100, period_date=paid_at)
                for doc_no, paid_at in payment_times.items()
            ),
            make_posting("other status", 40, doc_status=13),
        ],
        check_lines=[
            *(cheque(doc_no, amount) for doc_no, amount in PAID_AMOUNTS.items()),
            *(
                cheque(doc_no, 100, applied_at=paid_at)
                for doc_no, paid_at in payment_times.items()
            ),
            cheque("other status", 40),
            cheque("namesake", 25),
            cheque("supplier cheque", 100, doc_type="AP"),
        ],
        invoice_orders=[
            {"doc_no": "plain", "customer_po": po} for po in ("PO10", " PO9 ", None)
        ],
    )


@pytest.fixture(scope="module")
def listed(spark, source):
    rows_by_invoice = defaultdict(list)
    invoices_df = overdue.overdue_invoices(Ledger(spark, source), DEFAULT_AS_OF)
    for row in overdue.days_overdue(invoices_df, DEFAULT_AS_OF).collect():
        rows_by_invoice[row.invoice_no].append(row)
    return rows_by_invoice


@pytest.mark.parametrize("number", EXPECTED)
def test_open_amounts(listed, number):
    assert [(row.open_balance, row.c_oa) for row in listed[number]] == EXPECTED[number]


def test_days_overdue_counts_calendar_days(listed):
    assert [
        listed[invoice_no][0].days_overdue for invoice_no in ("plain", "due last night")
    ] == [30, 1]


def test_customer_po_is_lexicographic_max(listed):
    assert [
        listed[invoice_no][0].customer_po for invoice_no in ("plain", "part paid")
    ] == ["PO9", None]


def test_rules_and_cutoff_are_configurable(spark, source):
    rules = Rules(
        excluded_companies=(),
        affiliate_patterns=("100%",),
        minimum_open_amount=Decimal(100),
    )
    report_df = reports.overdue_invoices(spark, source, as_of=at("07-01"), rules=rules)
    actual = {row.invoice_no for row in report_df.collect()}
    assert actual == {
        "plain",
        "supplier cheque",
        "due today",
        "due last night",
        "company 3",
        "affiliate",
        "half a cent",
    }


def test_report_is_sorted_across_output_files(spark, configure, rough, out):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = sorted(reports.overdue_invoices(spark, rough, out=out).inputFiles())
    keys = [
        (row["customer_name"], row["due_date"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize("most_broadcast", [0, joins.MOST_BROADCAST_ROWS])
def test_lookup_includes_open_invoices_excluded_from_reminders(
    spark, source, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", most_broadcast)
    expected = ["due today", "affiliate", "no name", "owes 0.99", "voided later"]
    requested = [
        *expected,
        *expected,
        "company 3",
        "paid at cut-off",
        *(f"unknown {n}" for n in range(5000)),
    ]
    actual = reports.invoice_lookup(spark, source, invoice_nos=requested).collect()
    assert sorted(row.invoice_no for row in actual) == sorted(expected)


@pytest.mark.parametrize(
    "condition", ["acct_no = 'A0'", "company_no = 2", "customer_name LIKE 'Q%'"]
)
def test_filter_pushdown_matches_filtering_the_result(spark, rough, condition):
    filtered_df = overdue.overdue_invoices(
        Ledger(spark, rough), DEFAULT_AS_OF, only=expr(condition)
    )
    assert (
        assert_matches_sql(
            filtered_df,
            rough,
            f"FROM ({get_sql_definition('overdue_invoices')}) WHERE {condition}",
        )
        > 0
    )


def test_batched_cutoffs_match_individual_cutoffs(spark, rough):
    tables = Ledger(spark, rough)
    cutoffs = [at("06-30 12:00:01"), at("03-09 02:30"), at("06-30 11:59:59")]
    actual = timeline.get_overdue_by_cutoff(tables, cutoffs).collect()
    expected = [
        (cutoff, *row)
        for cutoff in cutoffs
        for row in overdue.overdue_invoices(tables, cutoff).collect()
    ]
    assert_same_rows(actual, expected)


def test_out_of_range_negative_amount_is_dropped_without_overflow(spark, ledger):
    source = ledger(
        ar_documents=[*[document("copied")] * 2000, document("plain")],
        invoice_headers=[header("copied")],
        check_lines=[cheque("copied", 10**14)],
    )
    for job in (reports.overdue_invoices, open_items):
        assert [row.invoice_no for row in job(spark, source).collect()] == ["plain"]


def test_view_columns_are_resolved_by_priority_not_position(spark):
    rows = [
        ("x", "N2", "B", 5, at("02-01")),
        ("y", "N1", "B", 5, at("01-01")),
        ("z", "N3", "A", 0, at("01-01")),
    ]
    view_df = spark.createDataFrame(
        rows, ["inv_no", "InvoiceNo.", "Customer Name", "BalanceAmount", "DueDate"]
    )
    view_df.createOrReplaceTempView("legacy_balances")
    result_df = reports.overdue_from_view(spark, "legacy_balances")
    assert result_df.columns == ["customer_name", "invoice_no", "balance", "due_date"]
    assert [row.invoice_no for row in result_df.collect()] == ["N1", "N2"]
    with pytest.raises(MissingColumnsError, match="balance"):
        overdue.select_overdue_from_view(view_df.drop("BalanceAmount"))


def test_customer_summary_falls_back_to_base_amount(spark):
    rows = [
        ("A", "N1", at("01-01"), 2.5),
        ("A", None, at("02-01"), 1.0),
        (None, "N2", at("01-01"), 9.0),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_name string, invoice_no string, due_date timestamp_ntz, oa double",
    )
    assert overdue.customer_summary(df).collect() == [
        ("A", Decimal("3.50"), 1, at("01-01"))
    ]
    assert overdue.customer_summary(df.drop("oa")).isEmpty()
