"""Test the aging report rules and the FIFO matching of credits against invoices."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from duebook import Rules
from duebook.plans.aging.offsets import offset_credits_fifo
from duebook.plans.aging.reports import aging_report
from duebook.settings import DEFAULT_AS_OF
from tests.comparison import assert_same_rows
from tests.ledgers import (
    at,
    credit,
    credit_use,
    days_before_cutoff,
    document,
    header,
    make_posting,
)

BUCKET_BY_AGE = {
    -1: None,
    0: "age_0_30",
    30: "age_0_30",
    31: "age_31_60",
    60: "age_31_60",
    61: "age_61_90",
    90: "age_61_90",
    91: "age_91_180",
    180: "age_91_180",
    181: "age_181_360",
    360: "age_181_360",
    361: "age_over_360",
}
ROW_COUNT_BY_INVOICE = {
    "owes 0.99": 0,
    "owes 1.00": 1,
    "a cent of credit": 1,
    "open by 0.004": 0,
    "unshipped": 0,
    "papers unknown": 1,
    "free of charge": 1,
    "void header": 0,
    "no header": 1,
    "two orders": 2,
    "affiliate": 0,
    "company 3": 1,
}


@pytest.fixture(scope="module")
def source(ledger):
    return ledger(
        ar_documents=[
            *(
                document(
                    f"age {age}", post_gl_date=days_before_cutoff(age).replace(hour=23)
                )
                for age in BUCKET_BY_AGE
            ),
            *map(
                document,
                [
                    "open by 0.004",
                    "unshipped",
                    "papers unknown",
                    "free of charge",
                    "void header",
                ],
            ),
            document(
                "two orders",
                parent_category="TK",
                parent_doc_no="T1",
                customer_name="Abacus",
            ),
            document(
                "no header",
                doc_status=5,
                sub_code=None,
                post_gl_date=None,
                doc_date=at("01-01"),
            ),
            document("owes 0.99", "0.99"),
            document("owes 1.00", 1),
            document("affiliate", customer_name="An Affiliate"),
            document("company 3", company_no=3, customer_name="Zulu"),
            credit("a cent of credit"),
        ],
        payments=[make_posting("open by 0.004", "99.996")],
        credits=[credit("a cent of credit")],
        check_headers=[credit_use("a cent of credit", "99.99", at("06-01"))],
        invoice_headers=[
            header("unshipped", house_airbill="  "),
            header("papers unknown", house_airbill=None),
            header("free of charge", house_airbill="", unit_prices=[0, None]),
            header("void header", doc_status=11),
            header("two orders"),
        ],
        invoice_orders=[
            {"doc_no": "two orders", "customer_po": po_number}
            for po_number in ("PO9", "PO10")
        ],
        customer_search=[
            {
                "acct_no": "A1",
                "sub_code": "S0",
                "sales_region": "North",
                "party_type": "B",
            },
            {
                "acct_no": "A1",
                "sub_code": "S0",
                "sales_region": "South",
                "party_type": "V",
            },
        ],
        order_documents=[
            {
                "doc_no": "T1",
                "doc_category": "TK",
                "parent_category": "SO",
                "parent_doc_no": "T1",
            },
            {"doc_no": "T1", "doc_category": "SO", "sales_order_no": " SO-7 "},
        ],
    )


@pytest.fixture(scope="module")
def report(spark, source):
    files = sorted(aging_report(spark, source, table="aging_cases").inputFiles())
    return [row for file in files for row in pq.read_table(file).to_pylist()]


@pytest.mark.parametrize("age", BUCKET_BY_AGE)
def test_bucket_boundaries_are_inclusive(report, age):
    (row,) = (row for row in report if row["invoice_no"] == f"age {age}")
    nonzero_buckets = {
        column: amount
        for column, amount in row.items()
        if column.startswith("age_") and amount != 0
    }
    assert nonzero_buckets == ({BUCKET_BY_AGE[age]: 100} if BUCKET_BY_AGE[age] else {})


@pytest.mark.parametrize("number", ROW_COUNT_BY_INVOICE)
def test_row_count_per_invoice(report, number):
    assert (
        sum(row["invoice_no"] == number for row in report)
        == ROW_COUNT_BY_INVOICE[number]
    )


def test_detail_columns(report):
    columns = ("as_of", "status", "customer_key", "sales_region", "sales_order_no")
    details = {
        row["invoice_no"]: tuple(row[column] for column in columns) for row in report
    }
    assert details["two orders"] == (
        DEFAULT_AS_OF,
        "Invoice(A/R)",
        "S0A1",
        "North",
        "SO-7",
    )
    assert details["no header"] == (DEFAULT_AS_OF, "5", "A1", None, None)


def test_report_is_written_sorted_by_customer_and_date(report):
    sort_keys = [(row["customer_name"], row["doc_date"]) for row in report]
    assert sort_keys == sorted(sort_keys)


def test_custom_buckets_and_single_po_per_invoice(spark, source):
    result_df = aging_report(
        spark, source, rules=Rules(age_edges=(60,)), single_po=True, table="aging_cases"
    )
    rows = result_df.collect()
    assert [column for column in result_df.columns if column.startswith("age_")] == [
        "age_0_60",
        "age_over_60",
    ]
    assert set(Counter(row.invoice_no for row in rows).values()) == {1}
    assert sum(row.age_over_60 for row in rows) == 700


def test_fifo_offsets_match_sequential_allocation(spark):
    rng = random.Random(5)
    doc_dates = [at("01-01"), at("02-01"), at("03-01")]
    documents = [
        (
            1,
            f"A{rng.randrange(12)}",
            f"D{index:03}",
            Decimal(rng.randint(-4, 4) * 5),
            rng.choice(doc_dates),
        )
        for index in range(150)
    ]
    queues = defaultdict(lambda: ([], []))
    for company, account, doc_no, amount, _ in sorted(
        documents, key=lambda row: (row[4], row[2])
    ):
        if amount:
            queues[company, account][amount > 0].append([doc_no, abs(amount)])
    expected = []
    for account, (credits, debts) in queues.items():
        while credits and debts:
            applied = min(credits[0][1], debts[0][1])
            credits[0][1] -= applied
            debts[0][1] -= applied
            expected.append(
                (
                    *account,
                    credits[0][0],
                    debts[0][0],
                    applied,
                    credits[0][1],
                    debts[0][1],
                )
            )
            credits, debts = (
                [entry for entry in queue if entry[1]] for queue in (credits, debts)
            )
    schema = "company_no int, acct_no string, doc_no string, oa decimal(38,2), doc_date timestamp_ntz"
    assert_same_rows(
        offset_credits_fifo(spark.createDataFrame(documents, schema)).collect(),
        expected,
    )
