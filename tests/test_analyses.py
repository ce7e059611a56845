"""Test the analyses against hand-computed results on small ledgers, and check invariants across them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import Row

from duebook.plans.aging import controls, summaries
from duebook.plans.collection import accounts, losses, months
from duebook.plans.ledger import quality
from duebook.plans.overdue.reports import top_debtors
from duebook.plans.reminders import audits, logs
from tests.comparison import assert_same_rows
from tests.ledgers import (
    at,
    cheque,
    credit_use,
    document,
    header,
    make_log_row,
    make_posting,
)


def day(text: str) -> date:
    return at(text).date()


def sum_by(rows: Iterable[Row], value_column: str, *keys: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[tuple(row[key] for key in keys)] += row[value_column]
    return dict(totals)


@pytest.fixture(scope="module")
def billed(ledger) -> str:
    """Build a ledger with three valid invoices dated 1 May and due on 31 May.

    D1 (100) is settled early, D2 (300) is settled late and then partly reversed, and D3 (600) is open.
    """
    return ledger(
        ar_documents=[
            document("D1"),
            *(
                document("D2", total, line_no=line)
                for total, line in [(200, "1"), (150, "1"), (100, "2")]
            ),
            document("D3", 600),
            *(
                document("void"),
                document("void", doc_status=11),
                document("tiny", "0.99"),
            ),
        ],
        check_lines=[
            cheque("D1", "99.01", applied_at=at("05-21 23:59")),
            *[cheque("D2", 150, applied_at=at("06-05"))] * 2,
            cheque("D2", -50, applied_at=at("06-10")),
            *(cheque("D3", 600, doc_type="AP"), cheque("D3", 600, applied_at=None)),
        ],
    )


def test_invoice_settlements(spark, billed):
    common_fields = ("A1", 1, day("05-01"), day("05-31"))
    expected = [
        ("D1", *common_fields, 100, Decimal("99.01"), day("05-21"), -10),
        ("D2", *common_fields, 300, 250, day("06-05"), 5),
        ("D3", *common_fields, 600, 0, None, None),
    ]
    assert_same_rows(accounts.invoice_settlements(spark, billed).collect(), expected)


def test_account_ledger(spark, billed):
    entries = accounts.account_ledger(spark, billed).orderBy("entry_no").collect()
    assert [
        f"{e.entry_no} {e.entry_type} {e.doc_no} {e.amount:.2f} {e.balance:.2f}"
        for e in entries
    ] == [
        "1 invoice D1 100.00 100.00",
        "2 invoice D2 300.00 400.00",
        "3 invoice D3 600.00 1000.00",
        "4 receipt D1 -99.01 900.99",
        "5 receipt D2 -300.00 600.99",
        "6 receipt D2 50.00 650.99",
    ]


def test_payment_behaviour(spark, billed):
    weighted_days_late = (100 * -10 + 300 * 5 + 600 * 30) / 1000
    assert_same_rows(
        accounts.payment_behaviour(spark, billed).collect(),
        [("A1", 3, 1, 2, 5, weighted_days_late, 2 / 3, None)],
    )


def test_days_sales_outstanding(spark, billed):
    *inactive_months, may, june = (
        months.days_sales_outstanding(spark, billed).orderBy("month_start").collect()
    )
    assert [row[2:] for row in inactive_months] == [(0, 0, 0, None)] * 22
    assert_same_rows(
        [may[1:], june[1:]],
        [
            (
                day("05-01"),
                1000,
                Decimal("99.01"),
                Decimal("900.99"),
                900.99 * 92 / 1000,
            ),
            (day("06-01"), 0, 250, Decimal("650.99"), 650.99 * 91 / 1000),
        ],
    )


def test_collection_cohorts(spark, billed):
    expected = [
        (0, 3, 1000, Decimal("99.01"), 1, 0.09901),
        (1, 3, 1000, Decimal("349.01"), 2, 0.34901),
    ]
    assert_same_rows(
        months.collection_cohorts(spark, billed).collect(),
        [(1, day("05-01"), *row) for row in expected],
    )


def test_aging_roll_rates(spark, billed):
    expected = [
        (day("05-31"), "0_30", "31_60", 1, 600, 0.5),
        (day("05-31"), "0_30", "settled", 1, 300, 0.5),
    ]
    assert_same_rows(losses.aging_roll_rates(spark, billed).collect(), expected)


def test_expected_credit_loss(spark, ledger):
    old_invoices = [
        document(doc_no, inv_date=datetime(2024, 1, 15)) for doc_no in ("paid", "lost")
    ]
    source = ledger(
        ar_documents=[*old_invoices, document("new", 80, inv_date=at("06-10"))],
        check_lines=[
            cheque("paid", 100, applied_at=datetime(2024, 2, 10)),
            cheque("new", 20, applied_at=at("06-30")),
        ],
    )
    full_loss_rows = [
        (state, 1.0, 0, 0, 0.0) for state in ("31_60", "61_90", "91_180", "181_360")
    ]
    expected = [
        ("0_30", 0.5, 1, 60, 30.0),
        *full_loss_rows,
        ("over_360", 1.0, 1, 100, 100.0),
    ]
    assert_same_rows(losses.expected_credit_loss(spark, source).collect(), expected)


def test_collection_invariants(spark, rough):
    settlements = (
        accounts.invoice_settlements(spark, rough)
        .selectExpr("acct_no", "amount - paid AS owed")
        .collect()
    )
    entries = accounts.account_ledger(spark, rough).orderBy("entry_no").collect()
    assert {(entry.acct_no,): entry.balance for entry in entries} == sum_by(
        settlements, "owed", "acct_no"
    )
    for previous, current in pairwise(
        sorted(months.days_sales_outstanding(spark, rough).collect())
    ):
        if previous.company_no == current.company_no:
            assert (
                current.closing_balance
                == previous.closing_balance + current.billed - current.collected
            )
    rate_totals = sum_by(
        losses.aging_roll_rates(spark, rough).collect(),
        "roll_rate",
        "month_end",
        "from_state",
    )
    assert list(rate_totals.values()) == pytest.approx([1] * len(rate_totals))


@pytest.fixture(scope="module")
def owed(ledger) -> str:
    """Build a ledger with open invoices in two companies.

    In company 1, Acme owes 60 and 1, and Bolt owes 39 on an older invoice. In company 2, Acme and Bolt owe 5 each.
    """
    bolt_fields = {"customer_name": "Bolt", "acct_no": "A2"}
    customer_row = {"acct_no": "A1", "sub_code": "S0", "party_type": "C"}
    return ledger(
        ar_documents=[
            *(
                document("D1", 60),
                document("D2", 1),
                document("D3", 39, post_gl_date=at("04-30"), **bolt_fields),
            ),
            *(
                document("D4", 5, company_no=2),
                document("D5", 5, company_no=2, **bolt_fields),
            ),
        ],
        customer_search=[
            customer_row | {"sales_region": region} for region in ("West", "East")
        ],
    )


def test_aging_rollup(spark, owed):
    rows = summaries.aging_rollup(spark, owed).collect()
    regions = [
        (1, "East", 2, 61, 0),
        (1, None, 1, 39, 39),
        (2, "East", 1, 5, 0),
        (2, None, 1, 5, 0),
    ]
    expected = [
        (0, None, None, 5, 110, 39),
        (1, 1, None, 3, 100, 39),
        (1, 2, None, 2, 10, 0),
    ]
    expected += [(level, *region) for level in (2, 3) for region in regions]
    assert_same_rows(
        [(*row[:3], row.item_count, row.oa, row.age_61_90) for row in rows], expected
    )
    assert sum_by(rows, "age_31_60", "detail_level") == {
        (level,): 71 for level in range(4)
    }


def test_balance_confirmation_sample(spark, owed, rough):
    # Company 1's sampling points are the odd numbers up to 99; 61 is exactly the second document's upper bound.
    expected = [(1, "D1", 60, 100, 30), (1, "D2", 1, 100, 1), (1, "D3", 39, 100, 19)]
    expected += [(2, "D4", 5, 10, 25), (2, "D5", 5, 10, 25)]
    assert_same_rows(
        controls.balance_confirmation_sample(spark, owed).collect(), expected
    )
    sampled_rows = controls.balance_confirmation_sample(spark, rough).collect()
    assert set(sum_by(sampled_rows, "hits", "company_no").values()) == {50}


def test_top_debtors(spark, owed):
    expected = [(1, 1, "Acme", 61, 2, 0.61, 0.61), (1, 2, "Bolt", 39, 1, 0.39, 1.0)]
    expected += [(2, 1, "Acme", 5, 1, 0.5, 0.5), (2, 2, "Bolt", 5, 1, 0.5, 1.0)]
    assert_same_rows(top_debtors(spark, owed).collect(), expected)


def test_currency_revaluation(spark, ledger):
    eur_invoices = [
        ("D1", 100, 150, "05-01"),
        ("D2", 10, 30, "06-02 08:00"),
        ("D3", 30, 50, "06-02 17:00"),
    ]
    lines = [
        document(
            doc_no,
            total,
            c_doc_total=foreign_total,
            doc_date=at(doc_date),
            currency="EUR",
            currency_state=1,
        )
        for doc_no, total, foreign_total, doc_date in eur_invoices
    ]
    actual = summaries.currency_revaluation(
        spark, ledger(ar_documents=[*lines, document("base")])
    ).collect()
    assert_same_rows(actual, [(1, "EUR", 3, 230, 140, day("06-02"), 2.0, 115.0)])


def test_run_summaries_and_next_run_labels(spark, ledger):
    first_label = "2025-06-30 (dry-run 1)"
    third_label = "2025-06-30 (dry-run 3)"
    source = ledger(
        reminder_log=[
            *[
                make_log_row(
                    first_label,
                    "DRY_RUN",
                    at("06-30 08:00"),
                    customer_name="Quorvanth Airways",
                    invoice_count=4,
                )
            ]
            * 2,
            make_log_row(
                first_label,
                "SKIPPED_NO_EMAIL",
                at("06-30 08:01"),
                customer_name="Belmizar Rotors",
                company_no=2,
            ),
            make_log_row(
                first_label,
                "FAILED",
                at("06-30 08:02"),
                customer_name="Belmizar Rotors",
                trial="Y",
            ),
            make_log_row(third_label, "success", at("06-30 09:00"), customer_name=None),
        ]
    )
    expected_runs = [
        (first_label, 3, 1, 1, 1, 6, 300, at("06-30 08:00"), at("06-30 08:02"))
    ]
    expected_runs += [
        (third_label, 1, 0, 0, 0, 1, 100, at("06-30 09:00"), at("06-30 09:00"))
    ]
    assert_same_rows(logs.run_summary(spark, source).collect(), expected_runs)
    expected_trials = [
        (first_label, 4, 2, 5, 1, 0, 1, 2),
        (third_label, 4, 0, 0, 0, 0, 0, 4),
    ]
    assert_same_rows(logs.trial_summary(spark, source).collect(), expected_trials)
    next_run_numbers = {"dry-run": 2} | dict.fromkeys(
        ["test", "trial-safe", "trial", "prod", "run"], 1
    )
    expected_labels = [
        (day("06-30"), mode, number, f"2025-06-30 ({mode} {number})")
        for mode, number in next_run_numbers.items()
    ]
    assert_same_rows(logs.next_run_labels(spark, source).collect(), expected_labels)


def test_repeat_reminder_audit(spark, ledger):
    def make_sent_row(run: str, to_list: str, **overrides: object) -> dict:
        return make_log_row(
            f"2025-06-23 ({run})", "SUCCESS", at("06-23"), to_list=to_list, **overrides
        )

    log = [
        *[make_sent_row("prod 1", "a@example.org, A@example.org")] * 2,
        make_sent_row("prod 2", "A@EXAMPLE.ORG"),
    ]
    log += [
        make_sent_row("trial 1", "b@example.org,a@example.org", company_no=2),
        make_sent_row("test 1", "b@example.org"),
    ]
    actual = audits.repeat_reminder_audit(spark, ledger(reminder_log=log)).collect()
    assert actual == [("a@example.org", day("06-23"), 3, 2, 1)]


def test_reminder_streaks_and_effectiveness(spark, ledger):
    mondays = ["05-05", "05-12", "05-26", "06-02", "06-09", "06-16"]
    log = [
        make_log_row(
            "x (prod 1)", "SUCCESS" if monday < "05-20" else "FAILED", at(monday)
        )
        for monday in mondays[:4]
    ]
    log += [
        make_log_row("x (prod 2)", "FAILED", at("05-12"), total_amount=250),
        make_log_row("x (prod 1)", "FAILED", at("06-16")),
    ]
    log += [make_log_row("x (prod 1)", "SUCCESS", at("06-09"), customer_name="Bolt")]
    receipts = [
        cheque("D1", amount, applied_at=at(paid_on))
        for amount, paid_on in [(1, "05-05"), (2, "05-12"), (-4, "05-13")]
    ]
    source = ledger(
        reminder_log=log, ar_documents=[document("D1")] * 2, check_lines=receipts
    )

    assert audits.reminder_streaks(spark, source).collect() == [
        ("Acme", 1, day("05-05"), day("06-02"), 4, 2, 250)
    ]
    outcomes = ["reached", "not_reached", "not_reached", "reached", "not_reached"]
    unpaid_rows = [
        (day(monday), outcome, 1, 0, 0, 0.0)
        for monday, outcome in zip(mondays[1:], outcomes, strict=True)
    ]
    expected = [(day("05-05"), "reached", 1, 1, 2, 1.0), *unpaid_rows]
    assert_same_rows(audits.reminder_effectiveness(spark, source).collect(), expected)


@pytest.fixture(scope="module")
def faulty(ledger) -> str:
    """Build a ledger with data quality issues.

    D1 and D2 share an invoice number. D1 has four receipts, two with the same timestamp. D3 and D9 are orphaned keys.
    """
    receipt_times = ["06-01", "06-01", "06-08", "06-15 00:00:01"]
    return ledger(
        ar_documents=[
            document("D1", parent_category="TK", parent_doc_no="T1"),
            document("D2", acct_no=""),
        ],
        invoice_headers=[header("D1"), header("D2", invoice_no=" D1", company_no=2)],
        check_lines=[
            *(
                cheque("D1", 10, applied_at=at(timestamp))
                for timestamp in receipt_times
            ),
            cheque(" D3", 7),
        ],
        payments=[
            make_posting(
                "D1", "39.99", period_date=at("05-31"), entered_at=at("06-03")
            ),
            make_posting(
                "D9", 5, period_date=at("05-02"), entered_at=at("05-31 23:59")
            ),
            make_posting("D9", 8, doc_status=11),
        ],
        check_headers=[credit_use("C1", 1, None), credit_use("", 1, None)],
    )


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (
            quality.ledger_orphans,
            [
                *[("payment", "D9", 2), ("cheque", "D3", 1), ("header", "D2", 1)],
                *[("credit", "C1", 1), ("ticket", "T1", 1), ("account", "A1", 1)],
            ],
        ),
        (quality.reused_invoice_numbers, [("D1", 2, "D1,D2", 2, 40)]),
        (
            quality.balance_reconciliation,
            [
                ("D1", Decimal("39.99"), 40, Decimal("-0.01"), "amounts_differ"),
                *[("D3", 0, 7, -7, "no_posting"), ("D9", 5, 0, 5, "no_cheque")],
            ],
        ),
        (
            quality.duplicate_receipts,
            [
                ("D1", 10, 2, at("06-01"), at("06-01"), "posted_twice"),
                ("D1", 10, 3, at("06-08"), at("06-01"), "paid_twice"),
            ],
        ),
        (
            quality.late_posting_restatement,
            [(day("05-01"), 2, 1, 5, Decimal("39.99"), Decimal("44.99"), 3)],
        ),
    ],
)
def test_ledger_quality_checks(spark, faulty, check, expected):
    assert_same_rows(check(spark, faulty).collect(), expected)
