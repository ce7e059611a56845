"""Test credit balances against hand-calculated cases and against a simple sum on clean data."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from duebook import Ledger
from duebook.operators import credits
from duebook.plans.aging.reports import credit_balances
from duebook.settings import DEFAULT_AS_OF
from tests.ledgers import at, credit, credit_use

EXPECTED = {
    "used up later": ("future", -70),
    "partly used": ("past", -50),
    "used up": None,
    "never touched": ("undated", -100),
    "undated use": ("undated", -100),
    "partly void": ("past", -75),
    "a cent left": ("past", Decimal("-0.01")),
    "under half a cent left": None,
    "unknown void share": None,
    "unknown future refund": None,
    "no printed number": None,
    "listed twice": ("past", -40),
}


@pytest.fixture(scope="module")
def balances(spark, ledger):
    default_doc_nos = [
        "used up later",
        "partly used",
        "used up",
        "a cent left",
        "under half a cent left",
    ]
    source = ledger(
        credits=[
            *map(
                credit,
                [
                    *default_doc_nos,
                    "unknown future refund",
                    "listed twice",
                    "listed twice",
                ],
            ),
            credit("never touched", updated_at=None),
            credit("undated use", updated_at=None),
            credit("partly void", void_total=-25),
            credit("unknown void share", void_total=None),
            credit("no printed number", invoice_no=None),
        ],
        check_headers=[
            *(
                credit_use(n, 30, at("06-01"))
                for n in ("used up later", "partly used", "unknown void share")
            ),
            *(
                credit_use(n, 30, at("06-01"))
                for n in ("unknown future refund", "no printed number", "listed twice")
            ),
            credit_use("used up later", 70, at("07-10")),
            credit_use("partly used", 20, at("06-30 12:00")),
            credit_use("used up", 100, at("06-01")),
            credit_use("undated use", 40, None),
            credit_use("a cent left", "99.99", at("06-01")),
            credit_use("under half a cent left", "99.996", at("06-01")),
        ],
        refunds=[
            credit(
                "unknown future refund",
                ledger="AP",
                doc_total=None,
                doc_date=at("07-10"),
            )
        ],
    )
    return {
        row.doc_no: (row.picked_from, row.balance)
        for row in credit_balances(spark, source).collect()
    }


@pytest.mark.parametrize("number", EXPECTED)
def test_balance_matches_expected(balances, number):
    assert balances.get(number) == EXPECTED[number]


def test_clean_credit_balance_equals_total_plus_changes_to_date(spark, ledger):
    rng = random.Random(3)
    credit_rows = [credit(f"C{i}", void_total=rng.choice([0, -20])) for i in range(200)]
    expected = {
        row["doc_no"]: row["doc_total"] - row["void_total"] for row in credit_rows
    }
    applications, refunds = [], []
    for doc_no in rng.choices(list(expected), k=600):
        amount = rng.randint(-10, 60)
        change_date = DEFAULT_AS_OF + timedelta(days=rng.randint(-4, 2))
        expected[doc_no] += amount if change_date <= DEFAULT_AS_OF else 0
        if rng.random() < 0.5:
            applications.append(credit_use(doc_no, amount, change_date))
        else:
            refunds.append(
                credit(doc_no, ledger="AP", doc_total=amount, doc_date=change_date)
            )
    actual = credit_balances(
        spark, ledger(credits=credit_rows, check_headers=applications, refunds=refunds)
    ).collect()
    assert {row.doc_no: row.balance for row in actual} == {
        key: bal for key, bal in expected.items() if bal < 0
    }


def test_credit_versions_do_not_fan_out_across_change_dates(spark, ledger):
    timestamps = [at("05-02") + timedelta(minutes=offset) for offset in range(2000)]
    source = ledger(
        credits=[credit("C1", updated_at=ts) for ts in timestamps],
        check_headers=[credit_use("C1", 1, ts) for ts in timestamps],
        refunds=[
            credit("C1", ledger="AP", doc_date=ts, doc_total=2) for ts in timestamps
        ],
    )
    assert (
        credits.build_credit_events(Ledger(spark, source), DEFAULT_AS_OF).count()
        == 4000
    )
    history = (
        credits.credit_history(Ledger(spark, source), DEFAULT_AS_OF)
        .orderBy("seq")
        .collect()
    )
    assert [(row.change_date, row.change_amount) for row in history] == [
        (ts, 2000 * 3) for ts in timestamps
    ]
