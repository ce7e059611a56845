"""Test that sketches stay within their error bounds and models beat a constant baseline on held-out invoices."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from duebook.functions.dates import month_start
from duebook.plans.collection.accounts import approx_days_late_quantiles
from duebook.plans.customers.sketches import (
    approx_billed_accounts,
    approx_heavy_accounts,
)
from duebook.plans.models.cash import cash_collection_forecast
from duebook.plans.models.lateness import late_payment_risk, settlement_delay_estimate
from duebook.plans.models.segments import payer_segments, segment_accounts
from tests.comparison import assert_same_rows, query_sql_definition
from tests.ledgers import at, cheque, document

MARCH = date(2025, 3, 1)
TODAY = date(2025, 6, 30)


@pytest.fixture(scope="module")
def source(sample):
    return sample("sf0.1")


@pytest.fixture(scope="module")
def invoices(source):
    return query_sql_definition(source, "invoice_settlements")


@pytest.fixture(scope="module")
def new_invoices(invoices):
    return {
        row["doc_no"]: row
        for row in invoices
        if MARCH <= row["inv_day"] <= date(2025, 5, 31)
    }


def is_bad(invoice: dict) -> bool:
    return invoice["days_late"] is None or invoice["days_late"] > 30


def test_approx_billed_accounts_within_error_bounds(spark, source):
    billed = defaultdict(list)
    for row in query_sql_definition(source, "trimmed_documents"):
        if (
            row["doc_category"] == "IV"
            and row["acct_no"]
            and row["inv_date"]
            and row["company_no"] is not None
        ):
            billed[row["company_no"], month_start(row["inv_date"])].append(
                row["acct_no"]
            )
    estimates = approx_billed_accounts(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(accounts)) for key, accounts in billed.items()],
    )
    for company, month, _, *counts in estimates:
        for months, estimate in zip((1, 12), counts, strict=True):
            exact = len(
                {
                    account
                    for lag in range(months)
                    for account in billed[company, month_start(month, -lag)]
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_heavy_accounts_returns_only_heavy_hitters(spark, ledger):
    accounts = (
        [f"light {i}" for i in range(4980)]
        + ["heavy"] * 10
        + [" heavy "]
        + ["middling"] * 9
    )
    source = ledger(
        ar_documents=[
            {"acct_no": account} for account in [*reversed(accounts), "", None]
        ]
    )
    assert approx_heavy_accounts(spark, source).collect() == [("heavy", 11, 5000)]


def test_approx_quantiles_within_rank_error_bounds(spark, source, invoices):
    delays = defaultdict(list)
    for row in sorted(
        (row for row in invoices if row["days_late"] is not None),
        key=lambda row: row["days_late"],
    ):
        quarter = month_start(row["due_day"], -((row["due_day"].month - 1) % 3))
        delays[row["company_no"], quarter].append(row["days_late"])
    estimates = approx_days_late_quantiles(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(days)) for key, days in delays.items()],
    )
    for company, quarter, count, *quantiles in estimates:
        days = delays[company, quarter]
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in days
            assert bisect_right(days, value) >= (probability - 0.005) * count
            assert bisect_left(days, value) <= (probability + 0.005) * count


def test_risk_model_meets_auc_and_brier_thresholds_on_holdout(
    spark, source, invoices, new_invoices
):
    scored = late_payment_risk(spark, source).collect()
    assert_same_rows(
        [(row.doc_no, row.is_bad) for row in scored],
        [(n, is_bad(r)) for n, r in new_invoices.items()],
    )
    risk = np.array([row.risk for row in scored])
    labels = np.array([row.is_bad for row in scored])
    neg_scores = np.sort(risk[~labels])
    ranks = (
        np.searchsorted(neg_scores, risk[labels], "left")
        + np.searchsorted(neg_scores, risk[labels], "right")
    ) / 2
    train_labels = [
        is_bad(row)
        for row in invoices
        if row["inv_day"] < MARCH > row["due_day"] + timedelta(days=30)
    ]
    assert 0 <= risk.min() <= risk.max() <= 1
    assert ranks.mean() / len(neg_scores) >= 0.72
    assert np.mean((risk - labels) ** 2) <= 0.85 * np.mean(
        (np.mean(train_labels) - labels) ** 2
    )


def test_delay_estimate_beats_median_baseline(spark, source, invoices, new_invoices):
    scored = settlement_delay_estimate(spark, source).collect()
    assert sorted(row.doc_no for row in scored) == sorted(new_invoices)
    assert np.isfinite([row.predicted_days_late for row in scored]).all()
    predicted, actual = np.array(
        [row[3:] for row in scored if row.days_late is not None]
    ).T
    median = np.median(
        [
            row["days_late"]
            for row in invoices
            if row["settled_day"] and row["settled_day"] < MARCH
        ]
    )
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()


def test_cash_forecast_is_close_to_actual_receipts(spark, source, invoices):
    balances = {
        row["doc_no"]: row["amount"] for row in invoices if row["inv_day"] < TODAY
    }
    company_by_doc = {row["doc_no"]: row["company_no"] for row in invoices}
    receipts = [
        row
        for row in query_sql_definition(source, "invoice_receipts")
        if row["doc_no"] in balances
    ]
    for row in receipts:
        balances[row["doc_no"]] -= row["amount"] if row["applied_day"] < TODAY else 0
    unpaid, collected = Counter(), Counter()
    for doc_no, amount in balances.items():
        unpaid[company_by_doc[doc_no]] += amount if amount >= 1 else 0
    for row in receipts:
        week = (row["applied_day"] - TODAY).days // 7
        collected[company_by_doc[row["doc_no"]], week] += (
            row["amount"] if balances[row["doc_no"]] >= 1 else 0
        )

    result = (
        cash_collection_forecast(spark, source)
        .orderBy("company_no", "week_start")
        .collect()
    )

    expected = [
        (c, TODAY + timedelta(weeks=w), unpaid[c], collected[c, w])
        for c in sorted(unpaid)
        for w in range(8)
    ]
    assert [(*row[:3], row.actual) for row in result] == expected
    forecast, actual = (
        np.array([float(row[col]) for row in result]).reshape(-1, 8)
        for col in ("forecast", "actual")
    )
    assert forecast.min() >= 0
    assert all(
        forecast.sum(axis=1)
        <= [float(unpaid[company_no]) for company_no in sorted(unpaid)]
    )
    assert np.abs((forecast - actual).sum(axis=0)).sum() <= 0.2 * actual.sum()


@pytest.mark.parametrize(
    ("model", "unseen_from", "outcome"),
    [
        (late_payment_risk, datetime(2025, 3, 1), "is_bad"),
        (settlement_delay_estimate, datetime(2025, 3, 1), "days_late"),
        (cash_collection_forecast, datetime(2025, 6, 30), "actual"),
    ],
)
def test_future_receipts_do_not_leak_into_predictions(
    spark, sample, tmp_path, model, unseen_from, outcome
):
    full_dir = Path(sample("sf0.001"))
    (tmp_path / "ar_documents.parquet").symlink_to(full_dir / "ar_documents.parquet")
    past_receipts = pq.read_table(full_dir / "check_lines.parquet").filter(
        pc.field("applied_at") < unseen_from
    )
    pq.write_table(past_receipts, tmp_path / "check_lines.parquet")
    assert_same_rows(
        *(
            model(spark, str(data_dir)).drop(outcome).collect()
            for data_dir in (full_dir, tmp_path)
        )
    )


@pytest.mark.parametrize(
    "history",
    [[], ["paid"], ["paid", "unpaid"]],
    ids=["none", "one outcome", "no signal"],
)
def test_models_handle_degenerate_training_data(spark, ledger, history):
    train = [
        document(doc_no, inv_date=at("01-01"), due_date=at("01-10"), acct_no="other")
        for doc_no in history
    ]
    source = ledger(
        ar_documents=[*train, document("new")],
        check_lines=[cheque("paid", 100, applied_at=at("01-13"))],
    )
    assert late_payment_risk(spark, source).first().risk == (
        0 if history == ["paid"] else 0.5
    )
    assert settlement_delay_estimate(spark, source).first().predicted_days_late == (
        3 if history else 0
    )


def test_segments_are_compact_and_ordered_by_delay(spark, source):
    accounts = payer_segments(spark, source).collect()
    records = [
        row
        for row in query_sql_definition(source, "payment_behaviour")
        if row["invoices"] >= 5
    ]
    expected_features = [
        (
            row["acct_no"],
            row["late"] / row["invoices"],
            row["unsettled"] / row["invoices"],
            row["median_delay"],
        )
        for row in records
    ]
    assert_same_rows([row[:4] for row in accounts], expected_features)
    points, labels = np.array([row[1:4] for row in accounts]), np.array(
        [row.segment for row in accounts]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    assert np.all(np.diff(centroids[:, 2]) >= 0)
    assert ((points - centroids[labels - 1]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    ("delays", "segments"),
    [
        ([], []),
        ([9, 2, 9], [2, 1, 2]),
        ([0] * 50 + [1, 30, 60, 90], [1] * 51 + [2, 3, 4]),
    ],
    ids=["no accounts", "two points", "five points"],
)
def test_segmentation_handles_few_distinct_points(spark, delays, segments):
    schema = "acct_no int, late_share double, unsettled_share double, median_delay int"
    accounts_df = spark.createDataFrame(
        [(acct_no, 0.5, 0.0, delay) for acct_no, delay in enumerate(delays)], schema
    )
    assert [
        row.segment for row in sorted(segment_accounts(accounts_df, 4).collect())
    ] == segments
