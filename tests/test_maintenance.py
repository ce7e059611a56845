"""Test that jobs which maintain persisted tables are idempotent and can resume after an interruption."""

from __future__ import annotations

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.definitions import get_sql_definition
from duebook.plans.ledger import loading
from duebook.plans.overdue import history
from duebook.plans.reminders.logs import run_log_retention
from duebook.plans.statements.contacts import contact_address_validation
from duebook.sources.stored_tables import DailyTable, KeyedTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.ledgers import (
    append_rows,
    at,
    cheque,
    contact,
    document,
    header,
    make_log_row,
)
from tests.rough import generate_dirty_tables


def test_ledger_load_is_idempotent(spark, ledger, out):
    source = ledger(
        ar_documents=[
            document(" D1 "),
            document(" D2 ", None),
            document("  ", inv_date=None),
        ]
    )
    loading.ledger_load_validate(spark, source, out=out)
    totals = (
        loading.ledger_load_validate(spark, source, out=out)
        .drop("source_table")
        .collect()
    )
    assert_same_rows(
        totals, [("loaded", 1, 1, 100), ("no_amount", 1, 1, 0), ("no_key", 1, 0, 100)]
    )
    clean, quarantine = (
        KeyedTable(spark, f"{out}/{subdir}/ar_documents").read()
        for subdir in ("clean", "quarantine")
    )
    assert [row.doc_no for row in clean.collect()] == ["D1"]
    assert sorted(row.doc_no for row in quarantine.collect()) == ["  ", " D2 "]


def test_document_upsert_handles_out_of_order_and_replayed_batches(
    spark, ledger, rough, out
):
    documents = generate_dirty_tables(seed=1)["ar_documents"]
    random.Random(2).shuffle(documents)
    batches = [ledger(ar_documents=documents[start::3]) for start in range(3)]
    for batch in (*batches, batches[0]):
        current_df = loading.current_documents_upsert(spark, batch, out=out)
    assert_matches_sql(
        current_df, rough, get_sql_definition("current_documents_upsert")
    )
    null_key_sql = (
        "SELECT DISTINCT * FROM ar_documents WHERE doc_no IS NULL OR line_no IS NULL"
    )
    assert (
        assert_matches_sql(
            loading.CurrentDocumentsTable(spark, out).keyless(), rough, null_key_sql
        )
        > 0
    )


def test_snapshot_merge_applies_weekly_changes_and_is_idempotent(spark, ledger, out):
    source = ledger(
        ar_documents=[
            *map(document, ["changed", "cleared"]),
            document("unnumbered", invoice_no=None),
            document("new", due_date=at("06-25")),
        ],
        invoice_headers=[header("changed"), header("cleared")],
        check_lines=[
            cheque("changed", 40, applied_at=at("06-25")),
            cheque("cleared", 100, applied_at=at("06-25")),
        ],
    )
    changes = history.overdue_snapshot_merge(spark, source, out=out).collect()
    assert {row.invoice_no: row[3:] for row in changes} == {
        "changed": ("changed", 100, 60),
        "cleared": ("cleared", 100, None),
        "new": ("new", None, 100),
        None: ("unchanged", 100, 100),
    }
    rerun_changes = history.overdue_snapshot_merge(spark, source, out=out).collect()
    assert [row.change_type for row in rerun_changes] == ["unchanged"] * 3
    snapshot_df = (
        KeyedTable(spark, f"{out}/snapshot", history.SNAPSHOT_KEY)
        .read()
        .select("invoice_no", "amount")
    )
    assert_same_rows(
        snapshot_df.collect(), [("changed", 60), ("new", 100), (None, 100)]
    )


def test_backfill_resumes_and_recomputes_individual_weeks(
    spark, ledger, out, monkeypatch
):
    original, corrected = (
        ledger(ar_documents=[document("D1", total)]) for total in (100, 70)
    )
    backfill_kwargs = {
        "first_week": date(2025, 5, 26),
        "last_week": date(2025, 6, 16),
        "out": out,
    }
    original_store = DailyTable.store

    def fail_after_first_pass(table, df, days):
        if table.days():
            raise InterruptedError
        original_store(table, df, days)

    def run_backfill(source):
        rows = history.overdue_weekly_backfill(
            spark, source, **backfill_kwargs
        ).collect()
        return {row.as_of_day.day: row.total_oa for row in rows}

    with monkeypatch.context() as patch:
        patch.setattr(DailyTable, "store", fail_after_first_pass)
        with pytest.raises(InterruptedError):
            history.overdue_weekly_backfill(
                spark, original, weeks_per_pass=2, **backfill_kwargs
            )
    assert run_backfill(corrected) == {2: 100, 9: 70, 16: 70}
    week = date(2025, 6, 9)
    history.overdue_weekly_backfill(
        spark, original, first_week=week, last_week=week, recompute=True, out=out
    )
    assert run_backfill(corrected) == {2: 100, 9: 100, 16: 70}


def test_backfill_does_not_rescan_ledger_on_each_pass(spark, ledger, out, monkeypatch):
    source = ledger(
        ar_documents=[document("D1")],
        invoice_headers=[header("D1")],
        check_lines=[cheque("D1", 30, applied_at=at("06-10"))],
    )
    original_store = DailyTable.store
    reads_ledger = []

    def store_spy(table, df, days):
        reads_ledger.append(any(source in file for file in df.inputFiles()))
        original_store(table, df, days)

    monkeypatch.setattr(DailyTable, "store", store_spy)
    totals = history.overdue_weekly_backfill(
        spark, source, first_week=date(2025, 5, 26), weeks_per_pass=2, out=out
    )
    assert {row.as_of_day.day: row.total_oa for row in totals.collect()} == {
        2: 100,
        9: 100,
        16: 70,
        23: 70,
        30: 70,
    }
    assert reads_ledger == [False] * 3
    assert (
        sum(pq.read_metadata(file).num_rows for file in Path(out).rglob("*.parquet"))
        == 5
    )


def test_retention_summarizes_expired_runs_and_is_idempotent(spark, ledger, out):
    expired_row = make_log_row(
        "old", "DRY_RUN", at("03-31 23:59:59"), saved_file="a.html"
    )
    rows_spanning_cutoff = [
        make_log_row("straddling", "SUCCESS", at(day))
        for day in ("03-01", "04-01", "04-01")
    ]
    source = ledger(reminder_log=[expired_row, expired_row, *rows_spanning_cutoff])
    first_result = (
        run_log_retention(spark, source, out=out).drop("last_logged_at").collect()
    )
    assert_same_rows(
        first_result, [("old", "expired", 2, 0, 1), ("straddling", "kept", 3, 2, 0)]
    )
    second_result = (
        run_log_retention(spark, source, out=out).drop("last_logged_at").collect()
    )
    assert second_result == [("straddling", "kept", 2, 2, 0)]
    (summary,) = (
        KeyedTable(spark, f"{out}/expired_runs", ["run_label"]).read().collect()
    )
    assert (summary.run_label, summary.statements, summary.total_amount) == (
        "old",
        1,
        100,
    )
    letters_to_remove = KeyedTable(
        spark, f"{out}/letters_to_remove", ["run_label", "saved_file"]
    )
    assert letters_to_remove.read().collect() == [("old", "a.html")]


def test_retention_rewrites_only_on_change_and_allows_purging_expired_rows(
    spark, ledger, out
):
    source = ledger(
        reminder_log=[
            make_log_row("old", "SUCCESS", at("01-06")),
            make_log_row("spring", "SUCCESS", at("04-07")),
        ]
    )
    log_table = KeyedTable(spark, f"{out}/log")

    def read_labels_on_disk() -> list[str]:
        files = Path(out, "log").rglob("*.parquet")
        return sorted(
            label
            for file in files
            for label in pq.read_table(file)["run_label"].to_pylist()
        )

    for _ in range(2):
        run_log_retention(spark, source, out=out)
    assert (read_labels_on_disk(), log_table.superseded()) == (["spring"], [])

    append_rows(
        source, "reminder_log", [make_log_row("summer", "SUCCESS", at("07-07"))]
    )
    result = run_log_retention(spark, source, as_of=at("07-30"), out=out).collect()
    assert {row.run_label: row.outcome for row in result} == {
        "spring": "expired",
        "summer": "kept",
    }
    for superseded_dir in log_table.superseded():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    assert (
        read_labels_on_disk()
        == [row.run_label for row in log_table.read().collect()]
        == ["summer"]
    )


def test_separates_valid_and_invalid_addresses(spark, ledger, out):
    source = ledger(
        contacts=[
            contact(1, None, "a@example.com;;broken, b@example.com", acct_no=" A1")
        ]
    )
    assert contact_address_validation(spark, source, out=out).collect() == [
        (1, 3, " A1", "broken", "at_sign")
    ]
    valid_addresses = (
        KeyedTable(spark, f"{out}/addresses")
        .read()
        .select("piece_no", "address")
        .collect()
    )
    assert_same_rows(valid_addresses, [(1, "a@example.com"), (4, "b@example.com")])
