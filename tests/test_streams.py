"""Test that streaming jobs match batch results regardless of arrival order, restarts and micro-batch replays."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from duebook import Ledger
from duebook.definitions import get_sql_definition
from duebook.jobs import all_jobs
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import write_table
from duebook.streaming import alerts, receipts
from duebook.streaming.feeds import BATCH_SIZE_SETTING
from duebook.streaming.seen import DeduplicationStore
from tests.comparison import assert_matches_sql
from tests.ledgers import (
    append_rows,
    at,
    cheque,
    credit,
    credit_use,
    document,
    make_log_row,
    make_posting,
)
from tests.rough import generate_dirty_tables

SOURCES_BY_STREAM = {
    "stream_open_balances": ["check_lines"],
    "stream_daily_payments": ["payments"],
    "stream_invoice_receipt_match": ["ar_documents", "check_lines"],
    "stream_remittance_sessions": ["check_lines"],
    "stream_credit_overuse": ["check_headers", "refunds"],
    "stream_failure_alerts": ["reminder_log"],
    "stream_mail_outages": ["reminder_log"],
}


@pytest.mark.parametrize("name", SOURCES_BY_STREAM)
def test_out_of_order_rows_match_sql_across_batches_and_restarts(
    spark, configure, ledger, out, name
):
    configure({BATCH_SIZE_SETTING: 1})
    tables = generate_dirty_tables(seed=2)
    shuffled = {
        table: random.Random(4).sample(rows, len(rows))
        for table, rows in tables.items()
        if table in SOURCES_BY_STREAM[name]
    }
    source = ledger(**tables | {table: rows[0::3] for table, rows in shuffled.items()})
    all_jobs()[name](spark, source, out=out)
    for table, rows in shuffled.items():
        append_rows(source, table, rows[1::3])
        append_rows(source, table, rows[2::3])
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, source, out=out), source, get_sql_definition(name)
        )
        > 0
    )


def test_batch_replay_after_failure_is_idempotent(spark, ledger, out, monkeypatch):
    source = ledger(
        ar_documents=[document("D1"), document("D2")],
        check_lines=[cheque("D1", 30), cheque("stray", 5)],
    )
    original_merge = KeyedTable.merge

    def merge_then_fail(table, df):
        original_merge(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        with pytest.raises(StreamingQueryException):
            receipts.stream_open_balances(spark, source, out=out)
    append_rows(source, "check_lines", [cheque("D1", 30)])
    balances = receipts.stream_open_balances(spark, source, out=out).collect()
    assert {row.doc_no: (row.receipts, row.open_amount) for row in balances} == {
        "D1": (2, 40),
        "D2": (0, 100),
    }
    assert [row.doc_no for row in spark.read.parquet(f"{out}/unknown").collect()] == [
        "stray"
    ]


def test_late_check_line_merges_two_remittance_sessions(spark, ledger, out):
    lines = [
        cheque("D1", 1, applied_at=at(f"03-09 {time}"))
        for time in ("00:30", "04:30", "06:30:00.000001", "02:30")
    ]
    source = ledger(ar_documents=[document("D1")], check_lines=lines[:3])
    assert receipts.stream_remittance_sessions(spark, source, out=out).count() == 3
    append_rows(source, "check_lines", lines[3:])
    sessions = (
        receipts.stream_remittance_sessions(spark, source, out=out)
        .orderBy("started_at")
        .collect()
    )
    assert [(row.receipts, row.documents) for row in sessions] == [(3, 1), (1, 1)]


def test_reversal_clears_credit_overuse_alert(spark, ledger, out):
    source = ledger(
        credits=[credit("C1")], check_headers=[credit_use("C1", "100.01", None)]
    )
    assert alerts.stream_credit_overuse(spark, source, out=out).count() == 1
    append_rows(source, "check_headers", [credit_use("C1", "-0.001", None)])
    assert alerts.stream_credit_overuse(spark, source, out=out).isEmpty()


def test_late_success_resolves_only_failures_up_to_its_timestamp(spark, ledger, out):
    source = ledger(
        reminder_log=[
            make_log_row("x (prod 1)", "FAILED", at(day))
            for day in ("06-02", "06-09", "06-16")
        ]
    )
    assert alerts.stream_failure_alerts(spark, source, out=out).first().failures == 3
    append_rows(
        source, "reminder_log", [make_log_row("x (trial 1)", "SUCCESS", at("06-09"))]
    )
    assert alerts.stream_failure_alerts(spark, source, out=out).first().failures == 1


def test_accepts_empty_source_and_quarantines_undated_postings(spark, tmp_path, out):
    Path(tmp_path, "payments.parquet").mkdir()
    assert receipts.stream_daily_payments(spark, str(tmp_path), out=out).isEmpty()
    append_rows(
        str(tmp_path),
        "payments",
        [
            make_posting("D1", 5),
            make_posting("D1", 5),
            make_posting("D2", 7, period_date=None),
        ],
    )
    assert receipts.stream_daily_payments(spark, str(tmp_path), out=out).first()[
        1:3
    ] == (1, 5)
    assert [
        row.pay_doc_no for row in spark.read.parquet(f"{out}/undated").collect()
    ] == ["D2"]


def test_deduplication_store_drops_duplicates_and_is_idempotent_on_replay(
    spark, ledger, out
):
    first_posting = make_posting("D1", 5)
    late_posting = make_posting("D1", 5, entered_at=at("06-01 00:00:00.000001"))
    batches = [
        Ledger(spark, ledger(payments=rows)).raw("payments")
        for rows in ([first_posting] * 20_000, [first_posting, late_posting] * 2)
    ]
    store = DeduplicationStore(batches[0], out, "period_date")
    for batch_id in (0, 1, 1):
        affected_dates = store.add(batches[batch_id], batch_id)
    assert sorted(row.batch for row in store.read(affected_dates).collect()) == [0, 1]
    assert store.read([at("06-02").date()]).isEmpty()


def test_receipts_for_skewed_join_key_are_split_across_partitions(spark, configure):
    aqe_settings = {
        "advisoryPartitionSizeInBytes": "20k",
        "skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    configure(
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_settings.items()}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    events_df = spark.range(0, 60_001, 1, 8).selectExpr(
        "'D1' AS doc_no",
        "TIMESTAMP_NTZ '2025-06-01' + id * INTERVAL 1 SECOND AS dated",
        "nullif(id, 0) AS amount",
    )
    matches_df = receipts.match_new_events(
        write_table(events_df.withColumn("is_new", lit(True))), timedelta(days=30)
    )
    rows_per_partition = Counter(
        row[0] for row in matches_df.select(spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 60_000
    assert max(rows_per_partition.values()) < 60_000 / 3
