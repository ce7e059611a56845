"""Test that deterministic jobs match their SQL definitions."""

from __future__ import annotations

import threading

import pytest

from duebook.definitions import list_definition_names, get_sql_definition
from duebook.jobs import all_jobs
from duebook.operators.skew import HOT_GROUP_SETTING
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL_DEFINITION = [
    name for name in all_jobs() if name in list_definition_names()
]
MAIN_JOBS = [
    "overdue_invoices",
    "aging_report",
    "reminder_prod_run",
    "invoice_settlements",
]
SKEW_AWARE_JOBS = [
    "account_ledger",
    "aging_report",
    "balance_confirmation_sample",
    "credit_history",
    "credit_offset_proposal",
    "document_status_history",
    "duplicate_receipts",
    "overdue_invoices",
    "statement_lines",
    "unusual_invoice_amounts",
]


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_sql_on_sample_ledger(spark, sample, name):
    source = sample("sf0.01")
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, source), source, get_sql_definition(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_job_matches_sql_with_low_hot_key_threshold(spark, configure, rough, name):
    configure({HOT_GROUP_SETTING: 2})
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, rough), rough, get_sql_definition(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_sql_with_auto_broadcast_disabled(spark, configure, rough, name):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, rough), rough, get_sql_definition(name)
        )
        > 0
    )


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output up to three times during the test."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(3):
            if not stop_event.wait(0.8):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.usefixtures("vanishing_shuffles")
@pytest.mark.parametrize("name", ["account_ledger", "customer_groups"])
def test_job_matches_sql_despite_shuffle_output_loss(spark, configure, rough, name):
    configure(
        {HOT_GROUP_SETTING: 2, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    assert (
        assert_matches_sql(
            all_jobs()[name](spark, rough), rough, get_sql_definition(name)
        )
        > 0
    )
