"""Tests that the physical query plans scale to large ledgers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from duebook import Ledger
from duebook.functions.dates import month_ends
from duebook.operators import aging, overdue, settlements, timeline
from duebook.operators.joins import join_nulls_equal, lookup
from duebook.operators.skew import HOT_GROUP_SETTING
from duebook.settings import DEFAULT_AS_OF
from tests.ledgers import document

REPORTS = {
    "overdue": lambda tables: overdue.overdue_invoices(tables, DEFAULT_AS_OF),
    "aging": lambda tables: aging.aging_report(tables, DEFAULT_AS_OF),
    "month ends": lambda tables: timeline.get_open_items_by_cutoff(
        tables, month_ends(DEFAULT_AS_OF, 12)
    ),
    "settlements": settlements.invoice_settlements,
}


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("report", REPORTS)
def test_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(
    spark, rough, plan_of, report
):
    plan = plan_of(REPORTS[report](Ledger(spark, rough)))
    assert not re.search("Python|SinglePartition|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    ("hot", "document_scans", "further"),
    [
        (set(), 2, []),
        ({"doc_no", "invoice_no"}, 3, ["LessThan(due_date", "In(company_no"]),
    ],
    ids=["all open lines in one scan", "chased lines in a scan of their own"],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, rough, plan_of, monkeypatch, hot, document_scans, further
):
    monkeypatch.setattr(overdue, "crowded_keys", lambda tables: hot)
    plan = plan_of(REPORTS["overdue"](Ledger(spark, rough)))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))
    cutoff_filters = [
        "LessThanOrEqual(period_date",
        "LessThanOrEqual(applied_at",
        "LessThanOrEqual(inv_date",
    ]
    for condition in (*cutoff_filters, *further):
        assert condition in pushed_filters
    assert not re.search("unit_prices|salesperson|entered_at|airbill", plan)
    assert plan.count("ar_documents.parquet") == document_scans


@pytest.mark.parametrize(("report", "shuffles"), [("overdue", 11), ("aging", 29)])
def test_shuffle_count_without_hot_keys(spark, rough, plan_of, report, shuffles):
    report_df = REPORTS[report](Ledger(spark, rough))
    report_df.collect()
    final_plan = plan_of(report_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"[-+] Exchange hashpartitioning", final_plan)) == shuffles


def test_repeated_invoice_no_is_a_hot_key_but_null_is_not(spark, configure, ledger):
    configure({HOT_GROUP_SETTING: 500})
    null_key_lines = [document(f"D{i}", invoice_no=None) for i in range(2000)]
    assert (
        overdue.crowded_keys(Ledger(spark, ledger(ar_documents=null_key_lines)))
        == set()
    )
    hot_key_lines = [line | {"invoice_no": "7"} for line in null_key_lines]
    assert overdue.crowded_keys(Ledger(spark, ledger(ar_documents=hot_key_lines))) == {
        "invoice_no"
    }


def test_scan_count_is_independent_of_cutoff_count(spark, rough, plan_of):
    tables = Ledger(spark, rough)
    single_plan, multi_plan = (
        plan_of(timeline.get_overdue_by_cutoff(tables, month_ends(DEFAULT_AS_OF, n)))
        for n in (1, 24)
    )
    assert single_plan.count("FileScan") == multi_plan.count("FileScan")


@pytest.mark.parametrize("join", [lookup, join_nulls_equal])
def test_skew_join_optimization_applies_between_aggregations(
    spark, configure, plan_of, join
):
    aqe_settings = {
        "forceOptimizeSkewedJoin": "false",
        "advisoryPartitionSizeInBytes": "20k",
        "skewJoin.skewedPartitionThresholdInBytes": "20k",
        "skewJoin.skewedPartitionFactor": 2,
    }
    configure(
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_settings.items()}
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS payload"
    )
    joined_df = (
        join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.sum("count"))
    )
    assert max(row[2] for row in joined_df.collect()) == 10_000**2
    assert "skew=true" in plan_of(joined_df)
