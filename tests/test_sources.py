"""Tests for reading sources, publishing catalog tables and persisting data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import isnull, raise_error

from duebook import Ledger
from duebook.plans.overdue.reports import stored_query_payment_totals
from duebook.plans.reminders.logs import run_log_csv_export
from duebook.sources.catalog import publish_table
from duebook.sources.run_store import LOG_HEADINGS, read_run_logs
from duebook.sources.stored_tables import DailyTable, KeyedTable
from duebook.sources.workspace import resolve_output_folder, get_shared_folder
from tests.comparison import assert_same_rows
from tests.ledgers import at, make_log_row, make_posting

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_missing_table_or_column_raises(spark, tmp_path):
    (tmp_path / "credits.parquet").mkdir()
    (tmp_path / "credits.parquet" / "_SUCCESS").touch()
    pq.write_table(pa.table({"doc_no": ["D1"]}), tmp_path / "invoice_orders.parquet")
    tables = Ledger(spark, str(tmp_path))
    for table_name in ("payments", "credits"):
        with pytest.raises(FileNotFoundError, match=table_name):
            tables.raw(table_name)
    with pytest.raises(ValueError, match="customer_po"):
        tables.raw("invoice_orders")


def test_corrupt_file_raises_even_with_ignore_corrupt_files(spark, configure, ledger):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    source = ledger(payments=[make_posting("D1", 1)])
    # Write an intentionally corrupt file.
    Path(source, "payments.parquet", "torn.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(JOB_EXCEPTIONS, match="torn"):
        Ledger(spark, source)["payments"].collect()


def test_ledger_reads_catalog_tables(spark):
    spark.sql(
        "SELECT 7 AS extra, 12 AS CUSTOMER_PO, ' D1 ' AS DOC_NO"
    ).createOrReplaceGlobalTempView("invoice_orders")
    assert Ledger(spark, "catalog:global_temp")["invoice_orders"].collect() == [
        ("D1", "12")
    ]


def test_stored_query_runs_custom_sql_and_raises_on_invalid_sql(
    spark, ledger, tmp_path
):
    source = ledger(
        payments=[
            make_posting(" D1", 1),
            make_posting("D2", 1, period_date=at("06-02")),
        ]
    )
    query_path = tmp_path / "q.sql"
    query_path.write_text(
        "SELECT pay_doc_no || ' für {x}' FROM payments WHERE period_date <= :as_of;\n",
        "utf-8",
    )
    result_df = stored_query_payment_totals(
        spark, source, as_of=at("06-01"), query_file=str(query_path)
    )
    assert result_df.collect() == [("D1 für {x}",)]
    query_path.write_text("SELECT nothing FROM payments", "utf-8")
    with pytest.raises(AnalysisException):
        stored_query_payment_totals(spark, source, query_file=str(query_path))


def test_stored_query_preserves_session_temp_views(spark, ledger):
    source = ledger(payments=[make_posting("D1", 1)])
    spark.range(7).createOrReplaceTempView("payments")
    totals_df = stored_query_payment_totals(
        spark, source, tables=["payments", "credits"]
    )
    assert (spark.table("payments").count(), totals_df.count()) == (7, 1)
    assert not spark.catalog.tableExists("credits")
    spark.catalog.dropTempView("payments")


def test_publish_replaces_table_only_after_successful_write(spark, tmp_path):
    out = str(tmp_path / "month end's reports")
    publish_table(spark.range(2), "published", out)
    assert publish_table(spark.range(3), "published", out).count() == 3
    with pytest.raises(JOB_EXCEPTIONS):
        publish_table(
            spark.range(4).select(raise_error("stop").cast("long").alias("id")),
            "published",
            out,
        )
    assert spark.table("published").count() == 3
    assert publish_table(spark.range(1).toDF("other"), "published", out).columns == [
        "other"
    ]


def test_publish_refuses_to_replace_managed_table(spark, out):
    spark.range(1).write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError, match="managed"):
        publish_table(spark.range(2), "managed_elsewhere", out)


def test_exported_log_is_not_overwritten(spark, ledger, out):
    source = ledger(
        reminder_log=[
            make_log_row(label, "SUCCESS", at("06-30"))
            for label in ("a/b: 100%", "007", " ")
        ]
    )
    assert {
        row.run_label for row in run_log_csv_export(spark, source, out=out).collect()
    } == {"a/b: 100%", "007", " "}
    assert len(list(Path(out).glob("*/*.csv"))) == 3
    with pytest.raises(FileExistsError):
        run_log_csv_export(spark, source, out=out)


def test_reads_log_with_crlf_line_endings(spark, tmp_path):
    partition_dir = tmp_path / "run_label=old"
    partition_dir.mkdir()
    lines = [
        ",".join(LOG_HEADINGS.values()),
        '2025-06-30 09:00:00,"A\nB",,N,,,FAILED,1,2.50,,refused',
        "",
    ]
    (partition_dir / "log.csv").write_bytes("\r\n".join(lines).encode())
    (row,) = read_run_logs(spark, str(tmp_path)).collect()
    assert row == (
        "old",
        at("06-30 09:00"),
        "A\nB",
        None,
        "N",
        "",
        "",
        "FAILED",
        1,
        2.5,
        "",
        "refused",
    )


def test_output_defaults_to_shared_folder(spark):
    first_path, second_path = (
        resolve_output_folder(spark, None, "trial") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_keyed_table_upserts_and_deletes_match_dict_across_compactions(spark, out):
    batches = [
        {1: "a", 2: "b", None: "n", 9: None},
        {2: None, 3: "c"},
        {None: "m", 2: "d"},
        {1: None},
        {None: None},
    ]
    expected = {}
    for batch in batches:
        table = KeyedTable(spark, out, ["key"], compact_after=3)
        table.merge(
            spark.createDataFrame(list(batch.items()), "key int, value string"),
            delete=isnull("value"),
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.superseded()) == 4


def test_small_lookup_prunes_partitions(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.replace(spark.range(1000))
    other_files = [
        file
        for file in Path(out).rglob("*.parquet")
        if 7 not in pq.read_table(file)["id"].to_pylist()
    ]
    assert len(other_files) == 7
    for file in other_files:
        # Corrupt the other partitions so the lookup fails if it reads them.
        file.write_bytes(b"not a Parquet file")
    assert table.read(among=spark.range(7, 8)).collect() == [(7,)]


def test_failed_merge_leaves_table_unchanged(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.replace(spark.range(2))
    with pytest.raises(JOB_EXCEPTIONS):
        table.merge(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id < 7, id, raise_error('stop')) AS id"
            )
        )
    assert table.read().count() == 2
    table.merge(spark.range(3))
    assert table.read().count() == 3


def test_replace_groups_writes_only_changed_rows(spark, out):
    schema = "grp string, key int, value int"
    table = KeyedTable(spark, out, ["grp", "key"])
    table.replace(
        spark.createDataFrame(
            [("a", 1, None), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1), ("c", 1, 1)], schema
        )
    )
    new_rows = [("a", 1, None), ("a", 2, None), ("a", 4, 4)]
    table.replace_groups(
        spark.createDataFrame([("a",), ("b",)], "grp string"),
        spark.createDataFrame(new_rows, schema),
    )
    assert_same_rows(table.read().collect(), [*new_rows, ("c", 1, 1)])
    assert pq.read_table(max(Path(out).glob("0*"))).num_rows == 4


def test_daily_table_overwrites_only_specified_days(spark, out):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    table = DailyTable(spark, out, "day")
    table.store(
        spark.createDataFrame([(1, day1), (2, day2), (3, day3)], "n int, day date"),
        [day1, day2, day3],
    )
    table.store(spark.createDataFrame([(4, day2)], "n int, day date"), [day2, day3])
    assert table.days() == {day1, day2, day3}
    assert_same_rows(table.read().collect(), [(1, day1), (4, day2)])
    table.store(spark.createDataFrame([], "n int, day date"), [day1])
    assert table.read().collect() == [(4, day2)]
    assert len(table.superseded()) == 1
