"""Test per-file schema validation and strict parsing of edited reports. All test data is synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook import Ledger
from duebook.functions.parsing import parse_amount, parse_time
from duebook.plans.ledger.loading import ledger_load_validate
from duebook.plans.overdue.reports import overdue_invoices
from duebook.plans.reminders.runs import edited_report_run
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.csv_files import read_csv
from duebook.sources.file_columns import MissingColumnsError
from duebook.sources.run_store import OUTBOX, RunStore
from duebook.streaming.receipts import stream_invoice_receipt_match
from tests.comparison import assert_same_rows
from tests.ledgers import at, contact, document, header, write_ledger
from tests.rough import generate_dirty_tables
from tests.test_letters import ParsedLetter

CSV_HEADER = "Company No.,Invoice No.,ACCTNO,Customer Name,Due Date,C_OA"


def add_file_without_column(
    source: str, table: str, column: str, file_name: str
) -> None:
    table_dir = Path(source, f"{table}.parquet")
    pq.write_table(pq.read_table(table_dir).drop_columns(column), table_dir / file_name)


@pytest.mark.parametrize("name", ["0 first.parquet", "zz-last.parquet"])
def test_missing_column_in_one_file_fails_batch_and_streaming_jobs(spark, ledger, name):
    source = ledger(ar_documents=[document("D1")])
    add_file_without_column(source, "ar_documents", "due_date", name)
    for job in (overdue_invoices, ledger_load_validate):
        with pytest.raises(MissingColumnsError, match=f"{name} lacks.*due_date"):
            job(spark, source)
    with pytest.raises(StreamingQueryException, match=f"{name[2:]} lacks.*due_date"):
        stream_invoice_receipt_match(spark, source)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("ar_documents", "doc_total"),
        ("ar_documents", "company_no"),
        ("contacts", "email"),
        ("contacts", "contact_id"),
        ("invoice_headers", "unit_prices"),
    ],
)
def test_detects_missing_column_of_any_type(spark, ledger, table, column):
    source = ledger(
        ar_documents=[document("D1")],
        contacts=[contact(1, None, None)],
        invoice_headers=[header("D1")],
    )
    add_file_without_column(source, table, column, "short.parquet")
    with pytest.raises(
        MissingColumnsError, match=rf"short.parquet lacks the columns \[{column}\]"
    ):
        Ledger(spark, source).raw(table)


def test_files_with_all_columns_pass_validation_for_every_table(spark, ledger):
    source = write_ledger(Path(ledger(**generate_dirty_tables(seed=1))), {})
    assert all(df.columns for df in Ledger(spark, source).values())


@pytest.mark.parametrize("names", [("a.csv", "b (2).csv"), ("b (2).csv", "a.csv")])
def test_read_csv_handles_line_endings_per_file(spark, tmp_path, names):
    (tmp_path / names[0]).write_bytes(b'name,n\n"x\r\ny\nz",1\nplain,"2\r"\n')
    (tmp_path / names[1]).write_bytes('﻿name,n\r\n"x\r\ny\nz",3\r\nplain,\r\n'.encode())
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["name", "n"]
    assert_same_rows(
        df.collect(),
        [("x\r\ny\nz", "1"), ("plain", "2\r"), ("x\r\ny\nz", "3"), ("plain", None)],
    )


def test_parses_common_amount_and_date_formats(spark):
    amounts = {
        " 1,234.50 ": "1234.50",
        "-1,234,567": "-1234567",
        ".5": "0.5",
        "2.005": "2.01",
        "7.": "7",
    }
    timestamps = {
        "05/31/2025": "05-31",
        "5/1/2025 9:05": "05-01 09:05",
        "2025-03-09T02:30:00.5": "03-09 02:30:00.5",
    }
    malformed = [
        "1,23",
        "1.234,50",
        "0,123",
        "1e3",
        "-",
        "9" * 30,
        "soon",
        "31/05/2025",
        "5/31/25",
        "2025-02-30",
    ]
    df = spark.createDataFrame(
        [(text,) for text in (*amounts, *timestamps, *malformed)], "text string"
    )
    expected = [
        *((text, Decimal(amount), None) for text, amount in amounts.items()),
        *((text, None, at(ts)) for text, ts in timestamps.items()),
        *((text, None, None) for text in malformed),
    ]
    assert_same_rows(
        df.select("text", parse_amount("text"), parse_time("text")).collect(), expected
    )


def test_edited_report_letter_total_matches_line_amounts(spark, ledger, tmp_path, out):
    report = tmp_path / "report.csv"
    report.write_text(
        f'{CSV_HEADER}\n1,7,A1,Acme,05/31/2025,"1,234.50"\n1,8,A1,Acme,2025-06-20,0.505\n1,9,A1,Acme,,5\n'
    )
    source = ledger(contacts=[contact(1, "SA10", "ap@acme.example")])
    result_df = edited_report_run(
        spark, source, mode="prod", report=str(report), as_of=DEFAULT_AS_OF, out=out
    )
    assert result_df.collect() == [
        ("Acme", 1, "A1", "QUEUED", "ap@acme.example", 2, Decimal("1235.01"), 30)
    ]
    letter = ParsedLetter(RunStore(spark, out).read_parts(OUTBOX).first().html)
    assert letter.rows == [
        ["7", "1,234.50", "05/31/2025", "30"],
        ["8", "0.51", "06/20/2025", "10"],
    ]
    assert "with 1,235.01 still open" in letter.text


@pytest.mark.parametrize("cells", ["07/31/2025,on request", "on request,5"])
def test_malformed_value_fails_run_before_writing_output(
    spark, ledger, tmp_path, out, cells
):
    report = tmp_path / "report.csv"
    report.write_text(f"{CSV_HEADER}\n1,7,A1,Acme,05/31/2025,1\n1,8,A1,Acme,{cells}\n")
    with pytest.raises(ValueError, match="on request"):
        edited_report_run(
            spark,
            ledger(),
            mode="prod",
            report=str(report),
            as_of=DEFAULT_AS_OF,
            out=out,
        )
    assert not Path(out).exists()
