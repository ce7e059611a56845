"""Test rendered letters by parsing their HTML and comparing it with the source invoices."""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from duebook import MailSettings
from duebook.operators import letters, running
from duebook.operators.skew import HOT_GROUP_SETTING
from duebook.plans.reminders.runs import (
    basic_statement_send,
    statement_archive,
    statement_letter_parts,
)
from duebook.plans.statements.grouping import statement_lines
from duebook.plans.trace.mail import render_basic_statement, render_statement
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.workspace import checkpoint
from tests.comparison import query_sql_definition
from tests.ledgers import contact, document, header


class ParsedLetter(HTMLParser):
    """Parse a letter into invoice table cells (``rows``) and the text outside those cells (``text``)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.text = ""
        self._rows = []
        self._in_cell = False
        self.feed(html)
        self.close()
        self.rows = [row for row in self._rows if row]

    def handle_starttag(self, tag, attrs):
        self._in_cell = tag == "td"
        if tag == "tr":
            self._rows.append([])
        elif self._in_cell:
            self._rows[-1].append("")

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, data):
        if self._in_cell:
            self._rows[-1][-1] += data
        else:
            self.text += data


@pytest.mark.parametrize(
    ("rows_per_part", "hot_rows"), [(10_000, 10_000), (2, 3)], ids=["whole", "in parts"]
)
def test_archived_letters_match_statements(
    spark, configure, rough, rows_per_part, hot_rows
):
    configure({HOT_GROUP_SETTING: hot_rows})
    lines = defaultdict(list)
    for line in sorted(
        query_sql_definition(rough, "statement_lines"),
        key=lambda line: line["line_pos"],
    ):
        lines[line["customer_name"], line["company_no"]].append(
            [line[cell.name] for cell in letters.REMINDER_LAYOUT]
        )
    statements = {
        (s["customer_name"], s["company_no"]): s
        for s in query_sql_definition(rough, "customer_statements")
    }
    file_names = {
        (s["customer_name"], s["company_no"]): s["file_name"]
        for s in query_sql_definition(rough, "statement_file_name")
    }

    archive = statement_archive(
        spark, rough, mail=MailSettings(rows_per_part=rows_per_part)
    ).collect()

    assert sorted(row[:2] for row in archive) == sorted(
        key for key, s in statements.items() if s["to_list"]
    )
    assert max(row.invoice_count for row in archive) > 4
    for row in archive:
        letter = ParsedLetter(row.html)
        statement = statements[row[:2]]
        assert letter.rows == lines[row[:2]]
        assert row[2:5] == (
            file_names[row[:2]],
            len(letter.rows),
            f"{statement['total_amount']:,.2f}",
        )
        for snippet in (
            f"Dear {row.customer_name},",
            f" {row.invoice_count} ",
            row.total_text,
            statement["reply_to"],
        ):
            assert snippet in letter.text
        assert "{{" not in letter.text.replace(row.customer_name, "")
        assert (
            row.html.count("<html") == row.html.count("Accounts Receivable, 2025") == 1
        )


def test_concatenated_parts_equal_full_letter(spark, rough):
    full_letters = {row[:2]: row for row in statement_archive(spark, rough).collect()}
    parts = defaultdict(list)
    for part in (
        statement_letter_parts(spark, rough, lines_per_part=3)
        .orderBy("part_no")
        .collect()
    ):
        parts[part[:2]].append(part)
    assert parts.keys() == full_letters.keys()
    for key, letter in full_letters.items():
        starts = range(1, letter.invoice_count + 1, 3)
        expected = [
            (i, len(starts), start, min(start + 2, letter.invoice_count))
            for i, start in enumerate(starts, 1)
        ]
        assert [part[2:6] for part in parts[key]] == expected
        assert "".join(part.html_part for part in parts[key]) == letter.html
        assert (
            f"{sum(part.part_amount for part in parts[key]):,.2f}" == letter.total_text
        )


def test_statement_with_header_join_fan_out_is_spread_across_partitions(
    spark, configure, ledger
):
    configure(
        {
            HOT_GROUP_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = {
        factory: [factory(f"D{i}", invoice_no="same") for i in range(100)]
        for factory in (document, header)
    }
    lines_df = statement_lines(
        spark, ledger(ar_documents=rows[document], invoice_headers=rows[header])
    )
    partitions = (
        lines_df.groupBy(spark_partition_id())
        .agg(collect_list("line_pos").alias("lines"))
        .collect()
    )
    assert sorted(line for partition in partitions for line in partition.lines) == list(
        range(1, 10_001)
    )
    assert max(len(partition.lines) for partition in partitions) < 10_000 / 3


def test_only_hot_statement_lines_are_checkpointed_again(
    spark, ledger, configure, monkeypatch
):
    configure({HOT_GROUP_SETTING: 10})
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(running, "checkpoint", checkpoint_spy)
    sizes = {"Large": 12} | {f"Small {i}": 2 for i in range(10)}
    lines = [
        document(f"{name}/{line}", customer_name=name)
        for name, size in sizes.items()
        for line in range(size)
    ]
    # The email address is synthetic test data.
    archive_df = statement_archive(
        spark,
        ledger(ar_documents=lines, contacts=[contact(1, "SA10", "ap@example.org")]),
    )
    assert {
        row.customer_name: len(ParsedLetter(row.html).rows)
        for row in archive_df.collect()
    } == sizes
    assert [df.count() for df in checkpointed_dfs] == [12, 12]


def test_basic_statements_group_invoices_across_companies(spark, rough):
    def format_date(value):
        return f"{value:%m/%d/%Y}" if value else ""

    def format_dollars(amount):
        return "" if amount is None else f"${amount:,.2f}"

    invoices = defaultdict(list)
    for row in sorted(
        query_sql_definition(rough, "overdue_invoices"),
        key=lambda r: (r["due_date"], r["invoice_no"] or ""),
    ):
        invoices[row["customer_name"]].append(row)

    messages = basic_statement_send(spark, rough, recipient="me@example.org").collect()

    assert sorted(row.customer_name for row in messages) == sorted(invoices)
    for name, to_list, subject, count, total, total_text, html in messages:
        letter = ParsedLetter(html)
        expected = [
            [format_date(r["doc_date"]), r["customer_po"] or "", r["invoice_no"] or ""]
            + [
                format_dollars(r["doc_total"]),
                format_dollars(r["oa"]),
                format_date(r["due_date"]),
            ]
            for r in invoices[name]
        ]
        assert sorted(letter.rows) == sorted(expected)
        assert [(row[5], row[2]) for row in letter.rows] == [
            (row[5], row[2]) for row in expected
        ]
        assert (count, total) == (
            len(expected),
            sum(row["oa"] or 0 for row in invoices[name]),
        )
        assert (to_list, subject) == (
            "me@example.org",
            f"[Test] Statement of Accounts - Overdue Balance - {name}",
        )
        assert total_text == f"{total:,.2f}"
        assert total_text in letter.text


@pytest.mark.parametrize(
    ("render", "total"),
    [(render_statement, "2,469.00"), (render_basic_statement, "1,234.50")],
)
def test_renders_custom_template(spark, ledger, tmp_path, render, total):
    template = tmp_path / "letter.html"
    text = "Grüße {{ customer_name }} {{logo_url}}|{{invoice_rows}}|{{total_overdue:,.2f}} {{year}}"
    template.write_text(text, "utf-8")
    source = ledger(
        ar_documents=[
            document("1", "1234.5", c_doc_total=2469, customer_name="<b>{{year}}")
        ]
    )
    (row,) = render(
        spark,
        source,
        mail=MailSettings(template=str(template), basic_template=str(template)),
    ).collect()
    head, _, tail = row.html.split("|")
    assert (head, tail) == ("Grüße &lt;b&gt;{{year}} cid:logo", f"{total} 2025")


@pytest.mark.parametrize(
    "text", ["no rows", "{{invoice_rows}}{{invoice_rows}}", "{{invoice_rows}} {{iban}}"]
)
def test_rejects_invalid_template(text):
    with pytest.raises(ValueError, match="template"):
        letters.Template.parse(text)


def test_skips_missing_columns_and_renders_malformed_values_as_is(spark):
    rows = [("-1234.505", "2025-05-01 10:00:00"), ("on request", "soon"), (None, None)]
    report_df = spark.createDataFrame(rows, "c_oa string, due_date string")
    rendered = letters.render_invoice_rows(
        letters.format_invoice_cells(report_df)
    ).collect()
    cells = [ParsedLetter(row.row_html).rows[0] for row in rendered]
    assert cells == [["-1,234.51", "05/01/2025"], ["on request", "soon"], ["", ""]]


def test_file_names_are_sanitized_and_truncated(spark):
    expected = {
        ("Café & Söhne/Ltd.", 1): "Café___Söhne_Ltd__Com1_120000.html",
        (" 航空🛩\n", None): "航空___120000.html",
        ("𝒳" * 100, 2): "𝒳" * 80 + "_120000.html",
    }
    df = spark.createDataFrame(list(expected), "customer_name string, company_no int")
    assert {
        row[:2]: row.file_name
        for row in letters.statement_file_name(df, DEFAULT_AS_OF).collect()
    } == expected
