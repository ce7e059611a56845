"""Render HTML letters on the executors using column expressions.

A letter lists every invoice in its statement, with no upper limit. To bound task memory, letters are
rendered and stored in numbered parts with a maximum row count. A typical letter has a single part;
a longer one is the concatenation of its parts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    translate,
    trim,
    when,
)

from duebook.functions.money import money_text, sum_cents
from duebook.functions.text import escape_html, null_to_empty
from duebook.operators.joins import lookup
from duebook.operators.overdue import get_owed_amount
from duebook.operators.running import RowNumber, add_window_columns
from duebook.operators.skew import HotGroups
from duebook.operators.statements import STATEMENT_KEY

LOGO_CONTENT_ID = "logo"
MAX_FILE_STEM_LENGTH = 80

_PLACEHOLDER_PATTERN = re.compile(r"\{\{\s*(\w+)(?::[^{}]*)?\s*\}\}")
_ROWS_PLACEHOLDER = "invoice_rows"
_VALUE_PLACEHOLDERS = {
    "customer_name",
    "invoice_count",
    "total_overdue",
    "contact_email",
    "year",
    "logo_url",
    "headings",
}


class CellSpec(NamedTuple):
    """A column of the invoice table: its output name, source column, heading, formatter and CSS class."""

    name: str
    source: str
    heading: str
    show: Callable[[Column], Column]
    css_class: str = ""


def _format_plain(value: Column) -> Column:
    return value.cast("string")


def _format_date(value: Column) -> Column:
    return date_format(value.try_cast("date"), "MM/dd/yyyy")


def _format_dollars(value: Column) -> Column:
    return concat(lit("$"), money_text(value))


REMINDER_LAYOUT = (
    CellSpec("po_text", "customer_po", "Your order", _format_plain),
    CellSpec("invoice_text", "invoice_no", "Invoice", _format_plain),
    CellSpec("date_text", "doc_date", "Issued", _format_date),
    CellSpec("total_text", "c_doc_total", "Amount", money_text, "amount"),
    CellSpec("open_text", "c_oa", "Still open", money_text, "amount"),
    CellSpec("currency_text", "currency", "Currency", _format_plain),
    CellSpec("due_text", "due_date", "Due", _format_date),
    CellSpec("days_text", "days_overdue", "Days overdue", _format_plain, "days"),
)

BASIC_LAYOUT = (
    CellSpec("date_text", "doc_date", "Issued", _format_date),
    CellSpec("po_text", "customer_po", "Your order", _format_plain),
    CellSpec("invoice_text", "invoice_no", "Invoice", _format_plain),
    CellSpec("total_text", "doc_total", "Amount", _format_dollars, "amount"),
    CellSpec("open_text", "oa", "Balance", _format_dollars, "amount"),
    CellSpec("due_text", "due_date", "Due", _format_date),
)


@dataclass(frozen=True)
class Template:
    """A letter template split at ``{{invoice_rows}}``. Each half alternates literal text and placeholder names."""

    head: tuple[str, ...]
    tail: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> Template:
        """Parse a template. A format specifier, as in ``{{total_overdue:,.2f}}``, is accepted but ignored."""
        tokens = _PLACEHOLDER_PATTERN.split(text)
        placeholders = tokens[1::2]
        if unknown := set(placeholders) - _VALUE_PLACEHOLDERS - {_ROWS_PLACEHOLDER}:
            raise ValueError(f"the template has unknown slots: {sorted(unknown)}")
        if placeholders.count(_ROWS_PLACEHOLDER) != 1:
            raise ValueError(f"the template needs exactly one slot {_ROWS_PLACEHOLDER}")
        split_index = 2 * placeholders.index(_ROWS_PLACEHOLDER) + 1
        return cls(tuple(tokens[:split_index]), tuple(tokens[split_index + 1 :]))


def statement_id() -> Column:
    """Return a fixed-length, null-safe hash of the exact customer name and company number."""
    return sha2(
        concat_ws(
            ":", null_to_empty(col("company_no").cast("string")), "customer_name"
        ),
        256,
    )


def get_available_cells(
    invoices: DataFrame, layout: Sequence[CellSpec]
) -> list[CellSpec]:
    """Return the layout cells whose source column exists in ``invoices``."""
    return [cell for cell in layout if cell.source in invoices.columns]


def format_invoice_cells(
    invoices: DataFrame, layout: Sequence[CellSpec] = REMINDER_LAYOUT
) -> DataFrame:
    """Add a string column per cell. Values that fail to format are shown raw, and nulls become empty strings."""
    cell_columns = {
        cell.name: coalesce(
            cell.show(col(cell.source)), _format_plain(col(cell.source)), lit("")
        )
        for cell in get_available_cells(invoices, layout)
    }
    return invoices.withColumns(cell_columns)


def render_invoice_rows(
    lines: DataFrame, layout: Sequence[CellSpec] = REMINDER_LAYOUT
) -> DataFrame:
    """Add ``row_html``, an HTML table row containing the formatted and escaped cells."""
    fragments = []
    for cell in get_available_cells(lines, layout):
        opening_tag = f'<td class="{cell.css_class}">' if cell.css_class else "<td>"
        fragments += [lit(opening_tag), escape_html(cell.name), lit("</td>")]
    return lines.withColumn("row_html", concat(lit("<tr>"), *fragments, lit("</tr>")))


def statement_lines(
    invoices: DataFrame,
    layout: Sequence[CellSpec] = REMINDER_LAYOUT,
    hot_groups: HotGroups | Literal[False] | None = None,
) -> DataFrame:
    """Format invoices for display and add ``line_pos``, the row number within each statement."""
    leading_columns = [
        name for name in ("due_date", "invoice_no") if name in invoices.columns
    ]
    order_by = [
        *leading_columns,
        *(cell.name for cell in get_available_cells(invoices, layout)),
    ]
    lines = format_invoice_cells(invoices, layout).withColumn(
        "statement_id", statement_id()
    )
    hot_groups = (
        HotGroups(invoices, STATEMENT_KEY) if hot_groups is None else hot_groups
    )
    numbered = add_window_columns(
        lines,
        ["statement_id"],
        order_by or STATEMENT_KEY,
        {"line_pos": RowNumber()},
        hot_groups,
    )
    return render_invoice_rows(numbered, layout)


def render_letters(
    statements: DataFrame,
    invoices: DataFrame,
    template: Template,
    year: int,
    rows_per_part: int,
    layout: Sequence[CellSpec] = REMINDER_LAYOUT,
) -> DataFrame:
    """Return one row per statement and letter part, with ``part_no``, ``part_count`` and ``html``.

    Each part also includes its first and last line and invoice, and its total open amount. Placeholders
    are substituted in a single pass with escaped values, so data that resembles a placeholder is not expanded.
    """
    keyed_statements, lines = (
        df.withColumn("statement_id", statement_id()) for df in (statements, invoices)
    )
    if hot_groups := HotGroups(lines, ["statement_id"]):
        (keyed_statements, hot_statements), (lines, hot_lines) = hot_groups.split(
            keyed_statements
        ), hot_groups.split(lines)
    # Non-skewed letters are rendered in the task that numbers their lines, so only hot groups shuffle their HTML.
    joined = keyed_statements.join(
        _render_rows_by_part(lines, layout, rows_per_part, False), "statement_id"
    )
    if hot_groups:
        hot_parts = _render_rows_by_part(hot_lines, layout, rows_per_part, hot_groups)
        joined = joined.unionByName(
            lookup(hot_statements, hot_parts, "statement_id", "inner")
        )

    placeholder_values = _build_placeholder_values(
        year, get_available_cells(invoices, layout)
    )
    part_no = col("part_no")
    part_count = get_part_number("invoice_count", rows_per_part)
    part_html = concat_ws(
        "",
        when(part_no == 1, _fill_template(template.head, placeholder_values)).otherwise(
            "\n"
        ),
        "rows_html",
        when(part_no == part_count, _fill_template(template.tail, placeholder_values)),
    )
    return joined.withColumns({"part_count": part_count, "html": part_html}).drop(
        "statement_id", "rows_html"
    )


def assemble_letters(envelopes: DataFrame, parts: DataFrame) -> DataFrame:
    """Join each envelope to its full letter as a single ``html`` value. For display only; not used when writing.

    Single-part letters pass through unchanged. Multi-part letters are concatenated into one value, which Spark
    limits to 2 GB; consumers that may encounter larger letters should read the parts in order instead.
    """
    sorted_parts = sort_array(collect_list(struct("part_no", "html")))
    multipart = (
        parts.filter("part_count > 1")
        .groupBy("message_id")
        .agg(array_join(sorted_parts["html"], "").alias("html"))
    )
    return envelopes.join(
        parts.filter("part_count = 1").select(multipart.columns).union(multipart),
        "message_id",
    )


def statement_file_name(statements: DataFrame, run_time: datetime) -> DataFrame:
    """Add a filesystem-safe ``file_name``. Names can collide, so do not use it as a key."""
    label = concat_ws(
        "_Com", null_to_empty("customer_name"), col("company_no").cast("string")
    )
    stem = translate(trim(regexp_replace(label, r"[^\p{L}\p{N} _-]", "_")), " ", "_")
    file_name = concat(
        substring(stem, 1, MAX_FILE_STEM_LENGTH), lit(f"_{run_time:%H%M%S}.html")
    )
    return statements.withColumn("file_name", file_name)


def get_part_number(line_pos: str, rows_per_part: int) -> Column:
    """Return the 1-based part number for a line. For a letter's last line, this equals the part count."""
    return expr(f"CAST(({line_pos} - 1) DIV {rows_per_part} + 1 AS INT)")


def _render_rows_by_part(
    invoices: DataFrame,
    layout: Sequence[CellSpec],
    rows_per_part: int,
    hot_groups: HotGroups | Literal[False],
) -> DataFrame:
    """Render the HTML rows of each part. The result is far larger than the input and must not be broadcast."""
    owed_amount = get_owed_amount(invoices)
    invoice_text = col("invoice_text") if "invoice_no" in invoices.columns else lit("")
    sorted_rows = sort_array(collect_list(struct("line_pos", "row_html")))
    return (
        statement_lines(invoices, layout, hot_groups)
        .groupBy(
            "statement_id", get_part_number("line_pos", rows_per_part).alias("part_no")
        )
        .agg(
            F.min("line_pos").alias("first_line"),
            F.max("line_pos").alias("last_line"),
            min_by(invoice_text, "line_pos").alias("first_invoice"),
            max_by(invoice_text, "line_pos").alias("last_invoice"),
            sum_cents(lit(0) if owed_amount is None else owed_amount).alias(
                "part_amount"
            ),
            array_join(sorted_rows["row_html"], "\n").alias("rows_html"),
        )
        .hint("merge")
    )


def _build_placeholder_values(
    year: int, cells: Sequence[CellSpec]
) -> dict[str, Column]:
    return {
        "customer_name": escape_html("customer_name"),
        "invoice_count": col("invoice_count").cast("string"),
        "total_overdue": money_text("total_amount"),
        "contact_email": escape_html("reply_to"),
        "year": lit(str(year)),
        "logo_url": lit(f"cid:{LOGO_CONTENT_ID}"),
        "headings": lit(
            "".join(f"<th>{html.escape(cell.heading)}</th>" for cell in cells)
        ),
    }


def _fill_template(tokens: Sequence[str], values: dict[str, Column]) -> Column:
    return concat_ws(
        "",
        *(
            values[token] if index % 2 else lit(token)
            for index, token in enumerate(tokens)
        ),
    )
