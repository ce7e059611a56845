"""Cleaning, matching and escaping of free text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
)

from duebook.functions.columns import ColumnOrName, any_of, as_column

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings, case-insensitively."""
    lowercase_text = lower(text)
    return any_of(
        lowercase_text.contains(substring.lower()) for substring in substrings
    )


def isin_strings(column: str, values: Iterable[str]) -> Column:
    """Check whether the column is in ``values``. Unlike ``isin``, this passes thousands of values in one JVM call."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return expr(f"`{column}` IN ({literals})" if literals else "false")


def escape_html(text: ColumnOrName) -> Column:
    """Escape the text for use in an HTML element or attribute."""
    escaped = as_column(text)
    for character, entity in _HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return array(*map(lit, values)).cast("array<string>")


def format_address_header(addresses: ColumnOrName) -> Column:
    """Join an array of email addresses into a comma-separated header value."""
    return array_join(addresses, ", ")
