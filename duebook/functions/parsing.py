"""Parsers for amounts and dates entered manually in spreadsheets. Invalid or ambiguous values parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, replace

from duebook.functions.columns import ColumnOrName
from duebook.functions.money import CENTS_TYPE
from duebook.functions.text import strip

_AMOUNT_PATTERN = r"\A[+-]?(?=\.?\d)(?:\d*|[1-9]\d{0,2}(?:,\d{3}){1,6})(?:\.\d*)?\z"
_MONTH_DAY_YEAR_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount like ``-1234.5`` or ``1,234.50``, rounded to cents.

    Commas are only accepted as thousands separators, since any other comma could be a decimal separator.
    """
    return replace(regexp_extract(strip(text), _AMOUNT_PATTERN, 0), lit(",")).try_cast(
        CENTS_TYPE
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a date like ``2025-05-31`` or ``05/31/2025``, with an optional time of day, as a timestamp."""
    iso_text = regexp_replace(strip(text), _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return regexp_extract(iso_text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")
