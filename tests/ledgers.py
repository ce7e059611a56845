"""Row builders and writers for test ledgers. All names, addresses and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.settings import DEFAULT_AS_OF
from duebook.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, object]]


def at(text: str) -> datetime:
    """Parse a string like ``06-30`` or ``06-30 12:00`` as a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def days_before_cutoff(days: float) -> datetime:
    """Return the timestamp ``days`` days before the default cutoff."""
    return DEFAULT_AS_OF - timedelta(days=days)


def document(number: str | None, total: object = 100, **changes: object) -> dict:
    """Build an invoice line that is 30 days overdue at the default cutoff."""
    dates = dict.fromkeys(
        ("doc_date", "inv_date", "post_gl_date", "updated_at"), at("05-01")
    )
    keys = {
        "doc_no": number,
        "line_no": "1",
        "invoice_no": number,
        "acct_no": "A1",
        "sub_code": "S0",
    }
    amounts = {
        "doc_total": total,
        "c_doc_total": total,
        "currency_state": 0,
        "currency": "USD",
    }
    attributes = {
        "company_no": 1,
        "customer_name": "Acme",
        "doc_category": "IV",
        "doc_status": 21,
    }
    return keys | attributes | dates | amounts | {"due_date": at("05-31")} | changes


def header(number: str, **changes: object) -> dict:
    """Build the header row of a shipped invoice."""
    shipment = {"house_airbill": "H1", "master_airbill": "", "unit_prices": [100]}
    return (
        {"doc_no": number, "invoice_no": number, "company_no": 1, "doc_status": 21}
        | shipment
        | changes
    )


def make_posting(number: str, amount: object, **changes: object) -> dict:
    """Build a payment posting dated before the cutoff."""
    amounts = dict.fromkeys(
        ("amount", "c_amount", "orig_amount", "c_orig_amount"), amount
    )
    return (
        {
            "pay_doc_no": number,
            "pay_category": "IV",
            "doc_status": 21,
            "period_date": at("06-01"),
        }
        | amounts
        | changes
    )


def cheque(number: str, amount: object, **changes: object) -> dict:
    """Build a cheque line applied before the cutoff."""
    attributes = {"pay_doc_no": number, "pay_category": "IV", "doc_type": "AR"}
    return (
        attributes
        | {"amount": amount, "c_amount": amount, "applied_at": at("06-01")}
        | changes
    )


def credit(number: str, **changes: object) -> dict:
    """Build a credit of 100. The row is valid for both the credit table and the document table."""
    return (
        document(number, -100, doc_category="CM", void_total=0, c_void_total=0)
        | changes
    )


def credit_use(number: str, amount: object, check_date: datetime | None) -> dict:
    """Build a cheque row that applies ``amount`` of a credit."""
    keys = {"acct_no": "A1", "credit_doc_no": number, "credit_line_no": "1"}
    return keys | {"check_date": check_date, "applied": amount, "c_applied": amount}


def contact(
    contact_id: int, role_code: str | None, email: str | None, **changes: object
) -> dict:
    """Build a contact in the division and department used for reminders."""
    defaults = {"acct_no": "A1", "division": "AVA", "department": "320"}
    return (
        {"contact_id": contact_id, "role_code": role_code, "email": email}
        | defaults
        | changes
    )


def make_log_row(
    run_label: str, status: str, timestamp: datetime, **changes: object
) -> dict:
    """Build a log row for a previous run."""
    statement = {
        "customer_name": "Acme",
        "company_no": 1,
        "trial": "N",
        "invoice_count": 1,
        "total_amount": 100,
    }
    return (
        {"run_label": run_label, "status": status, "logged_at": timestamp}
        | statement
        | changes
    )


def write_ledger(ledger_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every ledger table and return the directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_rows(str(ledger_dir), table, tables.get(table, []))
    return str(ledger_dir)


def append_rows(ledger_dir: str, table: str, rows: Rows) -> None:
    """Append rows to a table as a new Parquet file, filling missing columns with null."""
    schema = to_arrow_schema(SCHEMAS[table])
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    table_dir = Path(ledger_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema=schema), table_dir / f"{uuid4().hex}.parquet"
    )


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value
