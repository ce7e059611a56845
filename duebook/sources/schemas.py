"""Schema definitions for the ledger extracts."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)

# Name suffixes of the key and code columns, whose values arrive padded with insignificant spaces.
_PADDED_COLUMN_SUFFIXES = (
    "_no",
    "_category",
    "_type",
    "sub_code",
    "ledger",
    "currency",
    "salesperson",
)


def table_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ar_documents": table_schema(
        doc_no=TEXT,
        line_no=TEXT,
        invoice_no=TEXT,
        company_no=INT,
        acct_no=TEXT,
        sub_code=TEXT,
        customer_name=TEXT,
        doc_category=TEXT,
        doc_status=INT,
        parent_category=TEXT,
        parent_doc_no=TEXT,
        salesperson=TEXT,
        doc_date=TIME,
        inv_date=TIME,
        due_date=TIME,
        post_gl_date=TIME,
        updated_at=TIME,
        doc_total=MONEY,
        c_doc_total=MONEY,
        currency_state=INT,
        currency=TEXT,
    ),
    "payments": table_schema(
        pay_doc_no=TEXT,
        pay_category=TEXT,
        doc_status=INT,
        amount=MONEY,
        c_amount=MONEY,
        orig_amount=MONEY,
        c_orig_amount=MONEY,
        period_date=TIME,
        entered_at=TIME,
    ),
    "check_lines": table_schema(
        pay_doc_no=TEXT,
        pay_category=TEXT,
        doc_type=TEXT,
        amount=MONEY,
        c_amount=MONEY,
        applied_at=TIME,
    ),
    "invoice_headers": table_schema(
        doc_no=TEXT,
        invoice_no=TEXT,
        company_no=INT,
        doc_status=INT,
        house_airbill=TEXT,
        master_airbill=TEXT,
        unit_prices=ArrayType(MONEY),
    ),
    "invoice_orders": table_schema(doc_no=TEXT, customer_po=TEXT),
    "credits": table_schema(
        doc_no=TEXT,
        line_no=TEXT,
        invoice_no=TEXT,
        acct_no=TEXT,
        doc_date=TIME,
        doc_total=MONEY,
        c_doc_total=MONEY,
        void_total=MONEY,
        c_void_total=MONEY,
        updated_at=TIME,
    ),
    "check_headers": table_schema(
        acct_no=TEXT,
        credit_doc_no=TEXT,
        credit_line_no=TEXT,
        check_date=TIME,
        applied=MONEY,
        c_applied=MONEY,
    ),
    "refunds": table_schema(
        doc_no=TEXT,
        line_no=TEXT,
        invoice_no=TEXT,
        acct_no=TEXT,
        ledger=TEXT,
        doc_date=TIME,
        doc_total=MONEY,
        c_doc_total=MONEY,
    ),
    "order_documents": table_schema(
        doc_no=TEXT,
        doc_category=TEXT,
        parent_category=TEXT,
        parent_doc_no=TEXT,
        sales_order_no=TEXT,
    ),
    "customer_search": table_schema(
        acct_no=TEXT, sub_code=TEXT, sales_region=TEXT, party_type=TEXT
    ),
    "contacts": table_schema(
        contact_id=LongType(),
        acct_no=TEXT,
        email=TEXT,
        role_code=TEXT,
        division=TEXT,
        department=TEXT,
    ),
    "reminder_log": table_schema(
        run_label=TEXT,
        logged_at=TIME,
        customer_name=TEXT,
        company_no=INT,
        trial=TEXT,
        to_list=TEXT,
        cc_list=TEXT,
        status=TEXT,
        invoice_count=INT,
        total_amount=DecimalType(19, 2),
        saved_file=TEXT,
        error_message=TEXT,
    ),
}


def get_padded_columns(schema: StructType) -> list[str]:
    """Return the names of the space-padded key and code columns in the schema."""
    return [
        field.name
        for field in schema
        if field.dataType == TEXT and field.name.endswith(_PADDED_COLUMN_SUFFIXES)
    ]
