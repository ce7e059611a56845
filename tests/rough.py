"""Generate a random ledger from low-cardinality values to force duplicate keys, timestamp ties and boundary cases.

All names and addresses are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from duebook.settings import DEFAULT_AS_OF
from duebook.sources.schemas import SCHEMAS, get_padded_columns

NAMES = [
    *(
        "Quorvanth Airways",
        "Quorvanth Airways",
        "Quorvanth Airways ",
        "QUORVANTH AIRWAYS",
        "Quorvanth Airway",
    ),
    *(
        "Belmizar Rotors",
        "Ostrevyk Cargo",
        "Tazmurel Avionics",
        "Nordic AFFILIATE Ltd",
        "",
        " ",
    ),
    *(
        'Quote "Q", Comma\\',
        "Line\r\nBreak\n",
        "<b>{{year}} & Co</b>",
        "Café 航空 🛩 Ltd",
        "Ｚenith",
        "Long " * 40,
    ),
]
EMAIL_ADDRESSES = [
    *(
        "ap@one.example",
        "AP@One.example",
        "Büro@two.example",
        "BÜRO@two.example",
        "Audit@example.org",
        "",
        " ",
    ),
    *(
        "\tdesk@example.org　",
        " ",
        "no at sign",
        "plain",
        "two@@at.example",
        "@none.example",
        "x@y..example",
    ),
]
AMOUNTS = [0, 0.004, 0.005, 0.99, 1, 10, 10, 25.505, 40, 99.01, 99.995, 100, -10]
TOTALS = [100, 100, 100, 100.004, 250.255, 1234567.891, 0.994, 0.995, 1, 0]
STATUSES = [21] * 12 + [13, 13, 1, 11, 5]
NON_NULL_COLUMNS = {
    "invoice_headers": {"doc_no"},
    "order_documents": {"doc_no", "doc_category"},
    "contacts": {"contact_id"},
    "reminder_log": {
        "run_label",
        "logged_at",
        "trial",
        "status",
        "invoice_count",
        "total_amount",
    },
}
DEDUPLICATED_TABLES = {"invoice_headers", "order_documents", "contacts"}


def generate_dirty_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate all tables of a ledger with about ``size`` invoices."""
    return _RandomRowGenerator(seed, size).tables()


class _RandomRowGenerator:
    def __init__(self, seed: int, size: int) -> None:
        self.random = random.Random(seed)
        self.pick: Callable[[Sequence], object] = self.random.choice
        self.size = size

    def tables(self) -> dict[str, list[dict]]:
        row_factories = {
            "ar_documents": (self.document, 1.8),
            "payments": (self.payment, 1.2),
            "check_lines": (self.payment, 2.0),
            "invoice_headers": (self.header, 1.1),
            "invoice_orders": (self.purchase_order, 1.2),
            "credits": (self.credit, 0.4),
            "check_headers": (self.credit_use, 0.5),
            "refunds": (self.refund, 0.3),
            "order_documents": (self.order_document, 1.0),
            "customer_search": (self.listing, 0.15),
            "contacts": (self.contact, 0.4),
            "reminder_log": (self.log_row, 3.0),
        }
        return {
            table: self.spoil(
                table, [make_row(index) for index in range(int(scale * self.size))]
            )
            for table, (make_row, scale) in row_factories.items()
        }

    def spoil(self, table: str, rows: list[dict]) -> list[dict]:
        padded_columns = get_padded_columns(SCHEMAS[table])
        non_null_columns = NON_NULL_COLUMNS.get(table, set())
        for row in rows:
            for column in SCHEMAS[table].names:
                random_value = 1 if column in non_null_columns else self.random.random()
                if random_value < 0.03:
                    row[column] = None
                elif (
                    random_value < 0.12
                    and column in padded_columns
                    and row.get(column) is not None
                ):
                    row[column] = self.pick([" {}", "{}  "]).format(row[column])
        return (
            rows
            if table in DEDUPLICATED_TABLES
            else rows + self.random.sample(rows, len(rows) // 15)
        )

    def number(self, scale: float = 1.0) -> int:
        return self.random.randrange(int(self.size * scale))

    def account(self, number: int) -> str:
        return (
            "A0" if number % 3 == 0 else "" if number % 37 == 0 else f"A{number % 20}"
        )

    def time(self) -> datetime:
        boundary_offsets = [
            0,
            0,
            1,
            -1,
            7200,
            7201,
            -7200,
            -43200,
            -43201,
            43199,
            43200,
            -168 * 3600,
            -720 * 3600,
        ]
        if self.random.random() < 0.2:
            return DEFAULT_AS_OF + timedelta(
                seconds=self.pick(boundary_offsets),
                microseconds=self.pick([0, 0, 0, 1]),
            )
        days = self.pick(
            [
                30,
                31,
                60,
                61,
                90,
                91,
                113,
                180,
                181,
                360,
                361,
                *self.random.sample(range(-60, 820), 12),
            ]
        )
        return DEFAULT_AS_OF - timedelta(days=days, hours=self.pick([0, 0, 9.5, 12]))

    def document(self, place: int) -> dict:
        number, issued_at = self.number(), self.time()
        row = {
            "doc_no": f"D{number}",
            "line_no": self.pick("1112"),
            "invoice_no": str(10_000_000 + self.pick([number] * 9 + [10])),
            "acct_no": self.account(number),
            "doc_category": "IV",
            "doc_total": self.pick(TOTALS),
            "c_doc_total": self.pick(TOTALS),
            "doc_date": issued_at,
            "updated_at": self.time(),
        }
        return (row if place % 5 else self.credit(place)) | {
            "company_no": self.pick([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]),
            "sub_code": self.pick(["S0", "S1"]),
            "customer_name": (
                self.pick(NAMES) if number % 20 < 14 else f"Customer {number % 20}"
            ),
            "doc_status": self.pick(STATUSES),
            "parent_category": self.pick(["TK", "TK", "TK", "SO", "WO"]),
            "parent_doc_no": f"T{self.number()}",
            "salesperson": self.pick(["R1", "R2"]),
            "inv_date": issued_at,
            "due_date": self.pick([issued_at + timedelta(days=30)] * 4 + [self.time()]),
            "post_gl_date": self.time(),
            "currency_state": self.pick([0, 0, 0, 0, 1, 1, 2]),
            "currency": self.pick(["USD", "USD", "EUR", "JPY", ""]),
        }

    def payment(self, place: int) -> dict:
        amounts = {
            column: self.pick(AMOUNTS)
            for column in ("amount", "c_amount", "orig_amount", "c_orig_amount")
        }
        timestamps = {
            column: self.time()
            for column in ("period_date", "entered_at", "applied_at")
        }
        type_fields = {
            "pay_category": self.pick(["IV"] * 9 + ["CM"]),
            "doc_type": self.pick(["AR"] * 9 + ["AP"]),
        }
        number = self.number(1.1) if place % 4 else 3
        return (
            amounts
            | timestamps
            | type_fields
            | {"pay_doc_no": f"D{number}", "doc_status": self.pick(STATUSES)}
        )

    def header(self, place: int) -> dict:
        number = place if place < 0.95 * self.size else self.number()
        return {
            "doc_no": f"D{number}" + " " * max(0, place - int(0.95 * self.size) + 1),
            "invoice_no": str(10_000_000 + self.pick([number] * 9 + [self.number()])),
            "company_no": self.pick([1, 2, 4]),
            "doc_status": self.pick(STATUSES),
            "house_airbill": self.pick(["H1", "H2", "H3", "", "  ", " "]),
            "master_airbill": self.pick(["M1", "", " "]),
            "unit_prices": self.pick([[], [0], [None], [0, None, -1], [5], [0, 5]]),
        }

    def purchase_order(self, _: int) -> dict:
        po_numbers = [
            "PO9",
            "PO10",
            " PO2 ",
            "",
            "<i>{{invoice_rows}}</i>",
            "Ｚ",
            "🛩",
            'it\'s "so"',
        ]
        return {"doc_no": f"D{self.number()}", "customer_po": self.pick(po_numbers)}

    def credit(self, _: int) -> dict:
        number = self.number(0.25)
        return {
            "doc_no": f"C{number}",
            "line_no": self.pick("11112"),
            "invoice_no": f"CN{number}",
            "acct_no": self.account(number),
            "doc_category": "CM",
            "doc_date": self.pick(
                [DEFAULT_AS_OF - timedelta(days=6 * number)] * 5 + [self.time()]
            ),
            "doc_total": self.pick([-100, -100, -100, -40, -100.005, 50]),
            "c_doc_total": self.pick([-200, -200, -90]),
            "void_total": self.pick([0, 0, 0, -25, -100]),
            "c_void_total": self.pick([0, 0, -50]),
            "updated_at": self.pick([self.time(), self.time(), None]),
        }

    def credit_use(self, place: int) -> dict:
        credit_row = self.credit(place)
        keys = {
            "acct_no": credit_row["acct_no"],
            "credit_doc_no": credit_row["doc_no"],
            "credit_line_no": credit_row["line_no"],
        }
        amounts = {"applied": self.pick(AMOUNTS), "c_applied": self.pick(AMOUNTS)}
        return keys | amounts | {"check_date": self.pick([self.time()] * 4 + [None])}

    def refund(self, place: int) -> dict:
        amounts = {
            "doc_total": self.pick([*AMOUNTS, None]),
            "c_doc_total": self.pick(AMOUNTS),
        }
        return (
            self.credit(place)
            | amounts
            | {"ledger": self.pick(["AP", "AP", "AR"]), "doc_date": self.time()}
        )

    def order_document(self, place: int) -> dict:
        return {
            "doc_no": f"T{place}" if place % 10 else f" T{place - 1}",
            "doc_category": self.pick(["TK", "TK", "TK ", "SO"]),
            "parent_category": self.pick(["TK", "TK", "TK", "SO", "SO", "WO"]),
            "parent_doc_no": f"T{place + self.pick([-1, -1, -2, 0, 1])}",
            "sales_order_no": f"SO{place}",
        }

    def listing(self, _: int) -> dict:
        return {
            "acct_no": f"A{self.number() % 20}",
            "sub_code": self.pick(["S0", "S1"]),
            "sales_region": self.pick(["North", "South ", ""]),
            "party_type": self.pick("CCBV"),
        }

    def contact(self, place: int) -> dict:
        personal_emails = [f"person{place}@three.example"] * 20
        email_field = self.pick(";,").join(
            self.random.choices(
                EMAIL_ADDRESSES + personal_emails, k=self.pick([1, 1, 2, 4])
            )
        )
        return {
            "contact_id": -place,
            "acct_no": self.pick(["{}"] * 5 + ["\t{} "]).format(
                f"A{self.pick([0, *range(17), 25, 26])}"
            ),
            "email": email_field,
            "role_code": self.pick(
                [
                    "SA10",
                    "SA10",
                    "sa19",
                    "SA25",
                    "SA01",
                    "XX,sa01",
                    "SA11,SA99",
                    "SA02",
                    "SA1",
                ]
            ),
            "division": self.pick(["AVA"] * 8 + [" AVA", "ava"]),
            "department": self.pick(["320"] * 8 + ["320 ", "321"]),
        }

    def log_row(self, _: int) -> dict:
        run_date = (
            DEFAULT_AS_OF - timedelta(weeks=self.pick([0, 0, 1, 2, 4, 5, 12, 13, 16]))
        ).date()
        mode = self.pick(
            ["prod"] * 8 + ["dry-run", "dry-run", "test", "trial", "trial-safe"]
        )
        time_offset = timedelta(
            minutes=self.pick([0, 5, 10, 29, 30, 61]),
            microseconds=self.pick([0, 0, 999_999]),
        )
        return {
            "run_label": f"{run_date} ({mode} {self.pick(['1'] * 6 + ['3', '02'])})",
            "logged_at": datetime(run_date.year, run_date.month, run_date.day, 9)
            + time_offset,
            "customer_name": self.pick(NAMES),
            "company_no": self.pick([1, 1, 1, 2, 6]),
            "trial": self.pick("YN"),
            "to_list": ", ".join(self.random.choices(EMAIL_ADDRESSES, k=2)),
            "cc_list": self.pick(EMAIL_ADDRESSES),
            "status": self.pick(
                [
                    "SUCCESS",
                    "SUCCESS",
                    "FAILED",
                    "FAILED",
                    "DRY_RUN",
                    "SKIPPED_NO_EMAIL",
                    "success",
                ]
            ),
            "invoice_count": self.pick([0, 1, 7]),
            "total_amount": self.pick([0, 10.5, 1234567.89]),
            "saved_file": self.pick(["", "a.html", "b.html"]),
            "error_message": self.pick(["", 'said "no", twice\r', "#\\"]),
        }
