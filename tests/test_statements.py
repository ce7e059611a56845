"""Tests for email address lists, statements and exported reports. All email addresses are fictitious."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from duebook import MailSettings
from duebook.operators.contacts import address_validation_error
from duebook.operators.statements import clean_addresses
from duebook.plans.statements.contacts import account_email_lists
from duebook.plans.statements.grouping import (
    customer_statements,
    report_files_to_statements,
)
from duebook.sources import headings
from tests.comparison import assert_same_rows
from tests.ledgers import at, contact, document


def test_role_codes_map_to_email_lists(spark, ledger):
    roles = {
        "SA10": "T",
        "sa19": "T",
        "SA25": "C",
        "SA01": "CF",
        "SA10,SA99": "TC",
        "SA02": "",
        "SA1": "",
        None: "",
    }
    contacts = [
        contact(i, code, "a@example.com", acct_no=str(code))
        for i, code in enumerate(roles)
    ]
    contacts.append(
        contact(99, "SA10", "a@example.com", acct_no="elsewhere", division="ava")
    )
    rows = account_email_lists(spark, ledger(contacts=contacts)).collect()
    actual = {
        row[0]: "".join(
            role for role, emails in zip("TCF", row[1:], strict=True) if emails
        )
        for row in rows
    }
    assert actual == {
        code: role_flags for code, role_flags in roles.items() if role_flags
    }


def test_address_deduplication_preserves_order_and_first_casing(spark, ledger):
    contacts = [
        contact(7, "SA10", "BÜRO@example.com; c@example.com　\n", acct_no="\tA1 "),
        contact(3, "SA11", "z@example.com; Büro@example.com,,"),
        contact(1, "SA12", " ;\t"),
    ]
    (row,) = account_email_lists(spark, ledger(contacts=contacts)).collect()
    assert row == ("A1", "z@example.com, Büro@example.com, c@example.com", "", "")


def test_address_validation_errors(spark):
    expected_errors = {
        "Büro@a-1.example": None,
        "a b@@x": "white_space",
        "nobody": "at_sign",
        "a@b@c.example": "at_sign",
        "@x": "no_mailbox",
        "a@example": "bad_domain",
        "a@x..example": "bad_domain",
        "a@x.example.": "bad_domain",
        "a@bü.example": "bad_domain",
        "a@" + "x." * 20_000 + "example": None,
    }
    addresses_df = spark.createDataFrame(
        [(address,) for address in expected_errors], "address string"
    )
    assert (
        dict(
            addresses_df.select(
                "address", address_validation_error(col("address"))
            ).collect()
        )
        == expected_errors
    )


def test_envelope_uses_earliest_invoice_with_non_null_account(spark, ledger):
    source = ledger(
        ar_documents=[
            document("1", acct_no=None, due_date=at("05-02")),
            document("2", acct_no="A2", due_date=at("05-03")),
            document("3", "0.50", acct_no="A1", c_doc_total=7),
            document("4", acct_no="A3", company_no=9),
            document("5", acct_no="A3", company_no=2),
        ],
        contacts=[
            contact(1, "SA10", "wrong@example.com"),
            contact(2, "SA10", "right@example.com", acct_no="A2"),
            contact(3, "SA20", "AUDIT@example.org;right@example.com", acct_no="A2"),
            contact(4, "SA01", "desk@example.org,spare@example.org", acct_no="A2"),
        ],
    )
    reply_addresses = {1: "one@example.org", 2: ""}
    mail = MailSettings(
        reply_addresses=reply_addresses,
        mailbox="box@example.org",
        trial_targets=(("Acme", 9),),
    )
    by_company = {
        row.company_no: row
        for row in customer_statements(spark, source, mail=mail).collect()
    }
    assert by_company[1][2:6] == ("A2", 3, 207, "right@example.com")
    assert (
        by_company[1].cc_list
        == "audit@example.org, right@example.com, desk@example.org, spare@example.org"
    )
    assert {company: row[-3:] for company, row in by_company.items()} == {
        1: ("desk@example.org", "one@example.org", False),
        2: ("box@example.org", "", False),
        9: ("ar@example.org", "ar@example.org", True),
    }


def test_configured_addresses_are_split_and_deduplicated():
    raw_addresses = ["a@example.org, b@example.org", "", " A@example.org "]
    assert clean_addresses(raw_addresses) == ["a@example.org", "b@example.org"]


@pytest.mark.parametrize(
    ("given", "renamed"),
    [
        (["Invoice No.", "C_OA", "Remark"], ["invoice_no", "c_oa", "Remark"]),
        (["Customer Name", "customer_name"], ["Customer Name", "customer_name"]),
        (["Due Date", "DueDate"], ["Due Date", "due_date"]),
    ],
)
def test_column_is_renamed_unless_higher_priority_alias_exists(spark, given, renamed):
    report_df = spark.range(1).select(*(lit(1).alias(name) for name in given))
    assert headings.standardize_report_columns(report_df).columns == renamed


def test_coerces_company_no_from_string(spark):
    expected = {
        "1": 1,
        "1.0": 1,
        " 8 ": 8,
        "1.5": None,
        "n/a": None,
        "": None,
        "NaN": None,
        "9" * 12: None,
        None: None,
    }
    raw_df = spark.createDataFrame(
        [(text, text) for text in expected], "text string, company_no string"
    )
    assert dict(headings.coerce_company_no(raw_df).collect()) == expected


def test_builds_statements_from_exported_reports(spark, tmp_path, caplog):
    csv_by_layout = {
        "full": 'Company No.,Customer Name,Due Date,OA,C_OA\n1.0,"A, ""B""\n ",2025-06-20 23:00:00,1,2.50\n'
        '1,"A, ""B""\n ",2025-06-29,1,\nx,C,,1,4\n',
        "bare": "\ufeffOA,Customer Name\r\n1.25,C\r\n2,C\r\n",
    }
    for layout, text in csv_by_layout.items():
        (tmp_path / layout).write_text(text, encoding="utf-8")
    statements_df = report_files_to_statements(spark, str(tmp_path))
    assert_same_rows(
        statements_df.collect(),
        [
            ("full", 'A, "B"\n ', 1, 2, Decimal("2.50"), 10),
            ("full", "C", None, 1, 4, None),
            ("bare", "C", None, 2, Decimal("3.25"), None),
        ],
    )
    assert "no company" in caplog.text
    assert "no due date" in caplog.text
