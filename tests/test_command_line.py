"""Test settings file loading and the command-line interface."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from duebook import MailSettings, Rules, cli
from duebook.settings import load_settings
from tests.ledgers import at, document


def test_example_settings_match_defaults():
    assert load_settings(str(Path(__file__).parents[1] / "settings.example.toml")) == (
        Rules(),
        MailSettings(),
    )


@pytest.mark.parametrize(
    "text",
    [
        "[rule]",
        "[rules]\nminimum = 1",
        "[rules]\nage_edges = [60, 30]",
        "[mail]\ntest_to = 'a@b'",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises((TypeError, ValueError)):
        load_settings(str(tmp_path / "settings.toml"))


def test_cli_options_match_job_keyword_arguments():
    parse_args = cli.build_parser().parse_args
    backfill_args = parse_args(
        [
            "overdue_weekly_backfill",
            "ledger",
            "--first-week",
            "2025-01-06",
            "--recompute",
        ]
    )
    assert (backfill_args.first_week, backfill_args.recompute) == (
        date(2025, 1, 6),
        True,
    )
    preview_args = parse_args(["single_customer_test_send", "ledger", "--company", "2"])
    assert (preview_args.customer, preview_args.company) == (None, 2)
    assert parse_args(
        ["invoice_lookup", "ledger", "--invoice-nos", "7", "8"]
    ).invoice_nos == ["7", "8"]
    assert parse_args(
        ["reminder_run", "ledger", "--mode", "prod", "--as-of", "2025-06-01T08:00"]
    ).as_of == at("06-01 08:00")


def test_job_applies_settings_file_and_defaults_as_of_to_now(
    spark, ledger, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[rules]\nexcluded_companies = []\nminimum_open_amount = 100.01"
    )
    source = ledger(
        ar_documents=[
            document("small"),
            document("large", "100.01", company_no=3, due_date=at("07-01")),
        ]
    )
    cli.main(
        ["customer_summary", source, "--settings", str(settings_path), "--save", out]
    )
    assert spark.read.parquet(out).collect() == [
        ("Acme", Decimal("100.01"), 1, at("07-01"))
    ]
