"""Tests for reminder run outputs, validation and failure recovery. All email addresses are fictitious."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from duebook import MailSettings, Rules
from duebook.operators import overdue
from duebook.operators.letters import assemble_letters
from duebook.operators.statements import STATEMENT_KEY
from duebook.plans.overdue.reports import overdue_report_export
from duebook.plans.reminders import runs
from duebook.plans.reminders.archive import archived_letter_lookup, run_catalog
from duebook.plans.reminders.delivery import (
    RESULT_SCHEMA,
    DeliveryLog,
    delivery_results_merge,
)
from duebook.plans.reminders.logs import run_summary
from duebook.plans.trace.mail import write_outbox, write_statement_archive
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.run_store import LOG_HEADINGS, OUTBOX, RunStore, read_run_logs
from tests.comparison import assert_same_rows
from tests.ledgers import append_rows, at, contact, document, make_log_row
from tests.test_letters import ParsedLetter
from tests.test_sources import JOB_EXCEPTIONS

MAIL_SETTINGS = MailSettings(
    trial_targets=(("Acme", 1), ("Acme", 1), ("Mute", 1), ("Absent", 2))
)


@pytest.fixture(scope="module")
def source(ledger):
    accounts = {"Acme": "A1", "Bolt": "A2", "Cog": "A2", "Mute": "A3"}
    return ledger(
        ar_documents=[
            *(
                document(name, customer_name=name, acct_no=account)
                for name, account in accounts.items()
            ),
            document("abroad", company_no=2),
        ],
        contacts=[
            contact(1, "SA10", "ap@acme.example"),
            contact(2, "SA20", "boss@acme.example"),
            contact(3, "SA10", "ap@bolt.example", acct_no="A2"),
            contact(4, "SA20", "boss@mute.example", acct_no="A3"),
        ],
        reminder_log=[
            *(
                make_log_row(
                    f"2025-06-30 (dry-run {run_no})", "DRY_RUN", at("06-30 06:00")
                )
                for run_no in (1, 3)
            ),
            make_log_row("2025-06-30 (prod 1)", "SUCCESS", at("06-30 09:00")),
            make_log_row(
                "2025-06-30 (prod 1)", "FAILED", at("06-30 09:01"), customer_name="Bolt"
            ),
            make_log_row(
                "2025-06-23 (prod 1)", "SUCCESS", at("06-23 09:00"), customer_name="Cog"
            ),
        ],
    )


@pytest.fixture
def live(out) -> dict:
    """What a run that reaches customers has to be told."""
    return {"as_of": DEFAULT_AS_OF, "out": out}


def queued(spark, out: str) -> list[tuple]:
    return sorted(
        RunStore(spark, out)
        .read_envelopes(OUTBOX)
        .select("run_label", *STATEMENT_KEY)
        .collect()
    )


def collect_run_outputs(run) -> list:
    output_dfs = (run.log(), run.envelopes(), run.letter_parts())
    return [run.totals(), *(sorted(map(repr, df.collect())) for df in output_dfs)]


def test_dry_run_writes_archive_log_and_totals_but_no_outbox(spark, source, out):
    run = runs.run_reminders(spark, source, mail=MAIL_SETTINGS, out=out)

    assert run.label == "2025-06-30 (dry-run 2)"
    assert not Path(out, "outbox").exists()
    (log_file,) = Path(out, "log").rglob("*.csv")
    with log_file.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == list(LOG_HEADINGS.values())
    assert max(rows) == [
        *(
            "2025-06-30 12:00:00",
            "Mute",
            "1",
            "Y",
            "",
            "boss@mute.example",
            "SKIPPED_NO_EMAIL",
            "1",
            "100.00",
        ),
        *("", "No addressee for account A3"),
    ]
    totals = run.totals()
    assert [
        totals[name]
        for name in ("statements", "succeeded", "queued", "failed", "skipped")
    ] == [5, 4, 0, 0, 1]
    assert [
        totals["trial_list"][name]
        for name in ("configured_targets", "statements", "skipped")
    ] == [3, 2, 1]

    rerun_rows = write_statement_archive(spark, source, out=out).collect()
    assert {row.run_label for row in rerun_rows} == {"2025-06-30 (dry-run 4)"}
    assert sorted(row.file_name for row in rerun_rows) == sorted(
        row[9].rpartition("/")[2] for row in rows if row[9]
    )
    assert read_run_logs(spark, f"{out}/log").count() == 10


@pytest.mark.parametrize(
    ("mode", "messages", "recipients"),
    [
        ("test", 4, "test@example.org, audit@example.org"),
        ("trial-safe", 1, "safe@example.org, audit@example.org, safecc@example.org"),
        ("trial", 1, "ap@acme.example, audit@example.org, boss@acme.example"),
    ],
)
def test_outbox_recipients_are_restricted_by_mode(
    spark, source, live, mode, messages, recipients
):
    outbox = write_outbox(
        spark, source, mode=mode, mail=MAIL_SETTINGS, **live
    ).collect()
    assert len({row.message_id for row in outbox}) == len(outbox) == messages
    assert {row.recipients for row in outbox} == {recipients}
    parts = RunStore(spark, live["out"]).read_parts(OUTBOX).collect()
    assert sorted(row.message_id for row in parts) == sorted(
        row.message_id for row in outbox
    )
    assert all(row.part_count == 1 and "100.00" in row.html for row in parts)


def test_message_has_one_envelope_regardless_of_size(spark, ledger, live):
    lines = [
        *(document(f"D{i:05}") for i in range(10_001)),
        document("only", company_no=2),
    ]
    source = ledger(
        ar_documents=lines, contacts=[contact(1, "SA10", "ap@acme.example")]
    )
    run = runs.run_reminders(spark, source, "prod", **live)
    envelopes = run.envelopes().orderBy("company_no").collect()
    parts = run.letter_parts().orderBy("part_no").collect()
    assert [(row.invoice_count, row.part_count) for row in envelopes] == [
        (10_001, 2),
        (1, 1),
    ]
    assert not {"recipients", "to_list"} & set(run.letter_parts().columns)
    for envelope in envelopes:
        html = "".join(
            part.html for part in parts if part.message_id == envelope.message_id
        )
        assert (
            len(ParsedLetter(html).rows),
            html.count("<html"),
            html.count("</html>"),
        ) == (envelope.invoice_count, 1, 1)


def test_envelopes_are_not_written_when_parts_write_fails(spark, source, out):
    run = runs.run_reminders(spark, source, "test")
    failing_parts_df = run.letter_parts().withColumn(
        "html", raise_error("stop").cast("string")
    )
    with pytest.raises(JOB_EXCEPTIONS):
        RunStore(spark, out).write_letters(
            OUTBOX, run.label, run.envelopes(), failing_parts_df
        )
    assert RunStore(spark, out).read_envelopes(OUTBOX).isEmpty()


def test_attachments_include_only_existing_files(spark, source, tmp_path, caplog):
    for name in ("logo.JPEG", "t1.pdf", "plain.txt"):
        (tmp_path / name).write_text(name)
    attachments = (
        (f"{tmp_path}/t1.pdf", "Bedingungen ü.pdf"),
        f"{tmp_path}/absent.pdf",
        f"{tmp_path}/plain.txt",
    )
    mail = MailSettings(logo_path=f"{tmp_path}/logo.JPEG", attachments=attachments)
    result_df = runs.reminder_attachments(spark, source, mail=mail).drop(
        "customer_name", "company_no", "message_id"
    )
    expected_files = [
        (
            1,
            "inline",
            "logo.JPEG",
            "image/jpeg",
            "logo",
            f"file:{tmp_path}/logo.JPEG",
            9,
        ),
        (
            2,
            "attachment",
            "Bedingungen ü.pdf",
            "application/octet-stream",
            None,
            f"file:{tmp_path}/t1.pdf",
            6,
        ),
        (
            3,
            "attachment",
            "plain.txt",
            "application/octet-stream",
            None,
            f"file:{tmp_path}/plain.txt",
            9,
        ),
    ]
    assert_same_rows(result_df.collect(), expected_files * 4)
    assert "absent.pdf is missing" in caplog.text


def test_log_row_maps_to_exactly_one_archived_letter(spark, ledger, tmp_path, out):
    lines = [
        document(f"{char}{i}", customer_name=f"A{char}B")
        for char in "&/"
        for i in range(3)
    ]
    source = ledger(
        ar_documents=lines, contacts=[contact(1, "SA10", "ap@acme.example")]
    )
    first, second = (
        runs.run_reminders(spark, source, mail=MailSettings(rows_per_part=2), out=out)
        for _ in range(2)
    )
    letters = archived_letter_lookup(spark, out).collect()
    assert (
        len({row.saved_file for row in letters}),
        len({row.file_name for row in letters}),
    ) == (4, 1)
    assert all(Path(out, row.saved_file).parents[1].is_dir() for row in letters)
    assert (
        sorted(row[5:] for row in letters)
        == [(3, 300, "&0", "&2")] * 2 + [(3, 300, "/0", "/2")] * 2
    )
    assert archived_letter_lookup(spark, out, company=2).isEmpty()

    archived_letter_lookup(
        spark,
        out,
        label=first.label,
        customer="A/B",
        html_file=f"{tmp_path}/letter.html",
    )
    assert [
        row[1] for row in ParsedLetter((tmp_path / "letter.html").read_text()).rows
    ] == ["/0", "/1", "/2"]
    for file in Path(second.folders()["archive"].removeprefix("file:"), "parts").glob(
        "part-*"
    ):
        file.unlink()
    with pytest.raises(FileNotFoundError, match=r"dry-run 2.*missing or incomplete"):
        archived_letter_lookup(spark, out)


@pytest.mark.parametrize(
    "job",
    [runs.reminder_prod_run, runs.reminder_trial_run, runs.reminder_resume_after_stop],
)
def test_live_run_requires_cutoff_and_output_folder(spark, source, live, job):
    for name, value in live.items():
        with pytest.raises(ValueError, match="reaches customers"):
            job(spark, source, **{name: value})
    with pytest.raises(ValueError, match="reaches customers"):
        runs.reminder_run(spark, source, mode="prod")
    assert not Path(live["out"]).exists()


@pytest.mark.parametrize(
    ("mode", "mail"),
    [
        ("live", MAIL_SETTINGS),
        ("trial", MailSettings(trial_targets=())),
        ("trial-safe", MailSettings(trial_targets=())),
        ("trial-safe", MailSettings(safe_to=(" ",))),
        ("test", MailSettings(test_to=())),
    ],
)
def test_run_with_invalid_settings_writes_nothing(spark, source, out, mode, mail):
    with pytest.raises(ValueError, match=mode):
        runs.run_reminders(spark, source, mode, mail=mail, out=out)
    assert not Path(out).exists()


def test_missing_contacts_table_fails_instead_of_skipping_all_customers(
    spark, source, tmp_path, out
):
    for table_path in Path(source).iterdir():
        if table_path.stem != "contacts":
            (tmp_path / table_path.name).symlink_to(table_path)
    with pytest.raises(FileNotFoundError, match="contacts"):
        runs.run_reminders(spark, str(tmp_path), "prod", as_of=DEFAULT_AS_OF, out=out)
    assert not Path(out).exists()


def test_run_label_is_never_assigned_to_two_runs(spark, out):
    Path(out, "log", "run_label=copied in").mkdir(parents=True)
    labels = ["copied in", "first", "second", "third"]
    store = RunStore(spark, out)
    claimed = [store.claim(labels, owner) for owner in (None, "resume", None, "resume")]
    assert claimed == ["first", "second", "third", "second"]


def test_run_is_empty_without_overdue_invoices(spark, ledger, live):
    run = runs.run_reminders(spark, ledger(), "prod", **live)
    assert run.report().isEmpty()
    assert run.totals()["statements"] == 0


def test_cached_ledger_computes_each_overdue_list_once(
    spark, source, live, monkeypatch
):
    monkeypatch.setattr(overdue, "chased", spy := Mock(wraps=overdue.chased))
    cached_ledger = runs.CachedLedger(spark, source)
    modes = ("dry-run", "trial-safe", "trial", "prod")
    completed_runs = [
        runs.run_reminders(spark, cached_ledger, mode, mail=MAIL_SETTINGS, **live)
        for mode in modes
    ]
    assert [run.totals()["statements"] for run in completed_runs] == [5, 2, 2, 5]
    assert spy.call_count == 2


def test_cached_ledger_respects_per_run_options(spark, source, tmp_path, out):
    def count_statements(**options):
        totals = runs.run_reminders(spark, cached_ledger, out=out, **options).totals()
        return totals["statements"], totals["trial_list"]["statements"]

    cached_ledger = runs.CachedLedger(spark, source)
    domestic_rules = Rules(excluded_companies=(2,))
    (tmp_path / "edited.csv").write_text(
        "customer_name,company_no,acct_no,due_date\nBolt,1,A2,2025-05-31\n"
    )
    assert count_statements() == (5, 0)
    assert count_statements(report=str(tmp_path / "edited.csv")) == (1, 0)
    assert count_statements(mail=MAIL_SETTINGS) == (5, 2)
    assert count_statements(mail=MAIL_SETTINGS, rules=domestic_rules) == (4, 2)
    assert count_statements(
        mail=MAIL_SETTINGS, rules=domestic_rules, as_of=at("05-31")
    ) == (0, 0)


def test_cached_ledger_matches_uncached_with_nulls_and_duplicates(
    spark, rough, tmp_path
):
    cached_ledger = runs.CachedLedger(spark, rough)
    for mode in ("dry-run", "trial", "prod"):
        cached_run = runs.run_reminders(
            spark, cached_ledger, mode, as_of=DEFAULT_AS_OF, out=f"{tmp_path}/together"
        )
        uncached_run = runs.run_reminders(
            spark, rough, mode, as_of=DEFAULT_AS_OF, out=f"{tmp_path}/apart"
        )
        assert cached_run.totals()["statements"] > 0
        assert collect_run_outputs(cached_run) == collect_run_outputs(uncached_run)


def test_cached_ledger_rebuilds_letters_for_later_cutoff_with_nulls_and_duplicates(
    spark, rough, tmp_path, out
):
    cached_ledger = runs.CachedLedger(spark, rough)
    earlier, later = (
        runs.run_reminders(spark, cached_ledger, as_of=at(f"06-{day} 12:00"), out=out)
        for day in (23, 30)
    )
    assert collect_run_outputs(later) == collect_run_outputs(
        runs.run_reminders(spark, rough, out=f"{tmp_path}/apart")
    )
    assert {row.run_label for row in archived_letter_lookup(spark, out).collect()} == {
        earlier.label,
        later.label,
    }


def test_run_from_edited_report_and_merge_delivery_results(
    spark, source, tmp_path, out
):
    (export_uri,) = overdue_report_export(spark, source).inputFiles()
    lines = Path(urlparse(export_uri).path).read_text("utf-8").splitlines()
    filtered_lines = [line for line in lines if "Acme" not in line]
    edited_lines = [
        line.replace("2025-05-31", "2025-06-30") if "Cog" in line else line
        for line in filtered_lines
    ]
    (tmp_path / "edited.csv").write_text("\r\n".join(edited_lines), "utf-8")

    run = runs.run_reminders(
        spark,
        source,
        "prod",
        report=str(tmp_path / "edited.csv"),
        as_of=DEFAULT_AS_OF,
        out=out,
    )

    (message,) = assemble_letters(run.envelopes(), run.letter_parts()).collect()
    assert (message.customer_name, message.to_list, message.total_amount) == (
        "Bolt",
        "ap@bolt.example",
        100,
    )
    assert "<td>05/31/2025</td>" in message.html
    results_path = str(tmp_path / "results")
    spark.createDataFrame(
        [("Bolt", 1, "FAILED", at("07-01"))], RESULT_SCHEMA
    ).write.parquet(results_path)
    merged_rows = delivery_results_merge(
        spark, out, label=run.label, results=[results_path]
    ).collect()
    assert {row.customer_name: row.status for row in merged_rows} == {
        "Bolt": "FAILED",
        "Mute": "SKIPPED_NO_EMAIL",
    }


def test_interrupted_resume_queues_each_message_once(
    spark, source, out, live, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(RunStore, "write_log", raise_interrupted)
        with pytest.raises(InterruptedError):
            runs.reminder_resume_after_stop(spark, source, **live)
    outcomes = runs.reminder_resume_after_stop(spark, source, **live).collect()

    assert {row[:2]: row[2:4] for row in outcomes} == {
        ("Acme", 1): ("ALREADY_SENT", 1),
        ("Acme", 2): ("SEND", 0),
        ("Bolt", 1): ("RETRY", 1),
        ("Cog", 1): ("SEND", 0),
        ("Mute", 1): ("SKIPPED_NO_EMAIL", 0),
    }
    assert queued(spark, out) == [
        ("2025-06-30 (prod 2)", *key) for key in (("Acme", 2), ("Bolt", 1), ("Cog", 1))
    ]
    assert read_run_logs(spark, f"{out}/log").count() == 4


@pytest.mark.parametrize("finished", [False, True])
def test_restart_does_not_requeue_after_results_are_logged(
    spark, ledger, out, live, monkeypatch, finished
):
    source = ledger(
        ar_documents=[document("D1"), document("D2", customer_name="Bolt")],
        contacts=[contact(1, "SA10", "ap@acme.example")],
        reminder_log=[make_log_row("2025-06-30 (prod 1)", "FAILED", at("06-30 09:00"))],
    )
    with monkeypatch.context() as patch:
        if not finished:
            patch.setattr(RunStore, "write_totals", lambda *_: None)
        runs.reminder_resume_after_stop(spark, source, **live)
    append_rows(
        source,
        "reminder_log",
        [make_log_row("2025-06-30 (prod 2)", "SUCCESS", at("06-30 12:01"))],
    )
    runs.reminder_resume_after_stop(spark, source, **live)
    assert queued(spark, out) == [
        ("2025-06-30 (prod 2)", name, 1) for name in ("Acme", "Bolt")
    ]
    summary = (
        run_summary(spark, source, runs=out).filter("run_label LIKE '%2)'").first()
    )
    assert (summary.statements, summary.succeeded) == (2, 1)


def test_resume_reads_runs_and_results_from_output_folder(
    spark, ledger, tmp_path, out, live
):
    lines = [document(name, customer_name=name) for name in ("Acme", "Bolt", "Cog")]
    source = ledger(
        ar_documents=lines, contacts=[contact(1, "SA10", "ap@acme.example")]
    )
    results_path = str(tmp_path / "results")
    first_run = runs.run_reminders(spark, source, "prod", **live)
    delivery_results = [
        ("Acme", 1, "SUCCESS", at("06-30 13:00")),
        ("Bolt", 1, "FAILED", at("06-30 13:00")),
    ]
    spark.createDataFrame(delivery_results, RESULT_SCHEMA).write.parquet(results_path)
    delivery_results_merge(spark, out, label=first_run.label, results=[results_path])

    outcomes = (
        runs.reminder_resume_after_stop(spark, source, **live)
        .orderBy("customer_name")
        .collect()
    )

    assert [row[2:4] for row in outcomes] == [
        ("ALREADY_SENT", 1),
        ("RETRY", 1),
        ("ALREADY_QUEUED", 0),
    ]
    assert queued(spark, out)[3:] == [("2025-06-30 (prod 2)", "Bolt", 1)]
    assert min(run_summary(spark, source, runs=out).collect())[:4] == (
        first_run.label,
        3,
        1,
        1,
    )
    log_path, outbox_path = first_run.folders().values()
    assert min(run_catalog(spark, out).collect())[1:] == (
        "own",
        3,
        1,
        1,
        1,
        0,
        3,
        300,
        0,
        3,
        log_path,
        None,
        outbox_path,
    )


def test_preview_ignores_contacts(spark, source):
    preview_df = runs.single_customer_test_send(
        spark, source, customer="Acme", company=2, recipient="me@example.org"
    )
    (row,) = preview_df.collect()
    assert row[1:5] == (
        2,
        "Accounts Receivable Department <ar2@example.org>",
        "me@example.org",
        "audit@example.org",
    )
    assert (
        runs.single_customer_test_send(spark, source, customer=None, company=2).count()
        == 5
    )


def test_preview_without_match_suggests_customers(spark, source, caplog):
    assert runs.single_customer_test_send(spark, source, customer="ACME").isEmpty()
    assert "['Acme', 'Bolt', 'Cog', 'Mute']" in caplog.text


def test_delivery_merge_handles_out_of_order_and_replayed_batches(spark, out):
    schema = "customer_name string, company_no int, status string"
    statuses = {
        "late": "QUEUED",
        "tie": "QUEUED",
        "silent": "QUEUED",
        "skipped": "SKIPPED_NO_EMAIL",
    }
    unmatched = [
        ("skipped", 1, "SUCCESS", at("07-01")),
        ("late", 2, "FAILED", at("07-01")),
        ("silent", 1, "FAILED", None),
    ]
    first_batch = [
        ("late", 1, "FAILED", at("07-02")),
        ("tie", 1, "FAILED", at("07-01")),
        *unmatched,
    ]
    second_batch = [
        ("late", 1, "SUCCESS", at("07-01")),
        ("tie", 1, "SUCCESS", at("07-01")),
    ]
    for batch in (first_batch, second_batch, first_batch):
        delivery_log = DeliveryLog(spark, out)
        delivery_log.start(
            spark.createDataFrame(
                [(name, 1, status) for name, status in statuses.items()], schema
            )
        )
        delivery_log.merge(
            spark.createDataFrame(batch, f"{schema}, result_at timestamp_ntz")
        )
    unchanged = [
        ("silent", 1, "QUEUED", None),
        ("skipped", 1, "SKIPPED_NO_EMAIL", None),
    ]
    assert_same_rows(
        delivery_log.read().collect(), [first_batch[0], second_batch[1], *unchanged]
    )
    assert_same_rows(delivery_log.unmatched().collect(), unmatched)
