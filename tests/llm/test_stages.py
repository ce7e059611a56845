"""Tests for checkpointing and resuming corpus jobs and for running them from the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from duebook import cli
from duebook.llm.__main__ import main
from duebook.llm.frames import staged
from duebook.llm.stages import run_stages
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents
from tests.test_workspace import get_table_dir

LINE = "a line that is long enough to be compared with others"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    for corpus in ("ours", "other"):
        documents(spark, [(1, LINE), (2, LINE), (3, None)]).write.parquet(
            f"{base_dir}/{corpus}/documents.parquet"
        )
    return f"{base_dir}/ours"


def make_filter_stage(condition: str):
    return lambda spark, docs, source: docs.filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, source, out):
    staging_dirs = []

    def drop_null_text(spark, docs, source):
        filtered_df = staged(docs.filter("text IS NOT NULL"))
        staging_dirs.append(get_table_dir(filtered_df))
        return filtered_df

    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            source,
            [
                ("a", drop_null_text),
                ("b", make_filter_stage("assert_true(doc_id = 1, 'stopped') IS NULL")),
            ],
            out,
        )
    assert [path.name for path in Path(out).glob("*.parquet")] == ["1-a.parquet"]

    assert run_stages(
        spark,
        source,
        [("a", drop_null_text), ("b", make_filter_stage("doc_id > 1"))],
        out,
    ).collect() == [(2, LINE)]
    assert [path.exists() for path in staging_dirs] == [False]


def test_stage_may_return_no_rows(spark, source):
    result = run_stages(
        spark,
        source,
        [("a", make_filter_stage("false")), ("b", make_filter_stage("true"))],
    )
    assert (result.columns, result.collect()) == (["doc_id", "text"], [])


def test_rejects_output_dir_from_different_job_or_with_unrelated_data(
    spark, source, out
):
    stages = [("a", make_filter_stage("true"))]
    run_stages(spark, source, stages, out)
    other_source = str(Path(source).with_name("other"))
    for args in [
        (other_source, stages, out),
        (source, stages * 2, out),
        (source, stages, other_source),
    ]:
        with pytest.raises(FileExistsError):
            run_stages(spark, *args)


def test_cli_runs_query(spark, source, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    main(["unrepeated_lines", source, "--save", out])
    assert_same_rows(
        spark.read.parquet(out).select("doc_id", "text").collect(),
        [(1, LINE), (2, ""), (3, "")],
    )


def test_cli_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"jaccard_components", "token_files"} <= set(capsys.readouterr().out.split())
