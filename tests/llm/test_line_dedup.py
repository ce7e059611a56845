"""Tests for line and paragraph deduplication, checked against a sequential scan of the corpus."""

from __future__ import annotations

import re
from random import Random

import duckdb
from pyspark.sql.functions import col

from duebook.llm import line_dedup
from duebook.llm.definitions import UNREPEATED_LINES_SQL
from duebook.llm.frames import staged
from duebook.llm.line_dedup import remove_repeated_units
from duebook.llm.queries import unrepeated_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_placeholder_columns,
)


def test_keeps_only_first_occurrences(spark):
    random = Random(6)
    lines = [prose(random, random.randint(1, 9)) for _ in range(60)] + [
        "",
        "-" * 40,
        "😀 " + prose(random, 8),
    ]

    def make_line_variant() -> str:
        return random.choice(["{}", " {}!", "{}\r"]).format(
            random.choice(lines).replace("k", random.choice("kK"))
        )

    texts = [
        "\n".join(make_line_variant() for _ in range(count))
        for count in [*range(1, 12), 30_000]
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]))
    first_doc_ids = {}
    expected = []
    for doc_id, text in rows:
        retained_lines, removed_spans = [], []
        for line in re.finditer(r"[^\n]*\n|[^\n]+", text or ""):
            normalized = re.sub(r"[\W_]+", " ", line[0].lower()).strip() or " ".join(
                line[0].split()
            )
            if normalized and normalized in first_doc_ids:
                removed_spans.append((*line.span(), first_doc_ids[normalized]))
            else:
                retained_lines.append(line[0])
                first_doc_ids[normalized] = doc_id
        expected.append(
            (doc_id, "".join(retained_lines), len(removed_spans), removed_spans)
        )
    assert_same_rows(remove_repeated_units(documents(spark, rows)).collect(), expected)


def test_removes_short_and_symbol_only_duplicates_but_keeps_blank_lines(
    spark, tmp_path
):
    rows = [
        (1, "Read more\nx\n\n---\n❤️\nx\n"),
        (2, "read more!\n\n \t\n ---\n***\n✔️\n \t\nX"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, "Read more\nx\n\n---\n❤️\n", 1, 2, "20:22"),
        (2, "\n \t\n***\n✔️\n \t\n", 3, 17, "0:11,15:20,30:31"),
    ]
    assert_same_rows(unrepeated_lines(spark, str(tmp_path)).collect(), expected)

    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    assert_same_rows(connection.sql(UNREPEATED_LINES_SQL).fetchall(), expected)


def test_removes_duplicate_passage_within_line_but_keeps_isolated_sentence(
    spark, tmp_path
):
    random = Random(7)
    first, second, third = (f"{prose(random, 17)}. " for _ in range(3))
    passage = first + second + third
    texts = [
        f"First. {passage}Last.\nFooter",
        f"Über uns. {passage}Ende.\nFooter",
        f"Third. {second}Alone.",
        f"Fourth. {first}\n\n{second}\nFooter\n{third}Over.",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = sorted(unrepeated_lines(spark, str(tmp_path)).collect())
    expected = [
        (texts[0], 0),
        ("Über uns. Ende.\n", 2),
        (texts[2], 0),
        ("Fourth. \nOver.", 4),
    ]
    assert [(row.text, row.n_removed) for row in result] == expected
    assert (
        result[1].removed_spans
        == f"10:{10 + len(passage)},{len(texts[1]) - 6}:{len(texts[1])}"
    )

    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    assert_same_rows(connection.sql(UNREPEATED_LINES_SQL).fetchall(), result)


def test_computes_line_and_sentence_offsets_without_shuffle(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_stage(df):
        if {"digest", "byte_start"} <= set(df.columns):
            df.explain()
            plans.append(capsys.readouterr().out)
        return staged(df)

    monkeypatch.setattr(line_dedup, "staged", capture_plan_and_stage)
    docs = documents(
        spark, [(1, "Één. Twee.\nEinde"), (2, "Nul。Één. Twee. Drie.\n\nEinde")]
    )
    result = (
        remove_repeated_units(docs, passage_chars=11).filter("doc_id = 2").collect()
    )
    assert result == [(2, "Nul。Drie.\n\n", 2, [(4, 15, 1), (22, 27, 1)])]
    assert [plan.count("Exchange") for plan in plans] == [0, 0]


def test_passage_dedup_matches_sql_with_blank_lines_removed_lines_and_duplicate_rows(
    spark, tmp_path
):
    random = Random(8)
    sentences = [prose(random, random.randint(1, 9)) for _ in range(25)] + [
        "",
        "😀",
        "中文",
        "\u00a0\u2028",
        "x  y",
    ]
    terminators = [". ", "?! ", "。", "！\t", ".\r\n", "\n", "\n\n", "\n\u3000\x85\n"]

    def make_sentence() -> str:
        return (
            prose(random, 5) if random.random() < 0.15 else random.choice(sentences)
        ) + random.choice(terminators)

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "".join(make_sentence() for _ in range(count))
                    for count in range(120)
                ),
            ]
        )
    )
    rows += [
        (200, f"{prose(Random(9), 100_000)}."),
        (201, f"New. {prose(Random(9), 100_000)}"),
    ]
    documents(spark, rows * 2).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.read_parquet(
        f"{tmp_path}/documents.parquet/*.parquet"
    ).distinct().create_view("documents")
    expected = connection.sql(UNREPEATED_LINES_SQL).fetchall()
    assert_same_rows(unrepeated_lines(spark, str(tmp_path)).collect(), expected * 2)


def test_paragraph_dedup_handles_rank_ties_and_null_and_duplicate_ids(spark):
    rows = [
        (1, "a\nb\n\nc"),
        (2, "A b\n \n\nd"),
        (2, "A b\n \n\nd"),
        (3, "d\n\nc\n"),
        (None, "d\n\ne"),
    ]
    docs = with_placeholder_columns(documents(spark, rows), "key rank unit removed")
    result = remove_repeated_units(
        docs, unit="paragraph", min_chars=1, rank=col("doc_id") < 2
    )
    assert result.columns == [
        "doc_id",
        "text",
        "key",
        "rank",
        "unit",
        "removed",
        "n_removed",
    ]
    expected = [(1, ""), *[(2, "A b\n \n\nd")] * 2, (3, "c\n"), (None, "e")]
    assert_same_rows(
        result.select("doc_id", "text", "key").collect(),
        [(*row, "theirs") for row in expected],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_units(documents(spark, [])).collect() == []
