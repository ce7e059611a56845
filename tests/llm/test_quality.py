"""Tests for the compression-based quality classifier on held-out documents."""

from __future__ import annotations

from random import Random

import pytest

from duebook.llm.quality import score_quality, train_quality_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_placeholder_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(random: Random, words: int) -> str:
    """Generate synthetic low-quality text."""
    text = prose(random, words)
    return random.choice(
        [
            text.replace(" ", "$$$ "),
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * words,
        ]
    )


def test_classifies_held_out_documents(spark):
    random = Random(5)
    rows = [
        (n, (prose if n % 3 else junk)(random, random.randint(30, 300)))
        for n in range(900)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows[:600]] + [
        (None, 1),
        (1, 0),
        (2, 1),
        (4, None),
    ]
    long_rows = [(1000, prose(random, 300_000)), (1002, junk(random, 300_000))]
    edge_case_rows = [*((None, text) for text in EDGE_CASE_TEXTS), rows[0], *long_rows]
    docs = with_placeholder_columns(
        documents(spark, rows + edge_case_rows), "score quality"
    )
    classifier = train_quality_classifier(
        docs, table(spark, labels, LABEL_SCHEMA), sample_rows=300
    )
    scored = score_quality(docs, classifier).collect()

    assert [row.quality for row in scored] == ["theirs"] * len(rows + edge_case_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if (row.doc_id or 0) >= 600
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )


def test_learns_from_low_quality_text_after_clean_prefix(spark):
    random = Random(7)
    rows = [
        (n, f"{prose(random, 1200)} {(prose if n % 2 else junk)(random, 1800)}")
        for n in range(240)
    ]
    docs = documents(spark, rows)
    classifier = train_quality_classifier(
        docs, table(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    )
    assert b"$$$ " in classifier.bad and b"!! " in classifier.bad
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_quality(docs, classifier).collect()
    )


def test_calibration_uses_text_between_sampled_chunks(spark):
    def train(make_negative_middle):
        ends_rng, middle_rng = Random(8), Random(9)
        parts = [
            (
                prose(ends_rng, 300),
                (prose if n % 2 else make_negative_middle)(middle_rng, 600),
                prose(ends_rng, 300),
            )
            for n in range(40)
        ]
        labels = table(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA)
        return train_quality_classifier(
            documents(spark, enumerate(map(" ".join, parts))),
            labels,
            example_bytes=2048,
        )

    clean_model = train(prose)
    junk_model = train(junk)
    assert (clean_model.good, clean_model.bad) == (junk_model.good, junk_model.bad)
    assert clean_model.weights != junk_model.weights


def test_training_does_not_depend_on_partitioning(spark):
    random = Random(6)
    docs = documents(
        spark, [(n, (prose if n % 2 else junk)(random, 50)) for n in range(200)]
    )
    labels = table(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    repartitioned_model = train_quality_classifier(
        docs.repartition(5), labels.repartition(2), sample_rows=40
    )
    assert train_quality_classifier(docs, labels, sample_rows=40) == repartitioned_model


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], [1, 1]), ([(1, 1)], [1, 1]), ([(2, 0)], [0, 0]), ([(1, 1), (2, 0)], [1, 0])],
)
def test_trains_with_few_or_no_labels(spark, labels, expected):
    docs = documents(spark, [(1, prose(Random(1), 80)), (2, junk(Random(2), 80))])
    classifier = train_quality_classifier(docs, table(spark, labels, LABEL_SCHEMA))
    assert [
        row.predicted for row in score_quality(docs, classifier).collect()
    ] == expected


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, train_quality_classifier(docs, table(spark, [(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )
