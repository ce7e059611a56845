"""Tests for the queries on the sample corpus and for the pipeline on a synthetic corpus with known cases."""

from __future__ import annotations

import re
from hashlib import sha256
from html import unescape
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duebook.llm import definitions, queries
from duebook.llm.tokens import read_tokenizer
from duebook.sources.workspace import write_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    prose,
    table,
    with_placeholder_columns,
)
from tests.llm.test_quality import junk
from tests.llm.test_suffixes import brute_force_repeated_spans


@pytest.fixture(scope="module")
def source(sample) -> str:
    return sample("sf0.001")


def read_sorted_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{source}/{table_name}.parquet")
        .select(columns)
        .to_pylist()
    )


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    [
        "jaccard_components",
        "benchmark_contamination",
        "unrepeated_lines",
        "nearest_vectors",
    ],
)
def test_query_matches_sql_definition(spark, source, name):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(getattr(definitions, f"{name.upper()}_SQL"))
    result = getattr(queries, name)(spark, source)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_page_main_text_matches_article_element(spark, source):
    expected = []
    for page_id, url, html in read_sorted_rows(
        source, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_text(spark, source).collect(), expected)


def test_quality_accuracy_on_held_out_labels(spark, sample):
    labels = dict(read_sorted_rows(sample("sf0.1"), "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in scored
    )
    assert (
        np.mean(
            [
                r.predicted == labels[r.doc_id]
                for r in scored
                if r.held_out and r.doc_id in labels
            ]
        )
        > 0.99
    )


def test_unrepeated_bytes_matches_brute_force(spark, source):
    reference_rows = brute_force_repeated_spans(
        read_sorted_rows(source, "documents", "doc_id", "text"), 200
    )
    expected = [
        (doc_id, size, removed, len(spans), digest(retained))
        for doc_id, size, removed, spans, retained in reference_rows
    ]
    assert_same_rows(queries.unrepeated_bytes(spark, source).collect(), expected)


def test_token_digests_match_reference_tokenizers(spark, source):
    byte_tokenizer, word_tokenizer = map(
        Tokenizer.from_str,
        map(read_tokenizer, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)),
    )
    expected_round_trip = []
    expected_token_files = []
    offset = 0
    for doc_id, text in read_sorted_rows(source, "documents", "doc_id", "text"):
        ids = np.array(byte_tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        expected_round_trip.append(
            (doc_id, len(ids), digest(ids.tobytes()), digest(text.encode()))
        )
        ids = np.array(
            [*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected_token_files.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_same_rows(
        queries.bpe_round_trip(spark, source).collect(), expected_round_trip
    )
    assert_same_rows(queries.token_files(spark, source).collect(), expected_token_files)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus with junk, duplicates, benchmark text and PII; return its path and the expected texts."""
    random = Random(11)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [prose(random, 200) for _ in range(120)]
    benchmark_text = prose(random, 30)
    pii_prefix = prose(random, 200)
    junk_texts = [junk(random, 200) for _ in range(80)]
    duplicates = [clean_texts[0], edited(random, clean_texts[1], 2)]
    texts = [
        *clean_texts,
        *junk_texts,
        f"{pii_prefix} jo@example.org",
        *duplicates,
        f"{prose(random, 200)} {benchmark_text}",
    ]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": [len(text) for text in texts],
        },
        "labels": {
            "doc_id": range(20, 190),
            "quality": [int(doc_id < 120) for doc_id in range(20, 190)],
        },
        "benchmark": {"item_id": [0], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(corpus_dir, f"{name}.parquet"))
    return str(corpus_dir), dict(enumerate(clean_texts)) | {
        200: f"{pii_prefix} [EMAIL]"
    }


def test_pipeline_keeps_exactly_the_clean_text(spark, planted):
    source, expected = planted
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    encoded = corpus_pipeline.run(spark, source).collect()
    assert_same_rows(
        [(row.doc_id, tokenizer.decode(row.ids)) for row in encoded], expected.items()
    )
    assert all(row.decodes_to_text and row.n_tokens == len(row.ids) for row in encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    long_text = prose(Random(12), 160_000) + " jo@example.org"
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 500)),
        *[(None, "a", 1), (600, long_text, len(long_text))] * 2,
    ]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    docs = with_placeholder_columns(
        docs, "document score predicted key spans redacted ids count"
    )
    result = write_table(stage(spark, docs, planted[0]))
    assert result.count() == len(rows) - (name == "jaccard_join")
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert {row[3:] for row in result.collect()} == {("theirs",) * 8}
        assert result.filter("n_chars != length(text)").isEmpty()
        assert result.filter("text IS NULL").count() == 1
    assert stage(spark, docs.limit(0), planted[0]).collect() == []
