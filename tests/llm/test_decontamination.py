"""Tests that winnowing-based decontamination matches a brute-force search over all windows."""

from __future__ import annotations

import re
from random import Random

import pytest

from duebook.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    prose,
    table,
    with_placeholder_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for width in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_window.get(tuple(words[start : start + width])):
                    hits.update(range(start, start + width))
                    matched_ids |= ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                sorted(hits),
                sorted(matched_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


@pytest.mark.parametrize("gram", [2, 7, 13])
def test_contamination_matches_brute_force(spark, gram):
    random = Random(gram)
    texts = [prose(random, count) for count in (1, 2, 6, 8, 12, 13, 14, 40, 60)]
    texts += [prose(random, 60, VOCABULARY[:2]), "la " * 30, None, "", "?!"]
    items = [
        *enumerate(texts),
        (None, prose(random, 20)),
        (7, texts[7]),
        (7, prose(random, 15)),
    ]

    def make_text_with_excerpt() -> str:
        words = (random.choice(items)[1] or "").split()
        start = random.choice([0, random.randrange(len(words) + 1)])
        excerpt = random.choice([" ", ", ", "-\n"]).join(
            words[start : start + random.choice([12, 13, 14, 99])]
        )
        return f"{prose(random, random.choice([0, 3, 90]))} {excerpt.replace('a', 'A')}"

    texts = [
        " ".join(make_text_with_excerpt() for _ in range(random.randint(1, 3)))
        for _ in range(150)
    ]
    texts += [prose(random, 400, VOCABULARY[:2]), "la " * 500, *EDGE_CASE_TEXTS]
    rows = [
        *enumerate(texts),
        *[(3, texts[3]), (3, texts[4]), (None, texts[5]), (None, texts[6])],
    ]

    results = find_contamination(
        documents(spark, rows), table(spark, items, ITEM_SCHEMA), gram=gram
    ).collect()
    hits_per_row = [
        [position for start, end in row.spans for position in range(start, end)]
        for row in results
    ]
    assert [row.n_hit for row in results] == [len(hits) for hits in hits_per_row]
    actual = [
        (r.doc_id, r.n_words, hits, r.item_ids, r.contaminated)
        for r, hits in zip(results, hits_per_row, strict=True)
    ]
    assert_same_rows(actual, brute_force_contamination(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(VOCABULARY[:13])
    retained_rows = [
        (1, item + " x" * 248),
        (2, "clean"),
        (None, None),
        (3, "x " * 1_000_000 + item),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            (2, item + " x" * 247),
            (None, item),
            (4, f"{item} " * 20_000),
        ],
    )
    result = drop_contaminated(
        with_placeholder_columns(docs, "key contaminated seeds"),
        table(spark, [(0, item)], ITEM_SCHEMA),
    )
    assert_same_rows(
        result.collect(), [(*row, *["theirs"] * 3) for row in retained_rows]
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(0, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(result.collect(), [(1, 2, 0, [], [], False)])
