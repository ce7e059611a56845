"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from duebook.llm.jaccard.join import _JaccardSelfJoin
from duebook.llm.jaccard.shingles import RarityOrder
from duebook.llm.jaccard.tiles import find_tile_links
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    edited,
    prose,
    with_placeholder_columns,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(
    rows: list[tuple], similarity: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in rows
        if (shingles := make_shingles(text, similarity.words))
    ]
    scores = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(similarity.threshold))
    }


def corpus() -> list[tuple[int, str | None]]:
    """Build a near-duplicate cluster with outliers, an edit chain, exact duplicates, boilerplate and low-diversity texts."""
    random = Random(2)
    original = prose(random, 150)
    boilerplate = prose(random, 80)
    chain = [prose(random, 120)]
    for _ in range(20):
        chain.append(edited(random, chain[-1], 1))
    texts = [
        *(
            edited(random, original, random.choice([1, 1, 2, 3, 4, 6]))
            for _ in range(70)
        ),
        *chain,
        *[chain[3].upper().replace("SS", "ß").replace("É", "é").replace(" ", "\t\n")]
        * 3,
        *(f"{boilerplate} {prose(random, random.randint(0, 30))}" for _ in range(40)),
        *(prose(random, random.randint(1, 25), VOCABULARY[:2]) for _ in range(80)),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "block_weight"),
    [(Similarity(3, 0.9), 9000), (Similarity(), 500_000)],
)
def test_components_match_brute_force(spark, similarity, block_weight):
    rows = corpus()
    components = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in all_links(rows, similarity):
        min_root, max_root = sorted((components[a], components[b]))
        components = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in components.items()
        }
    expected = [
        (doc_id, len(make_shingles(text, similarity.words)), components[doc_id])
        for doc_id, text in rows
    ]
    result = similarity_components(
        documents(spark, rows), similarity, block_weight=block_weight
    )
    assert_same_rows(result.collect(), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows, similarity = corpus(), Similarity(3, 0.85)
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    links, duplicates = similar_pairs(
        documents(spark, rows), similarity, block_weight=12_000
    )
    expected = all_links(
        [row for row in rows if first_ids[row[1]] == row[0]], similarity
    )
    assert_same_rows(
        links.collect(), [(*pair, score) for pair, score in expected.items()]
    )
    assert_same_rows(
        duplicates.collect(),
        [(doc_id, first_ids[text]) for doc_id, text in rows if make_shingles(text, 3)],
    )


def test_finds_pairs_at_threshold_among_many_false_candidates(spark):
    """Each pair differs in its rarest words, and all of its shared words also occur in other documents."""
    random, similarity = Random(5), Similarity(1, 0.8)
    vocabulary = [f"w{number}" for number in range(6000)]
    texts = []
    for pair in range(60):
        shared_words = random.sample(vocabulary, 400)
        texts += [
            " ".join(
                [
                    *shared_words,
                    *(f"own{pair}.{side}.{n}" for n in range(50 + pair % 2)),
                ]
            )
            for side in "ab"
        ]
    links, _ = similar_pairs(documents(spark, enumerate(texts)), similarity)
    assert_same_rows(
        links.collect(), [(doc_id, doc_id + 1, 0.8) for doc_id in range(0, 120, 4)]
    )


def test_components_use_inclusive_threshold_and_handle_null_and_duplicate_ids(spark):
    words = VOCABULARY[:12]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11])),
        (3, " ".join(words[2:])),
        (None, " ".join(words)),
        *[(4, "one text"), (9, "one text"), (9, "another text"), (7, "another text")],
    ]
    actual = similarity_components(documents(spark, rows), Similarity(3, 0.9)).collect()
    expected = [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (None, 10, None),
        (4, 1, 4),
        (9, 1, 4),
        (9, 1, 4),
        (7, 1, 4),
    ]
    assert_same_rows(actual, expected)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    random = Random(3)
    long_text = prose(random, 200_000)
    short_text = prose(random, 40)
    retained_rows = [
        (1, long_text),
        (5, short_text),
        (None, short_text),
        (7, None),
        (8, None),
    ]
    docs = documents(
        spark,
        [
            *retained_rows,
            (2, edited(random, long_text, 300)),
            (5, short_text),
            (6, short_text),
        ],
    )
    result = drop_near_duplicates(
        with_placeholder_columns(docs, "size count member component_id")
    )
    assert_same_rows(
        result.collect(), [(*row, *["theirs"] * 4) for row in retained_rows]
    )


def test_oversized_documents_are_not_replicated_for_empty_blocks(spark, monkeypatch):
    random = Random(8)
    long_text = prose(random, 20_000)
    join = _JaccardSelfJoin(
        documents(spark, [(1, long_text), (2, edited(random, long_text, 5))]),
        Similarity(),
        block_weight=1000,
    )
    assert {(link.a, link.b) for link in join.all_links().collect()} == {(1, 2)}
    monkeypatch.setattr(join, "_link", lambda df, every_link: df)
    assert {
        row["count"]
        for row in join.all_links().groupBy("hub", "doc_id").count().collect()
    } == {2}


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_cluster_yields_spanning_tree_unless_all_links_requested():
    random = Random(4)
    original = prose(random, 300)
    texts = [edited(random, original, 1) for _ in range(200)]
    tile = pa.table(
        {"doc_id": range(200), "text": texts, "at_hub": [False] * 200}
        | {name: [0] * 200 for name in ("hub", "low", "high", "block")}
    )
    uniform_order = RarityOrder(*np.zeros((2, 1 << 20), np.uint8))
    assert (
        len(find_tile_links(tile, Similarity(), uniform_order, every_link=False)) == 199
    )
    assert (
        len(find_tile_links(tile, Similarity(), uniform_order, every_link=True))
        == 200 * 199 // 2
    )
