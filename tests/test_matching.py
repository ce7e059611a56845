"""Test chain root resolution, connected components and fuzzy string matching against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from duebook.operators import graphs
from duebook.operators.graphs import find_chain_roots, connected_components
from duebook.operators.near_texts import find_similar_pairs
from duebook.plans.customers.matching import similar_customer_names
from duebook.sources.workspace import write_table
from tests.comparison import assert_same_rows, open_database
from tests.ledgers import document


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_find_chain_roots_handles_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [
        (100, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        *((node, node - 1) for node in range(203, 220)),
    ]
    roots = find_chain_roots(
        spark.createDataFrame(chain + cycles, "node int, parent int")
    ).collect()
    assert_same_rows(
        roots,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )


def test_resolved_chains_are_not_rewritten(spark, monkeypatch):
    written_dfs = []

    def write_table_spy(df):
        written_dfs.append(write_table(df))
        return written_dfs[-1]

    monkeypatch.setattr(graphs, "write_table", write_table_spy)
    edges = [
        *((node, node - 1) for node in range(1, 9)),
        *((node, 0) for node in range(100, 600)),
    ]
    assert (
        find_chain_roots(spark.createDataFrame(edges, "node int, parent int"))
        .filter("root = 0")
        .count()
        == 508
    )
    assert [df.count() for df in written_dfs] == [508, 7, 6, 4]


def test_connected_components_on_path_star_and_ring_graphs(spark):
    path = range(150)
    star = range(200, 400)
    ring = range(500, 505)
    edges = [
        *pairwise(path),
        *((node, star[-1]) for node in star),
        *pairwise([*ring, ring[0]]),
        (3, 2),
        (900, 900),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [list(path), list(star), list(ring)]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    ("alphabet", "length", "families"),
    [("ab", 6, 30), ("ab🛩", 14, 1), ("abcdefgh", 25, 25)],
)
def test_finds_all_pairs_within_edit_distance_two(spark, alphabet, length, families):
    rng = random.Random(length)
    texts = {""}
    for _ in range(families):
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(8):
            text = rng.choice(variants)
            pos = rng.randint(0, len(text))
            variants.append(
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.update(variants)
    scored_pairs = (
        (left, right, edit_distance(left, right))
        for left, right in combinations(sorted(texts), 2)
    )
    actual = find_similar_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    ).collect()
    assert actual
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[2] <= 2])


@pytest.mark.parametrize("scale", [None, "sf0.01"], ids=["rough", "sample"])
def test_similar_customer_names_matches_brute_force(spark, rough, sample, scale):
    source = sample(scale) if scale else rough
    names = open_database(source).sql(
        "SELECT DISTINCT customer_name FROM ar_documents WHERE customer_name IS NOT NULL"
    )
    normalized = {
        name: "".join(filter(str.isalnum, name.lower())) for (name,) in names.fetchall()
    }
    scored_pairs = (
        (left, right, edit_distance(normalized[left], normalized[right]))
        for left, right in combinations(
            sorted(
                name for name, match_key in normalized.items() if len(match_key) >= 8
            ),
            2,
        )
        if abs(len(normalized[left]) - len(normalized[right])) <= 2
    )
    expected = [pair for pair in scored_pairs if pair[2] <= 2]
    assert {distance for *_, distance in expected} >= {0, 1}
    assert_same_rows(similar_customer_names(spark, source).collect(), expected)


def test_names_and_signatures_are_not_broadcast(spark, ledger, capsys):
    names = ["Acme Aviation", "ACME Aviation.", "Acme Aviaton", "Bolt Engine Works"]
    pairs = similar_customer_names(
        spark,
        ledger(ar_documents=[document(name, customer_name=name) for name in names]),
    )
    assert_same_rows(
        pairs.collect(),
        [(names[1], names[0], 0), (names[0], names[2], 1), (names[1], names[2], 1)],
    )
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
