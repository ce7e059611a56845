"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is written to shared storage to truncate lineage, so query plans stay small and a lost
executor requires recomputing at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from duebook.operators.joins import lookup
from duebook.sources.workspace import write_table


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and its distance in ``hops``, given one edge from each ``node`` to its ``parent``.

    A root is a parent with no outgoing edge. Nodes in a cycle, or descended from one, get nulls. This uses
    pointer jumping: each iteration moves an unresolved node's pointer to its ancestor's, doubling the distance
    covered. Only those nodes are written, so one long chain does not force a rewrite of all the short ones.
    """
    non_roots = edges.select(col("node").alias("parent"), lit(False).alias("done"))
    initial_state = lookup(edges, non_roots, "parent").selectExpr(
        "node", "parent AS top", "1L AS hops", "done IS NULL AS done"
    )
    state = write_table(initial_state)
    resolved = state.filter("done")
    pending = state.filter("NOT done")
    pending_count = pending.count()
    while pending_count:
        ancestors = resolved.union(pending).toDF(
            "top", "next_top", "next_hops", "next_done"
        )
        joined = lookup(pending, ancestors, "top", "inner")
        next_state = joined.selectExpr(
            "node", "next_top AS top", "hops + next_hops AS hops", "next_done AS done"
        )
        state = write_table(next_state)
        resolved = resolved.union(state.filter("done"))
        pending = state.filter("NOT done")
        previous_count = pending_count
        pending_count = pending.count()
        # An acyclic chain resolves at least one node per iteration, so no progress means the rest lead to cycles.
        if pending_count == previous_count:
            break
    node_roots = resolved.selectExpr("node", "top AS root", "hops")
    return node_roots.unionByName(pending.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with a representative of its ``component``, given undirected edges (``a``, ``b``).

    This uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the smallest hash, including itself. The graph shrinks by a constant fraction per iteration
    regardless of topology, and neighbours are only aggregated, never collected into a list. The first iteration
    compares node IDs instead of hashes, which immediately resolves any star centred on its smallest node.
    """
    mappings = []
    edges = write_table(_deduplicate_edges(edges))
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        priority = xxhash64(lit(len(mappings)), "other") if mappings else lit(0)
        representative = F.min(struct(priority, "other"))["other"]
        mapping = write_table(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = write_table(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components.select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    labels = mapping.select(
        col("node").alias(column), col("component").alias("merged_into")
    )
    return (
        lookup(df, labels, column)
        .withColumn(column, coalesce("merged_into", column))
        .drop("merged_into")
    )
