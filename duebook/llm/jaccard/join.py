"""Jaccard similarity join with multiple global orderings (Rong et al., 2013), without materialising candidate pairs.

Similar sets share a prefix token under every global token ordering. The first ordering, rare shingles
first, co-locates candidates across the cluster: for each shared prefix token one of its texts is chosen
as the *hub*, and all texts with the same hub form a *canopy*. Within a canopy, a pair must pass the prefix
filter of every ordering before its full sets are compared.

Each canopy is split into blocks of bounded weight, and a task compares at most two blocks. Exact duplicates
are collapsed beforehand, and texts already known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from duebook.llm.arrays import build_list_array, lengths_to_offsets
from duebook.llm.frames import (
    with_arrow_text_columns,
    temp_column_name,
    staged,
    text_or_empty,
)
from duebook.llm.jaccard.shingles import (
    MIN_FREQUENT_RANK,
    RarityOrder,
    Shingles,
    Similarity,
)
from duebook.llm.jaccard.tiles import LINK_SCHEMA, find_tile_links
from duebook.operators.graphs import connected_components
from duebook.operators.joins import broadcast_if_small, lookup

TARGET_BLOCK_WEIGHT = 500_000
"""Target weight of a block. A text's weight is its shingle count plus a constant that bounds the texts per block.

Each text's weight is capped at one block: extra blocks would stay empty, yet the text would be replicated to each.
"""

_WEIGHT_PER_TEXT = 1000
# The first ordering's prefix is extended by one extra token per this many tokens of required overlap. Similar
# texts then share at least one prefix token, plus one more for each extra token of the shorter text.
_SHARED_PER_SPARE = 20


def similarity_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = TARGET_BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are tokenised on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A
    text shorter than the shingle width yields one shingle. A null or blank text has no shingles and matches
    nothing. A row with a null id also matches nothing, and its component is null. Rows that share an id form
    one node with the edges of all their texts. Empty input gives an empty result; other columns are ignored.
    """
    join = _JaccardSelfJoin(docs, similarity, block_weight)
    edges = (
        join.spanning_links()
        .select("a", "b")
        .union(join.copies().select("first_id", "doc_id"))
    )
    nodes = staged(connected_components(edges))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    doc_components = lookup(nodes, min_ids, "component", "inner").select(
        col("node").alias("doc_id"), "component_id"
    )
    return lookup(join.sets, doc_components, "doc_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = TARGET_BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (``a``, ``b``, ``jaccard``) and a ``doc_id`` to ``first_id`` mapping.

    Exact duplicates are represented by their minimum id, ``first_id``, instead of being paired. Rows with a
    null id or no words appear in neither result; otherwise the rules of :func:`similarity_components` apply.
    """
    join = _JaccardSelfJoin(docs, similarity, block_weight)
    return join.all_links().select("a", "b", "jaccard").distinct(), join.copies()


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each of the :func:`similarity_components`, unmodified.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    components = similarity_components(docs, similarity).filter("doc_id IS NOT NULL")
    keep_flags = staged(
        components.groupBy(
            "doc_id", expr("doc_id = component_id").alias("stays")
        ).count()
    )

    def filter_docs(condition: str, how: str) -> DataFrame:
        id_col = temp_column_name()
        ids = broadcast_if_small(
            keep_flags.filter(condition).select(col("doc_id").alias(id_col))
        )
        return docs.join(ids, col("doc_id") == col(id_col), how)

    row_number_col = temp_column_name()
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    duplicate_id_rows = filter_docs("stays AND count > 1", "left_semi").withColumn(
        row_number_col, row_number
    )
    return filter_docs("NOT stays OR count > 1", "left_anti").union(
        duplicate_id_rows.filter(col(row_number_col) == 1).drop(row_number_col)
    )


class _JaccardSelfJoin:
    """Holds the intermediate DataFrames of one self-join.

    Construction scans the corpus three times: to count shingles, to compute prefixes and to fetch candidate texts.
    Texts are keyed by a 64-bit hash, ``member``. A hash collision only causes both texts to be fetched together.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_weight: int
    ) -> None:
        self._similarity = similarity
        self._block_count = ceil(
            F.sum(least(col("size") + _WEIGHT_PER_TEXT, lit(block_weight)))
            / block_weight
        )
        self._order = docs.sparkSession.sparkContext.broadcast(
            RarityOrder.measure(docs, similarity.words)
        )
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        texts = texts.withColumn("member", xxhash64("text"))
        self.sets = staged(
            self._with_prefixes(texts.withColumn("digest", unhex(md5("text")))).drop(
                "text"
            )
        )
        self._linkable = self.sets.filter("doc_id IS NOT NULL AND size > 0")

        canopies = broadcast_if_small(staged(self._canopies()))
        candidates = lookup(
            texts.filter("doc_id IS NOT NULL"), canopies, "member", "inner"
        )
        self._members = staged(
            candidates.groupBy("hub", "member", "size", "text").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` to ``first_id``, the minimum id among documents with identical text."""
        first_ids = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        return lookup(self._linkable, first_ids, "digest", "inner").select(
            "doc_id", "first_id"
        )

    def all_links(self) -> DataFrame:
        """Return all similarity edges between distinct texts. The result may contain duplicates."""
        return self._link(
            self._across_blocks(self._members.withColumn("at_hub", lit(False))),
            every_link=True,
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of edges with the same connected components as :meth:`all_links`.

        The first pass searches within each block, with the hub replicated to all of them. Texts connected to the
        hub are thereby connected across blocks, so only the remaining texts are compared with their whole canopy.
        """
        block_counts = staged(
            self._members.groupBy("hub")
            .agg(self._block_count.alias("blocks"))
            .filter("blocks > 1")
        )
        members = lookup(self._members, broadcast_if_small(block_counts), "hub").fillna(
            {"blocks": 1}
        )
        is_hub = col("member") == col("hub")
        block_ids = when(is_hub, expr("sequence(0L, blocks - 1)")).otherwise(
            array(pmod("member", "blocks"))
        )
        assigned = members.select(
            "*", is_hub.alias("at_hub"), explode(block_ids).alias("block")
        )
        intra_block_edges = staged(
            self._link(
                assigned.withColumns({"low": col("block"), "high": col("block")})
            )
        )
        if block_counts.isEmpty():
            return intra_block_edges

        hub_connected = (
            intra_block_edges.filter("reaches_hub")
            .select("hub", explode(array("a", "b")).alias("doc_id"))
            .distinct()
        )
        multi_block_members = lookup(
            self._members, broadcast_if_small(block_counts), "hub", "left_semi"
        )
        flagged = lookup(
            multi_block_members,
            hub_connected.withColumn("at_hub", lit(True)),
            ["hub", "doc_id"],
        ).fillna({"at_hub": False})
        return intra_block_edges.union(self._link(self._across_blocks(staged(flagged))))

    def _with_prefixes(self, texts: DataFrame) -> DataFrame:
        similarity, order = self._similarity, self._order

        def compute_prefixes(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
            for batch in batches:
                shingles = Shingles(batch, similarity.words)
                sizes = shingles.sets().sizes
                ranks = order.value.ranks(shingles)
                lengths = similarity.prefix_lengths(sizes)
                prefixes = ranks.prefixes(
                    lengths + (sizes - lengths + 1) // _SHARED_PER_SPARE
                )
                n_rare = np.diff(
                    lengths_to_offsets(ranks.tokens < MIN_FREQUENT_RANK)[ranks.offsets]
                )
                yield sizes, n_rare, build_list_array(
                    prefixes.tokens.view(np.int64), prefixes.offsets
                )

        return with_arrow_text_columns(
            texts, compute_prefixes, "size long, n_rare long, prefix array<long>"
        )

    def _canopies(self) -> DataFrame:
        """Assign each text to the hubs of the canopies in which it must be compared.

        A long text shares a few prefix tokens with many unrelated texts by chance. The hubs backed by the fewest
        of its tokens are therefore pruned, up to half the extra prefix tokens of its shortest possible match. Even
        if that match is pruned in the same way, at least one shared token remains.
        """
        numerator, denominator = self._similarity.ratio
        extra_tokens = expr(
            f"size * {numerator} DIV {denominator} * {numerator} DIV {denominator} DIV {_SHARED_PER_SPARE}"
        )
        token_counts = (
            self._hubs_of_shared_tokens().groupBy("member", "size", "hub").count()
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("member").orderBy("count", "hub")
        )
        assignments = staged(
            token_counts.withColumn("count", cumulative_count)
            .filter(2 * col("count") > extra_tokens)
            .drop("count")
        )
        return lookup(
            assignments,
            assignments.groupBy("hub").count().filter("count > 1"),
            "hub",
            "left_semi",
        )

    def _hubs_of_shared_tokens(self) -> DataFrame:
        """Return a (text, hub) row for each prefix token that a text shares with another text.

        The hub is the text with the fewest rare shingles, so in a near-duplicate cluster it is the least modified.
        Rare tokens have few enough texts for a window function; frequent tokens are only aggregated, to avoid skew.
        """
        numerator, denominator = self._similarity.ratio
        postings = self._linkable.select(
            "member", "size", "n_rare", explode("prefix").alias("token")
        )
        is_rare = col("token") < MIN_FREQUENT_RANK
        hub = F.min(struct("n_rare", "member"))

        token_window = Window.partitionBy("token")
        size_window = token_window.orderBy("size", "member")

        def neighbour_could_match(offset: int) -> Column:
            member, size = (
                lag(name, offset).over(size_window) for name in ("member", "size")
            )
            return (member != col("member")) & (
                least(size, "size") * denominator >= greatest(size, "size") * numerator
            )

        rare = (
            postings.filter(is_rare)
            .withColumn(
                "has_partner", neighbour_could_match(1) | neighbour_could_match(-1)
            )
            .filter("has_partner")
        )
        rare = rare.select(
            "member", "size", hub.over(token_window)["member"].alias("hub")
        )

        frequent = postings.filter(~is_rare)
        is_shared = F.min("member") != F.max("member")
        hubs = frequent.groupBy("token").agg(
            hub["member"].alias("hub"), is_shared.alias("is_shared")
        )
        frequent = lookup(frequent, hubs.filter("is_shared"), "token", "inner").select(
            "member", "size", "hub"
        )
        return rare.union(frequent)

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Replicate texts to one tile per block pair, skipping pairs where both blocks are connected to the hub."""
        counts_by_hub_status = members.groupBy("hub", "at_hub").agg(
            self._block_count.alias("blocks")
        )
        block_counts = counts_by_hub_status.groupBy("hub").agg(
            F.sum("blocks").alias("blocks"), expr("sum(if(at_hub, 0, blocks)) AS open")
        )
        assigned = lookup(
            members, block_counts.filter("open > 0"), "hub", "inner"
        ).selectExpr(
            "*",
            "if(at_hub, open + pmod(member, blocks - open), pmod(member, open)) AS block",
            "explode(sequence(0L, if(at_hub, open, blocks) - 1)) AS other",
        )
        return assigned.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )

    def _link(self, tile_members: DataFrame, every_link: bool = False) -> DataFrame:
        similarity, order = self._similarity, self._order
        tiles = tile_members.select(
            "hub", "low", "high", "block", "at_hub", "doc_id", "text"
        ).groupBy("hub", "low", "high")
        return tiles.applyInArrow(
            lambda tile: find_tile_links(tile, similarity, order.value, every_link),
            LINK_SCHEMA,
        )
