"""Trace shipping tickets back to their sales orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, trim, when

from duebook.operators.graphs import find_chain_roots
from duebook.operators.joins import lookup
from duebook.sources.ledger import Ledger, normalize_keys
from duebook.sources.workspace import checkpoint

_PARENT_KEY = ["parent_category", "parent_doc_no"]


def order_chain_roots(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each ticket's root through any number of back orders; the aging report follows only one hop.

    ``outcome`` is ``order`` if the chain ends at a sales order, ``broken`` if a parent is missing,
    ``other`` for any other type of origin, or ``loop`` if the chain runs into a cycle.
    """
    documents = checkpoint(
        _normalize_and_deduplicate(Ledger(spark, source).raw("order_documents"))
    )
    parents = documents.selectExpr(
        "doc_category AS parent_category",
        "doc_no AS parent_doc_no",
        "sales_order_no",
        "true AS parent_exists",
    )
    tickets = documents.filter("doc_category = 'TK'").select(
        col("doc_no").alias("ticket_no"), *_PARENT_KEY
    )
    category = col("parent_category")
    has_parent = isnotnull("parent_exists")
    outcome = when(
        ~has_parent, when(category.isin("SO", "TK"), "broken").otherwise("other")
    ).when(category == "SO", "order")
    tickets = checkpoint(
        lookup(tickets, parents, _PARENT_KEY).withColumn("ending", outcome)
    )

    roots = tickets.filter("ending IS NOT NULL").selectExpr(
        "ticket_no AS root", "ending", "sales_order_no"
    )
    back_orders = tickets.filter("ending IS NULL").selectExpr(
        "ticket_no AS node", "parent_doc_no AS parent"
    )
    resolved = lookup(find_chain_roots(back_orders), roots, "root")
    return resolved.unionByName(
        roots.selectExpr("*", "root AS node", "0 AS hops")
    ).select(
        col("node").alias("ticket_no"),
        coalesce("ending", lit("loop")).alias("outcome"),
        col("root").alias("root_ticket_no"),
        col("hops").cast("int"),
        "sales_order_no",
    )


def _normalize_and_deduplicate(raw_df: DataFrame) -> DataFrame:
    """Deduplicate tickets and orders by trimmed key, keeping the row whose raw values sort first, then trim the keys."""
    first_row = F.min(
        struct("doc_no", "doc_category", *_PARENT_KEY, "sales_order_no")
    ).alias("first")
    documents = raw_df.filter(trim("doc_category").isin("TK", "SO"))
    return normalize_keys(
        documents.groupBy(trim("doc_no"), trim("doc_category"))
        .agg(first_row)
        .select("first.*")
    )
