"""Entity resolution for customer accounts and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    when,
)

from duebook.operators.contacts import TO, get_account_addresses
from duebook.operators.graphs import connected_components
from duebook.operators.joins import lookup
from duebook.operators.near_texts import find_similar_pairs
from duebook.settings import DEFAULT_RULES, Rules
from duebook.sources.ledger import Ledger
from duebook.sources.workspace import checkpoint


def customer_groups(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group accounts that share a customer name or recipient email address, directly or transitively.

    Accounts sharing a match key are linked to their minimum account number rather than pairwise, so a
    paying agent with a million clients adds only a million edges. ``group_id`` is the group's minimum account number.
    """
    ledger = Ledger(spark, source)
    name = col("customer_name")
    address = col("address")
    name_key = when(name != "", concat(lit("name:"), name))
    email_key = when(
        (col("role") == TO) & address.contains("@"),
        concat(lit("mail:"), lower(address)),
    )
    account_names = (
        ledger["ar_documents"]
        .filter(col("acct_no") != "")
        .select("acct_no", name_key.alias("trait"))
    )
    account_emails = get_account_addresses(ledger["contacts"], rules).select(
        "acct_no", email_key.alias("trait")
    )
    match_keys = checkpoint(account_names.union(account_emails).distinct())

    min_accounts = match_keys.groupBy("trait").agg(F.min("acct_no").alias("b"))
    edges = lookup(
        match_keys.withColumnRenamed("acct_no", "a"), min_accounts, "trait", "inner"
    )
    components = connected_components(edges).withColumnRenamed("node", "acct_no")
    accounts = (
        match_keys.select("acct_no").distinct().join(components, "acct_no", "left")
    )
    members = checkpoint(
        accounts.withColumn("component", coalesce("component", "acct_no"))
    )
    groups = members.groupBy("component").agg(
        F.min("acct_no").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component", "inner").drop("component")


def similar_customer_names(
    spark: SparkSession, source: str, *, min_length: int = 8
) -> DataFrame:
    """Return all pairs of customer names within an edit distance of two, ignoring case and punctuation.

    Names are normalised to lower-case letters and digits; those then shorter than ``min_length`` are skipped.
    """
    names = (
        Ledger(spark, source)["ar_documents"]
        .select(col("customer_name").alias("name"))
        .distinct()
    )
    normalized_name = regexp_replace(lower("name"), r"[^\p{L}\p{N}]+", "")
    variants = checkpoint(
        names.withColumn("text", normalized_name).filter(length("text") >= min_length)
    )
    variant_counts = checkpoint(variants.groupBy("text").count())
    exact_matches = variant_counts.filter("count > 1").selectExpr(
        "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = (
        find_similar_pairs(variant_counts)
        .union(exact_matches)
        .transform(
            lookup, variants.toDF("one", "text_a").hint("merge"), "text_a", "inner"
        )
        .transform(
            lookup, variants.toDF("other", "text_b").hint("merge"), "text_b", "inner"
        )
        .filter("distance > 0 OR one < other")
    )
    return pairs.select(
        least("one", "other").alias("name_a"),
        greatest("one", "other").alias("name_b"),
        "distance",
    )
