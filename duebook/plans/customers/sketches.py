"""Approximate account counts, using fixed-size sketches to avoid shuffling every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import month_of
from duebook.sources.ledger import Ledger

# 2 ** 14 registers give a sketch of about 8 kB with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def approx_billed_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct accounts each company billed per month and over the trailing twelve months.

    One ledger scan builds a HyperLogLog sketch per company and month; the trailing count is a union of these.
    """
    is_billed = (col("doc_category") == "IV") & all_not_null("company_no", "inv_date")
    monthly_sketches = (
        _read_documents_with_account(spark, source)
        .filter(is_billed)
        .groupBy("company_no", month_of("inv_date").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("acct_no", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_same_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy("company_no", add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_same_month, col("rows"))).alias("row_count"),
            F.max(when(is_same_month, hll_sketch_estimate("sketch"))).alias("accounts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts_12m"),
        )
        .filter(all_not_null("row_count"))
    )


def approx_heavy_accounts(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Return the accounts with at least ``min_share`` of the ledger's rows, which may not fit in one message.

    A frequent-items pass yields a bounded candidate list with no false negatives. A second pass
    counts each candidate, grouping all other accounts under a single null key.
    """
    accounts = _read_documents_with_account(spark, source).select("acct_no")
    candidates = accounts.freqItems(["acct_no"], min_share / 2).select(
        explode("acct_no_freqItems").alias("suspect")
    )
    flagged = accounts.join(
        broadcast(candidates), col("acct_no") == col("suspect"), "left"
    )
    counts = flagged.groupBy(col("suspect").alias("acct_no")).agg(
        count("*").alias("estimated_rows")
    )
    counts_with_total = counts.agg(
        collect_list(struct("acct_no", "estimated_rows")).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    is_heavy_hitter = col("estimated_rows") / col("total_rows") >= min_share
    return counts_with_total.select(inline("counts"), "total_rows").filter(
        all_not_null("acct_no") & is_heavy_hitter
    )


def _read_documents_with_account(spark: SparkSession, source: str) -> DataFrame:
    return Ledger(spark, source)["ar_documents"].filter(col("acct_no") != "")
