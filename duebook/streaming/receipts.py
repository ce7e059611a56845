"""Streaming jobs for incoming payments: open balances, daily totals, invoice-receipt matches and remittances."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
)

from duebook.functions.columns import all_not_null
from duebook.functions.dates import as_date, days_between, as_timestamp
from duebook.functions.money import MONEY_SUM_TYPE, sum_money
from duebook.operators.joins import broadcast_if_small, lookup
from duebook.operators.settlements import aggregate_invoice_documents, receipts
from duebook.settings import VOID_STATUS
from duebook.sources.ledger import Ledger, normalize_keys
from duebook.sources.paths import SharedPath
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import checkpoint, resolve_output_folder
from duebook.streaming.feeds import (
    append_batch_idempotently,
    read_table_stream,
    run_available_now,
    create_empty_batch,
    create_batch_writer,
    create_update_writer,
)
from duebook.streaming.seen import BATCH_COLUMN, DeduplicationStore


def stream_open_balances(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Maintain each invoice's balance in ``out/balances`` as cheque lines arrive.

    The set of invoices is fixed when the table is created. Unmatched receipts are written to ``out/unknown``.
    """
    output_dir = resolve_output_folder(spark, out, "open-balances")
    balances_table = KeyedTable(spark, f"{output_dir}/balances", ["doc_no"])
    if not balances_table.exists():
        balances_table.replace(
            aggregate_invoice_documents(Ledger(spark, source)["ar_documents"]).select(
                "doc_no",
                col("amount").alias("invoice_total"),
                lit(0).cast("long").alias("receipts"),
                lit(0).cast(MONEY_SUM_TYPE).alias("paid"),
                lit(None).cast("timestamp_ntz").alias("last_paid_at"),
                col("amount").alias("open_amount"),
            )
        )
    invoices_df = balances_table.read().select("doc_no", "invoice_total")
    receipts_df = _read_receipt_stream(spark, source)
    totals_df = receipts_df.groupBy("doc_no").agg(
        count("*").alias("receipts"),
        sum_money("amount").alias("paid"),
        F.max("applied_at").alias("last_paid_at"),
    )

    def upsert_balances(batch_df: DataFrame) -> None:
        changed_df = invoices_df.join(broadcast_if_small(batch_df), "doc_no")
        balances_table.merge(
            changed_df.withColumn("open_amount", expr("invoice_total - paid"))
        )

    def write_unmatched_receipts(batch_df: DataFrame, batch_id: int) -> None:
        matched_invoices_df = invoices_df.join(
            broadcast_if_small(batch_df.select("doc_no").distinct()),
            "doc_no",
            "left_semi",
        )
        append_batch_idempotently(
            lookup(batch_df, matched_invoices_df, "doc_no", "left_anti"),
            f"{output_dir}/unknown",
            batch_id,
        )

    run_available_now(
        spark,
        create_update_writer(
            totals_df, upsert_balances, f"{output_dir}/progress/balances"
        ),
        create_batch_writer(
            receipts_df, write_unmatched_receipts, f"{output_dir}/progress/unknown"
        ),
    )
    return balances_table.read()


def stream_daily_payments(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Maintain daily payment totals in ``out/days``, deduplicating redelivered rows and applying late data.

    Postings with a null date are written to ``out/undated``.
    """
    output_dir = resolve_output_folder(spark, out, "daily-payments")
    postings_df = read_table_stream(spark, source, "payments")
    dedup_store = DeduplicationStore(postings_df, f"{output_dir}/seen", "period_date")
    daily_totals_table = KeyedTable(spark, f"{output_dir}/days", ["period_day"])

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals_table.merge(
            aggregate_daily_totals(
                dedup_store.read(dedup_store.add(batch_df, batch_id))
            )
        )
        append_batch_idempotently(
            dedup_store.read([None])
            .filter(col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN),
            f"{output_dir}/undated",
            batch_id,
        )

    run_available_now(
        spark,
        create_batch_writer(postings_df, update_daily_totals, f"{output_dir}/progress"),
    )
    return (
        daily_totals_table.read()
        if daily_totals_table.exists()
        else aggregate_daily_totals(create_empty_batch(postings_df))
    )


def aggregate_daily_totals(postings_df: DataFrame) -> DataFrame:
    """Count and sum the non-void and void postings per day, and count those with a null status."""
    is_void = col("doc_status") == VOID_STATUS
    return (
        postings_df.filter(all_not_null("period_date"))
        .groupBy(as_date("period_date").alias("period_day"))
        .agg(
            count_if(~is_void).alias("postings"),
            sum_money("amount", ~is_void).alias("amount"),
            count_if(is_void).alias("void_postings"),
            sum_money("orig_amount", is_void).alias("void_amount"),
            count_if(is_void.isNull()).alias("unknown_postings"),
        )
    )


def stream_invoice_receipt_match(
    spark: SparkSession, source: str, *, within_hours: int = 720, out: str | None = None
) -> DataFrame:
    """Append each receipt applied within ``within_hours`` after its invoice date to ``out/matches``.

    Either side may arrive first. Both are stored in one table, and each micro-batch writes the pairs that it
    completes. This uses a regular batch join, so the receipts for a skewed document key are split across tasks.
    """
    output_dir = resolve_output_folder(spark, out, "invoice-receipts")
    max_delay = timedelta(hours=within_hours)
    invoices_df = normalize_keys(
        read_table_stream(spark, source, "ar_documents")
    ).filter(col("doc_category") == "IV")
    receipts_df = _read_receipt_stream(spark, source).selectExpr(
        "doc_no", "applied_at AS dated", "amount"
    )
    events_df = receipts_df.union(
        invoices_df.selectExpr("doc_no", "inv_date", "NULL")
    ).filter(all_not_null("doc_no", "dated"))
    dedup_store = DeduplicationStore(events_df, f"{output_dir}/seen", "dated")

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = dedup_store.read(
            dedup_store.add(batch_df, batch_id), max_delay
        ).withColumn("is_new", col(BATCH_COLUMN) == batch_id)
        affected_keys_df = broadcast_if_small(
            candidates_df.filter("is_new").select("doc_no").distinct()
        )
        append_batch_idempotently(
            match_new_events(
                candidates_df.join(affected_keys_df, "doc_no", "left_semi"), max_delay
            ),
            f"{output_dir}/matches",
            batch_id,
        )

    run_available_now(
        spark, create_batch_writer(events_df, append_matches, f"{output_dir}/progress")
    )
    empty_df = match_new_events(
        create_empty_batch(events_df).withColumn("is_new", lit(True)), max_delay
    )
    if not SharedPath(spark, f"{output_dir}/matches").names():
        return empty_df
    return (
        spark.read.schema(empty_df.schema)
        .parquet(f"{output_dir}/matches")
        .drop(BATCH_COLUMN)
    )


def match_new_events(events_df: DataFrame, max_delay: timedelta) -> DataFrame:
    """Join invoices (events with a null amount) to receipts up to ``max_delay`` later, if either ``is_new``.

    The join key includes a time bucket of that length, so each receipt is compared only with the invoice dates
    in its own bucket and the previous one.
    """
    bucketed_df = events_df.withColumn("period", _get_time_bucket("dated", max_delay))
    invoices_df = bucketed_df.filter("amount IS NULL").selectExpr(
        "doc_no",
        "dated AS inv_date",
        "is_new AS is_new_invoice",
        "explode(array(period, period + 1)) AS period",
    )
    receipts_df = bucketed_df.filter(all_not_null("amount")).withColumnRenamed(
        "dated", "applied_at"
    )
    return (
        lookup(receipts_df, invoices_df, ["doc_no", "period"], "inner")
        .filter("is_new OR is_new_invoice")
        .filter(col("applied_at").between(col("inv_date"), col("inv_date") + max_delay))
        .select("doc_no", "inv_date", "applied_at", "amount")
        .withColumn("days_to_receipt", days_between("inv_date", "applied_at"))
    )


def stream_remittance_sessions(
    spark: SparkSession, source: str, *, gap_hours: int = 2, out: str | None = None
) -> DataFrame:
    """Maintain remittances (sessions of cheque lines from one account) in ``out/remittances``.

    Spark's session windows would require a watermark, but a late line must be able to merge two
    sessions. The stream therefore pre-aggregates lines by document and time slot. A slot is one gap long,
    so it cannot contain a session boundary. Each micro-batch then re-sessionizes the affected accounts' slots.
    Assumes that a document's account does not change between restarts.
    """
    output_dir = resolve_output_folder(spark, out, "remittances")
    gap = timedelta(hours=gap_hours)
    documents_df = Ledger(spark, source)["ar_documents"].filter(col("acct_no") != "")
    account_lookup_df = checkpoint(
        documents_df.groupBy("doc_no").agg(F.min("acct_no").alias("acct_no"))
    )
    slot_totals_df = (
        _read_receipt_stream(spark, source)
        .groupBy("doc_no", _get_time_bucket("applied_at", gap).alias("slot"))
        .agg(
            F.min("applied_at").alias("started_at"),
            F.max("applied_at").alias("ended_at"),
            count("*").alias("receipts"),
            sum_money("amount").alias("amount"),
        )
    )
    slots_table = KeyedTable(
        spark, f"{output_dir}/slots", ["acct_no", "doc_no", "slot"]
    )
    remittances_table = KeyedTable(
        spark, f"{output_dir}/remittances", ["acct_no", "started_at"]
    )

    def update_sessions(batch_df: DataFrame) -> None:
        changed_df = checkpoint(
            account_lookup_df.join(broadcast_if_small(batch_df), "doc_no")
        )
        slots_table.merge(changed_df)
        accounts_df = broadcast_if_small(changed_df.select("acct_no").distinct())
        remittances_table.replace_groups(
            accounts_df,
            sessionize_receipts(checkpoint(slots_table.read(among=accounts_df)), gap),
        )

    run_available_now(
        spark,
        create_update_writer(slot_totals_df, update_sessions, f"{output_dir}/progress"),
    )
    if not remittances_table.exists():
        update_sessions(create_empty_batch(slot_totals_df))
    return remittances_table.read()


def sessionize_receipts(slot_totals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Group receipts, pre-aggregated by account, document and time slot, into remittance sessions.

    The window has one row per account and slot, so the date range bounds its size even for the largest account.
    """
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    account_window = Window.partitionBy("acct_no").orderBy("slot")
    is_same_session = col("started_at") <= lag("ended_at").over(account_window) + gap
    session_ids_df = (
        slot_totals_df.groupBy("acct_no", "slot")
        .agg(*time_bounds)
        .withColumn("opens", ~is_same_session.eqNullSafe(True))
        .select(
            "acct_no",
            "slot",
            count_if("opens").over(account_window).alias("remittance_no"),
        )
    )
    return (
        lookup(slot_totals_df, session_ids_df, ["acct_no", "slot"], "inner")
        .groupBy("acct_no", "remittance_no")
        .agg(
            *time_bounds,
            F.sum("receipts").alias("receipts"),
            count_distinct("doc_no").alias("documents"),
            sum_money("amount").alias("amount"),
        )
        .drop("remittance_no")
    )


def _read_receipt_stream(spark: SparkSession, source: str) -> DataFrame:
    return receipts(normalize_keys(read_table_stream(spark, source, "check_lines")))


def _get_time_bucket(time_column: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    seconds = (col(time_column) - as_timestamp(date.min)).cast("long")
    return call_function("div", seconds, lit(int(bucket_size.total_seconds())))
