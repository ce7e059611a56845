"""Delivery status tracking for a run's outbox: sent, failed and still-queued messages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from duebook.functions.columns import all_not_null
from duebook.operators.joins import broadcast_if_small, join_nulls_equal, lookup
from duebook.operators.messages import QUEUED
from duebook.operators.run_history import is_send_attempt
from duebook.operators.statements import STATEMENT_KEY
from duebook.sources.ledger import Ledger, conform_to_schema
from duebook.sources.run_store import RunStore
from duebook.sources.schemas import INT, TEXT, TIME, table_schema
from duebook.sources.stored_tables import KeyedTable
from duebook.sources.workspace import resolve_output_folder

RESULT_SCHEMA = table_schema(
    customer_name=TEXT, company_no=INT, status=TEXT, result_at=TIME
)
RESULT_COLUMNS = RESULT_SCHEMA.names


class DeliveryLog:
    """A persisted copy of one run's audit log, into which the mail relay's delivery results are merged.

    Each result has the ``RESULT_COLUMNS`` and a status of SUCCESS or FAILED. A message takes the status of
    its latest result, with ties resolved in favor of SUCCESS, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = KeyedTable(spark, f"{folder}/log", STATEMENT_KEY)
        self._unmatched = KeyedTable(spark, f"{folder}/unmatched", RESULT_COLUMNS)

    def start(self, run_log: DataFrame) -> None:
        """Initialize the table from the run's log if it does not exist yet."""
        if not self._log.exists():
            self._log.replace(
                run_log.withColumn("result_at", lit(None).cast("timestamp_ntz"))
            )

    def merge(self, results: DataFrame) -> None:
        """Merge a batch of results, quarantining those that are invalid or match no queued message."""
        results = results.select(RESULT_COLUMNS)
        is_valid = is_send_attempt() & all_not_null("status", "result_at")
        affected_df = self._log.read(
            among=broadcast_if_small(results.select(STATEMENT_KEY).distinct())
        )
        messages = affected_df.filter((col("status") == QUEUED) | is_send_attempt())
        unmatched_df = lookup(
            results.filter(is_valid),
            messages.select(STATEMENT_KEY),
            STATEMENT_KEY,
            "left_anti",
        )
        self._unmatched.merge(
            unmatched_df.unionByName(results.filter(~is_valid)).distinct()
        )

        # SUCCESS sorts after FAILED, and a message with a null result_at sorts before any result.
        sort_key = struct("result_at", "status")
        latest_df = (
            results.filter(is_valid)
            .groupBy(STATEMENT_KEY)
            .agg(F.max(sort_key).alias("latest"))
        )
        stale_df = messages.join(latest_df, STATEMENT_KEY).filter(
            col("latest") > sort_key
        )
        self._log.merge(
            stale_df.withColumns(
                {name: col(f"latest.{name}") for name in ("status", "result_at")}
            )
        )

    def read(self) -> DataFrame:
        """Return the current state of the log."""
        return self._log.read()

    def unmatched(self) -> DataFrame:
        """Return the quarantined results."""
        return self._unmatched.read()


def merge_result_batches(
    run_log: DataFrame, batches: Iterable[DataFrame], out: str | None = None
) -> DataFrame:
    """Merge result batches into the delivery log in ``out`` and return each statement's current status."""
    spark = run_log.sparkSession
    delivery_log = DeliveryLog(spark, resolve_output_folder(spark, out, "deliveries"))
    delivery_log.start(run_log)
    for batch in batches:
        delivery_log.merge(batch)
    return delivery_log.read().select(*RESULT_COLUMNS, "invoice_count", "total_amount")


def delivery_results_merge(
    spark: SparkSession, runs: str, *, label: str, results: Sequence[str] = ()
) -> DataFrame:
    """Merge the mail relay's Parquet ``results`` into the log of run ``label`` in the ``runs`` folder."""
    batches = (
        conform_to_schema(spark.read.parquet(path), path, RESULT_SCHEMA)
        for path in results
    )
    return merge_result_batches(
        RunStore(spark, runs).read_log(label), batches, f"{runs}/deliveries/{label}"
    )


def read_stored_logs(store: RunStore) -> DataFrame:
    """Read the logs of all stored runs, using the status and timestamp of the delivery result where one exists."""
    logs = store.read_logs()
    folder = store.root / "deliveries"
    tracked_labels = [
        label for label in folder.names() if (folder / label / "log").names()
    ]
    delivery_logs = (
        DeliveryLog(store.spark, str(folder / label)).read() for label in tracked_labels
    )
    updated_logs = (
        log.withColumn("logged_at", coalesce("result_at", "logged_at")).drop(
            "result_at"
        )
        for log in delivery_logs
    )
    return reduce(
        DataFrame.unionByName,
        updated_logs,
        logs.filter(~col("run_label").isin(tracked_labels)),
    )


def read_full_history(ledger: Ledger, runs: str | None) -> DataFrame:
    """Read the ledger's log, combined with the runs in the ``runs`` folder if one is given.

    If both contain the same statement for a run, the ledger's rows take precedence unless only the run store
    has its delivery outcome.
    """
    ledger_log = ledger["reminder_log"]
    if runs is None:
        return ledger_log
    join_keys = ["run_label", *STATEMENT_KEY]
    stored_logs = read_stored_logs(RunStore(ledger_log.sparkSession, runs))
    new_rows = join_nulls_equal(
        stored_logs,
        ledger_log.select(*join_keys, "status"),
        [*join_keys, "status"],
        "left_anti",
    )
    history = ledger_log.unionByName(new_rows)
    is_queued = col("status").eqNullSafe(QUEUED)
    attempted_keys = history.filter(is_send_attempt()).select(join_keys)
    return history.filter(~is_queued).unionByName(
        join_nulls_equal(
            history.filter(is_queued), attempted_keys, join_keys, "left_anti"
        )
    )
