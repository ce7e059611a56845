"""Storage for the output of reminder runs.

Under a common root, each run has a ``run_label=<label>`` directory in ``log`` (CSV) and in ``outbox`` or
``archive``, plus a file in ``totals``. An outbox or archive consists of two Parquet tables that are committed
atomically: ``envelopes`` has exactly one row per message, and ``parts`` has the letter bodies in numbered
chunks of bounded size, with no recipient data. Run output is never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StructField,
    StructType,
)

from duebook.sources.csv_files import create_csv_writer, read_csv, read_own_csv
from duebook.sources.paths import SharedPath
from duebook.sources.schemas import INT, SCHEMAS, TEXT, table_schema

LOG = "log"
OUTBOX = "outbox"
ARCHIVE = "archive"

SAVED_FILE_FORMAT = f"{ARCHIVE}/run_label=%s/%s/%s"
"""Logged path of an archived letter, relative to the root. Takes the run label, message ID and file name."""

_FILE_SCHEMA = table_schema(
    disposition=TEXT,
    display_name=TEXT,
    content_type=TEXT,
    content_id=TEXT,
    path=TEXT,
    size_bytes=LongType(),
)
ENVELOPE_SCHEMA = table_schema(
    message_id=TEXT,
    customer_name=TEXT,
    company_no=INT,
    **dict.fromkeys(
        (
            "from_header",
            "to_list",
            "cc_list",
            "recipients",
            "reply_to",
            "subject",
            "file_name",
        ),
        TEXT,
    ),
    invoice_count=LongType(),
    total_amount=DecimalType(38, 2),
    max_days_overdue=INT,
    is_mixed=BooleanType(),
    part_count=INT,
    files=ArrayType(_FILE_SCHEMA),
)
PART_SCHEMA = table_schema(
    message_id=TEXT,
    part_no=INT,
    part_count=INT,
    first_line=LongType(),
    last_line=LongType(),
    first_invoice=TEXT,
    last_invoice=TEXT,
    part_amount=DecimalType(38, 2),
    html=TEXT,
)

# Maps column names to their headers in a run's CSV log.
LOG_HEADINGS = {
    "logged_at": "Timestamp",
    "customer_name": "Customer Name",
    "company_no": "Company No",
    "trial": "Trial",
    "to_list": "To",
    "cc_list": "CC",
    "status": "Status",
    "invoice_count": "Invoice Count",
    "total_amount": "Total Amount",
    "saved_file": "Saved File",
    "error_message": "Error Message",
}

_TOTAL_COLUMN_TYPES = {"invoice_count": LongType(), "total_amount": DecimalType(38, 2)}
_RUN_LOG_SCHEMA = StructType(
    [
        StructField(
            name, _TOTAL_COLUMN_TYPES.get(name, SCHEMAS["reminder_log"][name].dataType)
        )
        for name in LOG_HEADINGS
    ]
)


def write_run_logs(log_df: DataFrame, path: str) -> None:
    """Write CSV logs to a new directory, partitioned by run. Small runs get one file, and large runs several."""
    output_df = (
        log_df.select("run_label", *LOG_HEADINGS)
        .withColumnsRenamed(LOG_HEADINGS)
        .hint("rebalance", "run_label")
    )
    SharedPath(log_df.sparkSession, path).write_once(
        create_csv_writer(output_df).partitionBy("run_label")
    )


def read_run_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV logs in a directory and validate their headers. Null strings are returned as empty strings."""
    return _read_csv_log(read_csv, spark, path, SCHEMAS["reminder_log"])


class RunStore:
    """Reads and writes the output of all runs under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)

    def claim(self, labels: Iterable[str], owner: str | None = None) -> str:
        """Atomically reserve the first available label, so that concurrent runs never share one.

        A run with the same ``owner`` as an earlier, unfinished run reuses that run's label.
        """
        owner = owner or uuid4().hex
        for label in labels:
            claim_path = self.root / "claims" / label
            is_unused = not any(
                self.folder(dataset, label).exists()
                for dataset in (LOG, OUTBOX, ARCHIVE)
            )
            if is_unused and claim_path.create(owner):
                return label
            if (
                claim_path.exists()
                and claim_path.read_text() == owner
                and not self.is_finished(label)
            ):
                return label
        raise FileExistsError(f"no free run label below {self.root}")

    def folder(self, dataset: str, label: str) -> SharedPath:
        """Return the path of the run's ``LOG``, ``OUTBOX`` or ``ARCHIVE``, which exists only once committed."""
        return self.root / dataset / f"run_label={label}"

    def labels(self, dataset: str) -> list[str]:
        """List the labels of the runs with a committed ``LOG``, ``OUTBOX`` or ``ARCHIVE``."""
        return [
            name.removeprefix("run_label=") for name in (self.root / dataset).names()
        ]

    def is_finished(self, label: str) -> bool:
        """Return whether the run has written its totals, which is its final step."""
        return (self.root / "totals" / f"{label}.json").exists()

    def write_letters(
        self, dataset: str, label: str, envelopes_df: DataFrame, parts_df: DataFrame
    ) -> None:
        """Write the run's ``OUTBOX`` or ``ARCHIVE``, committing both tables with a single rename."""
        target_path = self.folder(dataset, label)
        target_path.require_free()
        staging_path = target_path.draft()
        envelopes_df.to(ENVELOPE_SCHEMA).write.parquet(str(staging_path / "envelopes"))
        parts_df.to(PART_SCHEMA).write.parquet(str(staging_path / "parts"))
        staging_path.move_to(target_path)

    def read_envelopes(self, dataset: str, label: str | None = None) -> DataFrame:
        """Read one row per message from the ``OUTBOX`` or ``ARCHIVE`` of the given run, or of all runs."""
        return self._read_letters(dataset, "envelopes", ENVELOPE_SCHEMA, label)

    def read_parts(self, dataset: str, label: str | None = None) -> DataFrame:
        """Read the message parts. Concatenating a message's ``html`` in ``part_no`` order gives its letter."""
        return self._read_letters(dataset, "parts", PART_SCHEMA, label)

    def write_log(self, label: str, log_df: DataFrame) -> None:
        """Write the run's audit log as CSV."""
        self.folder(LOG, label).write_once(
            create_csv_writer(
                log_df.select(*LOG_HEADINGS).withColumnsRenamed(LOG_HEADINGS)
            )
        )

    def read_log(self, label: str) -> DataFrame:
        """Read the run's audit log."""
        log_df = _read_csv_log(
            read_own_csv, self.spark, str(self.folder(LOG, label)), _RUN_LOG_SCHEMA
        )
        return log_df.select(lit(label).alias("run_label"), "*")

    def read_logs(self) -> DataFrame:
        """Read the audit logs of all runs."""
        schema = StructType([StructField("run_label", TEXT), *_RUN_LOG_SCHEMA])
        if not self.labels(LOG):
            return self.spark.read.schema(schema).parquet()
        return _read_csv_log(read_own_csv, self.spark, str(self.root / LOG), schema)

    def write_totals(self, label: str, totals: Mapping[str, object]) -> None:
        """Write the run's totals as JSON, unless an earlier attempt of the run already wrote them."""
        (self.root / "totals" / f"{label}.json").create(
            json.dumps({"run_label": label, **totals}) + "\n"
        )

    def read_totals(self, label: str) -> dict[str, object]:
        """Read the run's totals."""
        return json.loads((self.root / "totals" / f"{label}.json").read_text())

    def _read_letters(
        self, dataset: str, table: str, schema: StructType, label: str | None
    ) -> DataFrame:
        paths = [
            str(self.folder(dataset, run_label) / table)
            for run_label in ([label] if label else self.labels(dataset))
        ]
        reader = self.spark.read.schema(
            StructType([*schema, StructField("run_label", TEXT)])
        )
        return (
            reader.option("basePath", str(self.root / dataset)) if paths else reader
        ).parquet(*paths)


def _read_csv_log(
    read_fn: Callable[..., DataFrame],
    spark: SparkSession,
    path: str,
    schema: StructType,
) -> DataFrame:
    csv_schema = StructType(
        [
            StructField(LOG_HEADINGS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    return (
        read_fn(spark, path, csv_schema)
        .select(csv_schema.names)
        .toDF(*schema.names)
        .fillna("")
    )
