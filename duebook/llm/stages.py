"""Run corpus pipeline stages with checkpointing, so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.frames import WRITE_SETTINGS
from duebook.llm.queries import read_corpus_table
from duebook.session import default_settings
from duebook.sources.paths import SharedPath
from duebook.sources.workspace import resolve_output_folder, scratch_scope

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
"""A callable that takes the session, the previous stage's output documents and the corpus directory."""


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    out: str | None = None,
) -> DataFrame:
    """Run the named stages on the ``documents`` table of ``source``, and return the last stage's stored output.

    Each output is written atomically to ``out/<number>-<name>.parquet`` and read back by the next stage. The
    stage's scratch tables are then deleted, so they do not accumulate across stages. A rerun with the same
    ``out`` skips completed stages, and fails if the corpus directory or the stage names differ. Changes to
    the corpus contents are not detected and require a new ``out``.
    """
    output_dir = SharedPath(spark, resolve_output_folder(spark, out, "pipeline"))
    docs = read_corpus_table(spark, source, "documents")
    _claim_output_dir(
        output_dir,
        {
            "source": str(SharedPath(spark, source)),
            "stages": [name for name, _ in stages],
        },
    )
    for number, (name, stage) in enumerate(stages, start=1):
        table_name = f"{number}-{name}"
        stage_path = output_dir / f"{table_name}.parquet"
        if not stage_path.exists():
            with scratch_scope():
                _write_stage_output(stage(spark, docs, source), stage_path)
        docs = read_corpus_table(spark, str(output_dir), table_name)
        logger.info("Stage %s left %d rows in %s.", name, docs.count(), stage_path)
    return docs


def _claim_output_dir(output_dir: SharedPath, run_metadata: dict) -> None:
    """Write the run metadata if the directory is empty, and raise if the directory does not belong to this run."""
    metadata_path = output_dir / "_run.json"
    if not output_dir.names():
        metadata_path.create(json.dumps(run_metadata))
    if (
        not metadata_path.exists()
        or json.loads(metadata_path.read_text()) != run_metadata
    ):
        raise FileExistsError(
            f"{output_dir} holds something other than a run of these stages over this corpus"
        )


def _write_stage_output(df: DataFrame, path: SharedPath) -> None:
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        path.write_once(df.write.format("parquet"))
