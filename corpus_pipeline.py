"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, so extra
columns pass through regardless of their names. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from duebook.cli import log_progress
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.frames import text_or_empty
from duebook.llm.jaccard import Similarity, drop_near_duplicates
from duebook.llm.pii import find_personal_data
from duebook.llm.quality import score_quality, train_quality_classifier
from duebook.llm.queries import BYTE_TOKENIZER, read_corpus_table, training_labels
from duebook.llm.stages import run_stages
from duebook.llm.tokens import BytePairCodec, encode_documents, read_tokenizer
from duebook.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier. Null text is treated as empty."""
    classifier = train_quality_classifier(docs, training_labels(spark, sf_dir))
    return (
        score_quality(_wrap_documents(docs), classifier)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Rows with blank text or a null id are kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Rows without PII are unchanged."""
    redacted_document = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_document = redacted_document.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("spans") > 0, redacted_document).otherwise(col("document"))
    return find_personal_data(_wrap_documents(docs)).select(inline(array(document)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ``ids`` (empty for null text) and flag whether decoding round-trips."""
    encoded_df = encode_documents(
        docs, BytePairCodec(read_tokenizer(BYTE_TOKENIZER)), decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids",
        (col("decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    Outputs are written to ``out``, which defaults to a new directory under the shared scratch directory.
    Pass the ``out`` of an interrupted run to resume it.
    """
    return run_stages(spark, sf_dir, STAGES, out)


def main() -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out",
        help="the folder for the stages' results; that of a stopped run resumes it",
    )
    args = parser.parse_args()
    log_progress()
    run(build_session(), args.source, out=args.out)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the full row into a ``document`` struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
