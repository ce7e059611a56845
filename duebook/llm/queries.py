"""Queries that run each corpus operator with its production settings on the full tables in ``source``.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` as Parquet. Where
an operator's output is large, its query returns counts and digests that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from duebook.llm import vector_search
from duebook.llm.decontamination import find_contamination
from duebook.llm.jaccard import Similarity, similarity_components
from duebook.llm.line_dedup import remove_repeated_units
from duebook.llm.pages import extract_main_text, train_block_labeller
from duebook.llm.pii import BASE_KINDS, KINDS, find_personal_data
from duebook.llm.quality import score_quality, train_quality_classifier
from duebook.llm.suffixes import remove_repeated_strings
from duebook.llm.tokens import (
    BytePairCodec,
    encode_documents,
    read_token_files,
    read_tokenizer,
    write_token_files,
)
from duebook.sources.file_columns import STRICT_READ_OPTIONS
from duebook.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a full corpus table. A missing or corrupt file fails the job."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split, assigned by a hash of its id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, source, "labels").filter(~is_held_out())


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, adverts, comments and other boilerplate."""
    pages = read_corpus_table(spark, source, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def jaccard_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return similarity_components(
        read_corpus_table(spark, source, "documents"),
        Similarity(words=3, threshold=0.9),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    matches = find_contamination(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the base spans, and a list of all spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        return array_join(
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_corpus_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's probability of being good, using a classifier fitted on the training split only."""
    docs = read_corpus_table(spark, source, "documents")
    scored = score_quality(
        docs, train_quality_classifier(docs, training_labels(spark, source))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def unrepeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and long passages, keeping the first occurrence, and report the removed spans' input offsets."""
    deduplicated = remove_repeated_units(
        read_corpus_table(spark, source, "documents"), passage_chars=150
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_removed",
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_chars_removed"),
        expr(
            "array_join(transform(removed, span -> concat(span.start, ':', span.end)), ',')"
        ).alias("removed_spans"),
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded text."""
    codec = BytePairCodec(read_tokenizer(tokenizer))
    encoded = encode_documents(
        read_corpus_table(spark, source, "documents"), codec, packed=True, decode=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.to_fixed_point("embedding").alias("vector")
    )
    return vector_search.search(
        vector_search.build_approximation_file(vectors),
        vectors.filter("vec_id % 50 = 0"),
    )


def unrepeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and summarise each document."""
    return remove_repeated_strings(
        read_corpus_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Write all documents as token shards to the new directory ``out``, and return each document's position in them."""
    output_dir = resolve_output_folder(spark, out, "tokens")
    write_token_files(
        read_corpus_table(spark, source, "documents"),
        output_dir,
        read_tokenizer(tokenizer),
        end_id=end_id,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
