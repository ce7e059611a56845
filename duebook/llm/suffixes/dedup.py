"""Exact substring deduplication on a sparse, distributed suffix array.

1. Each text is split into segments, one per anchor suffix (see ``anchors``). A suffix whose lead (fixed-length
   prefix) is unique in the corpus cannot match another, so it is filtered out before any text is shuffled.
2. The remaining suffixes are range-partitioned into buckets, using splitters sampled from the leads.
3. Each bucket sorts its suffixes by multikey quicksort and marks the duplicate windows (see ``sorting``).
4. A skewed lead with more suffixes than fit in one bucket is salted across several. Each of these buckets
   emits one representative per distinct window, and the representatives are compared across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from duebook.llm.arrays import to_byte_buffer
from duebook.llm.frames import (
    with_arrow_text_columns,
    row_key,
    staged,
    text_or_empty,
    with_arrow_columns,
    join_document_results,
)
from duebook.llm.spans import replace_spans, assign_run_ids
from duebook.llm.suffixes.anchors import SEGMENT_SCHEMA, find_segments
from duebook.llm.suffixes.sorting import classify_windows, find_true_runs
from duebook.operators.joins import lookup

_LEAD_BYTES = 64
_MAX_WINDOW_BYTES = 10_000
_MAX_RANGES = 4096
_SAMPLES_PER_RANGE = 64


def remove_repeated_strings(
    docs: DataFrame, *, length: int = 200, bucket_rows: int = 40_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and a match never crosses a document boundary. All occurrences are
    removed, including the first and overlapping ones, and duplicates are detected on the original input. Adds
    the columns ``n_bytes``, ``removed`` (maximal runs, as ``byte_start`` and ``byte_end``), ``n_removed`` and
    ``kept``. ``kept`` is binary, because a run may end inside a multi-byte character.

    Nothing is removed from null or short texts. Ids may be null or non-unique, and duplicate rows match each
    other, so the text is removed from both. ``bucket_rows``, the number of suffixes sorted at a time, only
    affects performance.
    """
    if not 1 <= length <= _MAX_WINDOW_BYTES or bucket_rows < 1:
        raise ValueError(
            f"the length must be between 1 and {_MAX_WINDOW_BYTES} bytes, and a bucket must hold a row"
        )
    lead_bytes = min(_LEAD_BYTES, (length + 1) // 2)
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    suffixes = staged(
        _extract_segment_bytes(
            texts,
            staged(_find_candidate_segments(texts, length, lead_bytes, bucket_rows)),
            length,
        )
    )
    window_runs = staged(
        _sort_buckets(_assign_buckets(suffixes, lead_bytes, bucket_rows), length)
    )

    spans = window_runs.filter("bytes IS NULL").selectExpr(
        "key", "start", f"start + windows + {length - 1} AS end"
    )
    spans = spans.union(
        _find_cross_bucket_duplicates(window_runs.filter("bytes IS NOT NULL"), length)
    )
    span = struct(F.min("start").alias("byte_start"), F.max("end").alias("byte_end"))
    merged_spans = (
        assign_run_ids(spans.distinct()).groupBy("key", "run").agg(span.alias("span"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = coalesce(result["spans"], array())
        return {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_removed": coalesce(result["n_removed"], lit(0)),
            "removed": removed,
            "kept": replace_spans(text_or_empty(), removed),
        }

    spans_by_doc = merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans"),
        expr("sum(span.byte_end - span.byte_start) AS n_removed"),
    )
    return join_document_results(docs, spans_by_doc, build_output_columns)


def _find_candidate_segments(
    texts: DataFrame, length: int, lead_bytes: int, bucket_rows: int
) -> DataFrame:
    """Return, per document, the segments with a non-unique lead, each with the number of ``buckets`` its lead needs."""

    def segment_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        return ([find_segments(batch, length, lead_bytes)] for batch in batches)

    doc_segments = staged(
        with_arrow_text_columns(
            texts, segment_batches, f"segments array<struct<{SEGMENT_SCHEMA}>>"
        ).drop("text")
    )
    segments = doc_segments.select("key", inline("segments"))
    lead_counts = segments.groupBy("lead_hash").agg(
        count("*").alias("suffixes"), F.max("copies").alias("copies")
    )
    duplicate_leads = lead_counts.filter("suffixes > 1 OR copies > 1")
    bucket_counts = duplicate_leads.select(
        "lead_hash", ceil(col("suffixes") / bucket_rows).alias("buckets")
    )
    candidates = (
        lookup(segments, bucket_counts, "lead_hash", "inner")
        .drop("lead_hash")
        .distinct()
    )
    return candidates.groupBy("key").agg(
        collect_list(struct(*candidates.drop("key").columns)).alias("segments")
    )


def _extract_segment_bytes(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one row per candidate segment and matching text row, with the segment's ``bytes``."""

    def slice_segments(text_bytes: Column) -> Column:
        return transform(
            "segments",
            lambda seg: seg.withField(
                "bytes",
                substring(text_bytes, seg["start"] + 1, seg["windows"] + length - 1),
            ),
        )

    joined = texts.join(candidates, "key")
    return joined.select(
        "key", inline(transform(array(col("text").cast("binary")), slice_segments)[0])
    )


def _assign_buckets(
    suffixes: DataFrame, lead_bytes: int, bucket_rows: int
) -> DataFrame:
    """Add ``range`` and ``part``, which together identify a bucket of about ``bucket_rows`` suffixes.

    The number of splitters is capped, so in a very large corpus each range is subpartitioned by a hash of the
    lead. The suffixes of a skewed lead are salted by their file path and row index in the staged table, which
    spreads even identical rows and is deterministic across task retries.
    """
    lead_col = substring("bytes", col("anchor") + 1, lit(lead_bytes))
    non_skewed = suffixes.filter("buckets = 1")
    row_count = max(non_skewed.count(), 1)
    range_count = min(-(-row_count // bucket_rows), _MAX_RANGES)
    sample = (
        non_skewed.sample(
            min(1.0, _SAMPLES_PER_RANGE * range_count / row_count), seed=0
        )
        .select(lead_col)
        .toArrow()
    )
    sorted_leads = np.sort(
        _to_fixed_width_strings(sample[0].combine_chunks(), lead_bytes)
    )
    splitters = suffixes.sparkSession.sparkContext.broadcast(
        sorted_leads[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].copy()
    )

    def find_range(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        return (
            [
                np.searchsorted(
                    splitters.value, _to_fixed_width_strings(batch, lead_bytes)
                )
            ]
            for batch in batches
        )

    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    subpartition = pmod(
        xxhash64(lead_col), lit(-(-row_count // (range_count * bucket_rows)))
    )
    part = when(col("buckets") == 1, subpartition).otherwise(
        xxhash64(lead_col, pmod(salt, "buckets"))
    )
    return with_arrow_columns(
        suffixes.withColumn("part", part), lead_col, find_range, "range long"
    )


def _sort_buckets(suffixes: DataFrame, length: int) -> DataFrame:
    """Return runs of ``windows`` from ``start``: duplicates if ``bytes`` is null, otherwise cross-bucket candidates."""

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        starts, window_counts, anchors, copies, bucket_counts = (
            bucket[name].to_numpy().astype(np.int64)
            for name in ("start", "windows", "anchor", "copies", "buckets")
        )
        segments = bucket["bytes"].combine_chunks()
        is_duplicate, is_representative = classify_windows(
            segments, anchors, window_counts, length
        )

        def build_runs(
            rows: np.ndarray,
            offsets: np.ndarray,
            counts: np.ndarray,
            with_bytes: bool = False,
        ) -> pa.Table:
            data = (
                segments.take(rows)
                if with_bytes
                else pa.nulls(len(rows), segments.type)
            )
            location_cols = {
                "key": bucket["key"].take(rows),
                "start": starts[rows] + offsets,
            }
            return pa.table(
                location_cols | {"windows": counts, "skipped": offsets, "bytes": data}
            )

        periodic_rows = np.flatnonzero(copies > 1)
        return pa.concat_tables(
            [
                build_runs(*find_true_runs(is_duplicate)),
                build_runs(
                    periodic_rows,
                    np.zeros_like(periodic_rows),
                    (window_counts * copies)[periodic_rows],
                ),
                build_runs(
                    *find_true_runs(is_representative & (bucket_counts > 1)[:, None]),
                    with_bytes=True,
                ),
            ]
        )

    key_type = suffixes.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start long, windows long, skipped long, bytes binary"
    return suffixes.groupBy("range", "part").applyInArrow(sort_bucket, schema)


def _find_cross_bucket_duplicates(window_runs: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows emitted by more than one bucket, compared by 128-bit digest."""
    windows = window_runs.select(
        "*", explode(expr("sequence(0L, windows - 1)")).alias("step")
    ).selectExpr(
        "key",
        "start + step AS start",
        f"unhex(md5(substring(bytes, int(skipped + step + 1), {length}))) AS digest",
    )
    duplicate_digests = windows.groupBy("digest").count().filter("count > 1")
    return lookup(windows, duplicate_digests, "digest", "left_semi").selectExpr(
        "key", "start", f"start + {length} AS end"
    )


def _to_fixed_width_strings(leads: pa.Array, width: int) -> np.ndarray:
    return to_byte_buffer(leads)[0].view(f"S{width}")
