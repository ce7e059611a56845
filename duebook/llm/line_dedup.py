"""Corpus-wide deduplication of lines, paragraphs and passages.

Each text is split into units by the task that reads it, and only digests and offsets are grouped. The first
occurrence of each digest is found by an aggregation and joined back in a way that adaptive query execution can
split, so a line that appears in every document does not cause task skew.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from duebook.functions.columns import ColumnOrName, as_column
from duebook.llm.arrays import build_list_array, lengths_to_offsets
from duebook.llm.frames import (
    with_arrow_text_columns,
    row_key,
    staged,
    text_or_empty,
    join_document_results,
)
from duebook.llm.spans import replace_spans
from duebook.operators.joins import lookup

# Each unit includes its trailing delimiter, so concatenating the units reproduces the text.
UNITS = {
    "line": r"[^\n]*+\n|[^\n]++",
    "paragraph": r"(?s).+?(?:\n(?:[ \t\r]*+\n)++|\Z)",
}
# A sentence never crosses a line break, so it always lies within a single line or paragraph.
SENTENCE = r"[^.!?。！？\n]*+(?:[.!?。！？]++[ \t\r]*+\n?|\n)|[^.!?。！？\n]++"

_BLANKS = r"\t-\r\x85\p{Z}"
# Match a run of single-spaced words at once, which is cheaper than one match per word.
_SPACED_WORDS = r"[\p{L}\p{M}\p{N}]++(?: [\p{L}\p{M}\p{N}]++)*+"
_SPLIT_SCHEMA = "units array<struct<unit: string, start: long, end: long, byte_start: long, byte_end: long>>"


def normalise_unit(unit: Column) -> Column:
    """Lowercase a unit and collapse each run of characters other than letters, marks and digits to one space.

    A unit with no letters or digits, such as a horizontal rule, keeps its symbols, since nothing else identifies it.
    """
    words = array_join(regexp_extract_all(lower(unit), lit(_SPACED_WORDS), 0), " ")
    symbols = trim(regexp_replace(unit, f"[{_BLANKS}]++", " "))
    return when(unit.rlike(r"[\p{L}\p{N}]"), words).otherwise(symbols)


def remove_repeated_units(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_chars: int = 1,
    passage_chars: int | None = None,
    rank: ColumnOrName = "doc_id",
) -> DataFrame:
    """Keep only the first occurrence of every ``line`` or ``paragraph`` in the whole corpus.

    Units are compared after :func:`normalise_unit`. Blank units are always kept, as are those whose normalised
    length is below ``min_chars``. The first occurrence is the one in the document with the lowest ``rank``, nulls
    last; ties are broken by ``doc_id``, then by text hash, then by position in the text.

    Unit matching misses a passage copied into the middle of a line. If ``passage_chars`` is set, sentences are
    compared in the same way, and runs of duplicate sentences totalling at least that many code points are also
    removed. Each contiguous span of such sentences outside the removed units counts as one additional unit.

    ``text`` is replaced by the deduplicated text (empty for null). ``removed`` lists each removed unit's ``start``
    and ``end`` as code point offsets into the original text, plus the document it is ``kept_in``, and ``n_removed``
    counts them. Rows with the same id and text are treated as one document and get the same result.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {list(UNITS)}")
    duplicates = _find_duplicate_units(
        docs, UNITS[unit], max(min_chars, 1), as_column(rank)
    )
    if passage_chars is not None:
        duplicates = _add_duplicate_passages(
            duplicates,
            _find_duplicate_units(docs, SENTENCE, 1, as_column(rank)),
            passage_chars,
        )
    span = struct("start", "end", "kept_in", "byte_start", "byte_end")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "text": replace_spans(text_or_empty(), spans).cast("string"),
            "n_removed": size(spans).cast("long"),
            "removed": transform(
                spans, lambda span: span.dropFields("byte_start", "byte_end")
            ),
        }

    return join_document_results(
        docs,
        duplicates.groupBy("key").agg(sort_array(collect_list(span)).alias("spans")),
        build_output_columns,
    )


def _find_duplicate_units(
    docs: DataFrame, pattern: str, min_chars: int, rank: Column
) -> DataFrame:
    """Return every occurrence of a unit after its first, with the document the first is ``kept_in``."""
    units = staged(_extract_units(docs, pattern, min_chars, rank))
    occurrence = struct(col("rank").isNull().alias("unranked"), "rank", "key", "start")
    first_occurrences = units.groupBy("digest").agg(
        F.min(occurrence).alias("keeper"), count("*").alias("copies")
    )
    duplicate_digests = staged(
        first_occurrences.filter("copies > 1").drop("copies")
    ).hint("merge")
    duplicates = lookup(units, duplicate_digests, "digest", "inner").filter(
        "start != keeper.start OR key != keeper.key"
    )
    duplicate_spans = staged(
        duplicates.withColumn("kept_in", col("keeper.key.doc_id")).drop(
            "digest", "rank", "keeper"
        )
    )
    # Input rows with the same id and text produce identical spans.
    return duplicate_spans.distinct()


def _add_duplicate_passages(
    units: DataFrame, sentences: DataFrame, min_run_chars: int
) -> DataFrame:
    """Return the duplicate ``units`` plus the parts of long runs of duplicate ``sentences`` they do not cover."""
    is_unit = col("is_unit")
    sentence_chars = expr("if(is_unit, 0, end - start)")
    spans = units.withColumn("is_unit", lit(True)).unionByName(
        sentences.withColumn("is_unit", lit(False))
    )
    # Flatten the key, because sorting by a numeric column is much faster than sorting by a struct.
    doc_key_cols = ["text_hash", "doc_id"]
    running_window = (
        Window.partitionBy(*doc_key_cols)
        .orderBy("start", is_unit.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: ``skipped`` is constant across adjacent sentences. So is ``run``, which also spans blank lines.
    island_cols = {
        "run": col("number") - count_if(~is_unit).over(running_window),
        "skipped": col("end") - F.sum(sentence_chars).over(running_window),
        "covered_to": F.max(when(is_unit, col("end")).otherwise(0)).over(
            running_window
        ),
    }
    annotated = (
        spans.select("key.*", "*")
        .withColumns(island_cols)
        .withColumn("covered", expr("start < covered_to"))
    )
    merged_spans = annotated.groupBy(
        *doc_key_cols, *island_cols, "covered", "is_unit"
    ).agg(
        *(F.min(name).alias(name) for name in ("start", "byte_start")),
        *(F.max(name).alias(name) for name in ("end", "byte_end")),
        min_by("kept_in", "start").alias("kept_in"),
    )
    run_chars = F.sum(sentence_chars).over(Window.partitionBy(*doc_key_cols, "run"))
    return (
        merged_spans.withColumn("long_run", run_chars >= min_run_chars)
        .filter("is_unit OR long_run AND NOT covered")
        .withColumn("key", struct("doc_id", "text_hash"))
    )


def _extract_units(
    docs: DataFrame, pattern: str, min_chars: int, rank: Column
) -> DataFrame:
    """Return the digest, offsets and index of every unit whose normalised length is at least ``min_chars``."""
    keyed_docs = docs.select(
        row_key().alias("key"),
        rank.alias("rank"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    split_docs = with_arrow_text_columns(
        keyed_docs,
        lambda slices: ([_split_units(texts, pattern)] for texts in slices),
        _SPLIT_SCHEMA,
    )
    units = split_docs.select(
        "key", "rank", posexplode("units").alias("number", "found")
    )
    # The explode blocks predicate pushdown, so the length filter does not normalise the unit a second time.
    normalised = explode(array(normalise_unit(col("found.unit")))).alias("plain")
    eligible_units = units.select(
        "rank", "key", "number", "found.*", normalised
    ).filter(length("plain") >= min_chars)
    return eligible_units.withColumn("digest", unhex(md5("plain"))).drop(
        "unit", "plain"
    )


def _split_units(texts: pa.Array, pattern: str) -> pa.Array:
    """Split each text into its non-blank units, with their code point and byte offsets."""
    units_per_text = pa.array(
        map(re.compile(pattern).findall, texts.to_pylist()), pa.list_(pa.string())
    )
    units = units_per_text.flatten()
    offsets = units_per_text.offsets.to_numpy()
    fields = {"unit": units}
    for prefix, lengths in (
        ("", pc.utf8_length(units)),
        ("byte_", pc.binary_length(units)),
    ):
        bounds = lengths_to_offsets(lengths.to_numpy())
        text_starts = np.repeat(bounds[offsets[:-1]], np.diff(offsets))
        fields |= {
            f"{prefix}start": bounds[:-1] - text_starts,
            f"{prefix}end": bounds[1:] - text_starts,
        }
    is_non_blank = pc.match_substring_regex(units, f"[^{_BLANKS}]").to_numpy(
        zero_copy_only=False
    )
    unit_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return build_list_array(
        unit_structs.filter(is_non_blank), lengths_to_offsets(is_non_blank)[offsets]
    )
