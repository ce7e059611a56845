"""Extract candidate PII spans, score them from labeller votes and group them by document. No Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from duebook.llm.frames import row_key, staged, text_or_empty, join_document_results
from duebook.llm.pii.labellers import (
    KINDS,
    CANDIDATE_PATTERNS,
    CandidatePattern,
    build_prefilters,
    is_valid_match,
    votes,
)
from duebook.llm.pii.model import SpanClassifier, fit_span_classifier
from duebook.llm.spans import replace_spans

_CONTEXT_CHARS = 48


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Estimate labeller reliabilities and train the span classifier on all ``docs``. No labels are required."""
    return fit_span_classifier(_build_candidate_spans(docs))


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    *,
    threshold: float = 0.65,
) -> DataFrame:
    """Add the PII ``spans`` found in each full ``text``, and a ``redacted`` column with the spans replaced by tags.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``score`` and a ``base`` flag.
    Base spans are well-formed email addresses, IPv4 addresses, card numbers and international phone numbers,
    and are always kept. Other spans, such as names, national phone numbers or keys, are kept if they score at least
    ``threshold`` and are not contained in another span. Overlapping spans are redacted together.

    If no ``classifier`` is given, one is trained on ``docs``. Null and empty texts yield no spans and an empty
    ``redacted`` value. IDs may be null or non-unique; duplicate rows count once in training and get the same result.
    """
    candidates = staged(_build_candidate_spans(docs))
    scored = candidates.withColumn(
        "score", (classifier or fit_span_classifier(candidates)).score()
    )
    span_window = Window.partitionBy("key").orderBy(
        "start", desc("end"), desc("base"), desc("score"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted = scored.filter(col("base") | (col("score") >= threshold))
    retained = accepted.withColumn(
        "is_outer", col("end") > coalesce(max_prev_end, lit(0))
    ).filter("base OR is_outer")
    outer_span = when(col("is_outer"), struct("byte_start", "byte_end", "kind"))
    spans_by_doc = retained.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end", "kind", "base", "score"))).alias(
            "spans"
        ),
        sort_array(collect_list(outer_span)).alias("cuts"),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans, redactions = (
            coalesce(result[name], array()) for name in ("spans", "cuts")
        )
        redacted = replace_spans(
            text_or_empty(),
            redactions,
            lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
        )
        return {"spans": spans, "redacted": redacted.cast("string")}

    return join_document_results(docs, spans_by_doc, build_output_columns)


def _build_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate pattern match, with its offsets, labeller ``votes`` and features (``traits``)."""
    kind = col("kind")
    value = col("value")
    before = col("before")
    running_window = Window.partitionBy("key", "proposer").orderBy("place")
    features = {f"is_{name}": kind == name for name in KINDS} | {
        "is_long": length(value) >= 16,
        "is_mixed": value.rlike(r"\d") & value.rlike(r"\p{L}"),
        "is_field": before.rlike(r"[:=]\W{0,3}\z"),
    }
    # Matches and the gaps between them cover the whole text, so cumulative sums of their lengths give the offsets.
    with_offsets = _find_matches(docs).withColumns(
        {
            "end": F.sum("chars").over(running_window),
            "byte_end": F.sum("bytes").over(running_window),
        }
    )
    return with_offsets.select(
        "key",
        "kind",
        (col("end") - length(value)).alias("start"),
        "end",
        (col("byte_end") - octet_length(value)).alias("byte_start"),
        "byte_end",
        (col("base") & is_valid_match(kind, value)).alias("base"),
        _to_int_struct(votes(kind, value, before, col("after"))).alias("votes"),
        _to_int_struct(features).alias("traits"),
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return each match with its context and the ``chars`` and ``bytes`` from the previous match's end to its own end."""

    def extract_matches(candidate_pattern: CandidatePattern) -> Column:
        match_struct = struct(
            lit(candidate_pattern.kind).alias("kind"),
            lit(candidate_pattern.base).alias("base"),
            lit(candidate_pattern.pattern).alias("pattern"),
            regexp_extract_all("text", lit(candidate_pattern.pattern), 0).alias(
                "values"
            ),
        )
        return when(col(candidate_pattern.sign), match_struct)

    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    # Using a generator expression evaluates each prefilter once, no matter how many patterns reference it.
    with_prefilters = texts.select(
        "*",
        inline(
            array(
                struct(*(c.alias(n) for n, c in build_prefilters(col("text")).items()))
            )
        ),
    )
    extracted = with_prefilters.select(
        "key",
        "text",
        posexplode(array(*map(extract_matches, CANDIDATE_PATTERNS))).alias(
            "proposer", "found"
        ),
    )
    with_gaps = extracted.filter("size(found.values) > 0").select(
        "key",
        "proposer",
        "found.*",
        explode(array(split("text", col("found.pattern")))).alias("gaps"),
    )
    following_gaps = F.slice("gaps", 2, size("values")).alias("following")
    matches = with_gaps.select(
        "key",
        "proposer",
        "kind",
        "base",
        posexplode(arrays_zip("values", "gaps", following_gaps)).alias("place", "m"),
    )
    value, gap = col("m.values"), col("m.gaps")
    with_context = matches.filter(value.isNotNull()).withColumns(
        {
            "value": value,
            "before": right(gap, lit(_CONTEXT_CHARS)),
            "after": left("m.following", lit(1)),
            "chars": length(gap) + length(value),
            "bytes": octet_length(gap) + octet_length(value),
        }
    )
    return with_context.drop("m").distinct()


def _to_int_struct(fields: dict[str, Column]) -> Column:
    return struct(*(value.cast("int").alias(name) for name, value in fields.items()))
