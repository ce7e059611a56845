"""Merge and replace text spans using built-in Spark functions. Span ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    get,
    length,
    lit,
    size,
    substring,
    transform,
)


def assign_run_ids(spans: DataFrame) -> DataFrame:
    """Add a ``run`` id to each group of overlapping or adjacent ``[start, end)`` spans within a ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("after_gap", col("start") > max_previous_end)
    return flagged_spans.withColumn(
        "run", count_if("after_gap").over(window_spec)
    ).drop("after_gap")


def replace_spans(
    data: Column, spans: Column, replacement: Callable[[Column], Column] | None = None
) -> Column:
    """Return the bytes of ``data`` with each span removed, or replaced by the text ``replacement(span)``.

    ``spans`` is a non-null array of structs with ``byte_start`` and ``byte_end``, both ascending. Byte
    offsets keep the cost linear, whereas locating a code point requires scanning the text from its start.
    """

    def apply_replacements(text_bytes: Column) -> Column:
        def slice_before(index: Column, stop: Column) -> Column:
            start = coalesce(get(spans, index - 1)["byte_end"], lit(0))
            return substring(
                text_bytes, (start + 1).cast("int"), (stop - start).cast("int")
            ).cast("string")

        def build_fragment(span: Column, index: Column) -> Column:
            return concat(
                slice_before(index, span["byte_start"]),
                replacement(span) if replacement else lit(""),
            )

        return concat(
            array_join(transform(spans, build_fragment), ""),
            slice_before(size(spans), length(text_bytes)),
        )

    # The single-element array binds the bytes to a lambda variable, so they are not copied for every span.
    return transform(array(data.cast("binary")), apply_replacements)[0].cast("binary")
