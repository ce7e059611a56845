"""Test suffix-sort substring deduplication against a brute-force count of every window."""

from __future__ import annotations

import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
import pytest

from duebook.llm.suffixes import remove_repeated_strings
from duebook.llm.suffixes.sorting import multikey_quicksort
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    with_placeholder_columns,
)


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in texts:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append(
            (
                doc_id,
                len(data),
                keep_mask.count(0),
                spans,
                bytes(compress(data, keep_mask)),
            )
        )
    return results


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(200, 40_000), (200, 12), (11, 40), (1, 5000)]
)
def test_removes_exactly_the_repeated_windows(spark, length, bucket_rows):
    rng = Random(length)
    passage = prose(rng, 150)

    def make_text_with_quote() -> str:
        start = rng.choice([0, rng.randrange(len(passage))])
        quote = passage[start : start + rng.choice([80, 170, 180, 190, 400])]
        return (
            prose(rng, rng.choice([0, 1, 40]))
            + quote
            + prose(rng, rng.choice([0, 1, 40]))
        )

    exact, short = (rng.randbytes(length).hex()[:size] for size in (length, length - 1))
    texts = [
        *(make_text_with_quote() for _ in range(80)),
        *(edited(rng, passage, 3) for _ in range(4)),
        *("".join(rng.choices("ab\0", [30, 1, 1], k=700)) for _ in range(8)),
        *(
            f"{prose(rng, 9)}{run}!"
            for run in ("z" * 201, "y" * 200, "de " * 400, ("pq" * 45 + "r") * 9)
        ),
        *(
            f"<{exact}>",
            f"({exact})",
            f"[{short}]",
            f"{{{short}}}",
            exact[:-1],
            exact[-1:],
        ),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = prose(rng, 50)
    rows = [
        *enumerate(texts),
        (1, duplicate_text),
        (1, duplicate_text),
        (None, make_text_with_quote()),
        (None, make_text_with_quote()),
    ]
    result_df = remove_repeated_strings(
        documents(spark, rows), length=length, bucket_rows=bucket_rows
    ).drop("text")
    assert_same_rows(result_df.collect(), brute_force_repeated_spans(rows, length))


def test_removes_repeat_within_very_long_text(spark):
    rng = Random(1)
    first, second, repeat = (
        rng.randbytes(size).hex() for size in (700_000, 700_000, 150)
    )
    docs_df = with_placeholder_columns(
        documents(spark, [(1, f"{first}<{repeat}>{second}({repeat})")]),
        "key kept segments",
    )
    (row,) = remove_repeated_strings(docs_df).collect()
    assert (row.n_removed, row.kept, row.key) == (
        600,
        f"{first}<>{second}()".encode(),
        "theirs",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort(count):
    keys = np.random.default_rng(count).integers(3, size=(count, 7)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())
