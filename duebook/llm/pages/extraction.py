"""Block labeller training on a bounded sample of pages, and inference on the full dataset."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    xxhash64,
)

from duebook.llm.frames import with_arrow_text_columns
from duebook.llm.pages.blocks import HINT_KEYWORDS, FEATURE_BITS, Block, split_blocks
from duebook.llm.pages.features import build_block_features, iter_feature_batches
from duebook.llm.pages.layouts import SyntheticPageGenerator
from duebook.llm.pages.lstm import BlockLabeller

_MAIN_CONTENT_MASK = FEATURE_BITS["article"] | FEATURE_BITS["main"]
_BOILERPLATE_MASK = sum(
    FEATURE_BITS[tag] for tag in ("aside", "dialog", "footer", "form", "nav")
) + sum(
    FEATURE_BITS[f".{hint}"]
    for hint in HINT_KEYWORDS
    if hint not in ("content", "header")
)


def train_block_labeller(
    pages: DataFrame,
    *,
    truth: str | None = None,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    composed_pages: int = 2000,
    steps: int = 500,
) -> BlockLabeller:
    """Train a labeller on up to ``sample_pages`` hash-sampled pages with at most ``sample_page_bytes`` of ``html``.

    If ``truth`` names a column with the ground-truth main text, one block per line, it supplies the labels.
    Otherwise labels are inferred from pages with an ``article`` or ``main`` element. The sample is augmented with
    ``composed_pages`` synthetic pages that put its words in random layouts, so training works even on empty input.
    """
    pages_with_truth = pages.select(
        "html", (col(truth) if truth else lit(None)).cast("string").alias("truth")
    )
    eligible = pages_with_truth.filter(
        octet_length("html").between(1, sample_page_bytes) & is_valid_utf8("html")
    )
    # Every task emits its own top-k candidates, so rank on hashes alone and fetch HTML only for the selected pages.
    ranked = eligible.withColumns(
        {"unlabelled": isnull("truth"), "rank": xxhash64("html", "truth")}
    )
    top_ranks = (
        ranked.select("unlabelled", "rank")
        .distinct()
        .orderBy("unlabelled", "rank")
        .limit(sample_pages)
    )
    sample = (
        ranked.join(broadcast(top_ranks.select("rank")), "rank", "left_semi")
        .distinct()
        .collect()
    )
    examples = [
        _label_blocks(page.html, page.truth)
        for page in sorted(sample, key=lambda page: page.rank)
    ]

    words = [
        word
        for blocks, _ in examples
        for block in blocks
        for word in block.text.split()
    ]
    page_generator = SyntheticPageGenerator(
        words + " ".join(HINT_KEYWORDS.values()).split()
    )
    examples += [
        _label_blocks(*page_generator.compose()) for _ in range(composed_pages)
    ]
    examples = [(blocks, labels) for blocks, labels in examples if labels.any()]
    if not examples:
        raise ValueError("no page has a known main text")
    features = build_block_features([blocks for blocks, _ in examples])
    labeller = BlockLabeller(features[0].shape[1])
    labeller.fit(features, [labels for _, labels in examples], steps)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, *, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main text, joined by newlines.

    ``n_blocks`` and ``n_kept`` count the total and retained blocks. Scripts, styles and hidden elements produce
    no blocks. Null, empty and textless pages give an empty text, and malformed HTML is parsed much as a browser
    would. Each row is processed independently, including duplicates, and no shuffle is required.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for batch in batches:
            page_blocks = [
                split_blocks(html.decode(errors="replace"))
                for html in batch.cast(pa.large_binary()).to_pylist()
            ]
            n_blocks = np.array([len(blocks) for blocks in page_blocks])
            keep_masks = [
                scores >= threshold
                for scores in broadcast_labeller.value.read_slices(
                    iter_feature_batches(page_blocks), n_blocks
                )
            ]
            texts = [
                "\n".join(block.text for block in compress(*page))
                for page in zip(page_blocks, keep_masks, strict=True)
            ]
            yield texts, n_blocks, [int(mask.sum()) for mask in keep_masks]

    return with_arrow_text_columns(
        pages, extract_batches, "text string, n_blocks long, n_kept long", "html"
    )


def _label_blocks(html: str, main_text: str | None) -> tuple[list[Block], np.ndarray]:
    """Return a page's blocks and main-text labels, from the lines of ``main_text`` or, if it is None, the markup."""
    blocks = split_blocks(html)
    if main_text is None:
        return blocks, np.array(
            [
                block.path & _MAIN_CONTENT_MASK and not block.path & _BOILERPLATE_MASK
                for block in blocks
            ],
            bool,
        )
    lines = set(main_text.split("\n"))
    return blocks, np.array([block.text in lines for block in blocks], bool)
