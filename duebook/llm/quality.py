"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A document is compressed with each, and
the normalised difference between the two sizes is calibrated into a probability on examples held out from
dictionary training.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, sha2, xxhash64

from duebook.llm.frames import with_arrow_text_columns, staged, text_or_empty
from duebook.llm.logistic import fit_logistic, sigmoid

_COMPRESSION_LEVEL = 1
_DICTIONARY_BYTES = 110_000
# A long text mostly matches against itself rather than the dictionary. Compressing in chunks weights all parts equally.
_EXCERPT_CHUNK_BYTES = 1024
# Added to the sizes before normalising, so that a byte or two of noise cannot dominate the score of a very short text.
_SMOOTHING_BYTES = 32
_L2_PENALTY = 0.05
_SATURATED_LOGIT = 50.0


@dataclass(frozen=True)
class CompressionClassifier:
    """The two compression dictionaries, and the logistic weights that map compression features to a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


@dataclass(frozen=True)
class _TrainingExample:
    """The digest of a full training text, and the size-limited excerpt used for dictionary training."""

    digest: str
    excerpt: bytes


class _DictionaryCompressor:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self._compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            )
            for content in (good, bad)
        ]

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return, per text, the good dictionary's relative saving over the bad, the compression ratio and a bias term.

        The ratio disambiguates a saving near 0, which is typical both of a few plain words and of highly
        repetitive text that compresses well without any dictionary.
        """
        compressed_sizes = [
            [
                sum(len(compressor.compress(chunk)) for chunk in _pieces(text))
                for text in texts
            ]
            for compressor in self._compressors
        ]
        good_size, bad_size, raw_size = (
            np.array([*compressed_sizes, [len(text) for text in texts]], float)
            + _SMOOTHING_BYTES
        )
        ratio = np.minimum(np.minimum(good_size, bad_size) / raw_size, 1)
        return np.column_stack(
            [
                (bad_size - good_size) / np.maximum(good_size, bad_size),
                ratio,
                np.ones(len(texts)),
            ]
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 2000,
    example_bytes: int = 8192,
) -> CompressionClassifier:
    """Fit the classifier on documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Training uses at most ``sample_rows`` documents per class, sampled by hash. The dictionaries are trained on
    at most ``example_bytes`` of each document, sampled evenly across its length, while calibration uses the
    full texts. Null ids, null labels, ids with conflicting labels and empty texts are ignored, and examples
    are deduplicated. With no bad examples every text scores 1; with only bad examples every text scores 0.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ids_by_class = (valid_labels.filter(col("quality") == label) for label in (1, 0))
    sampled_ids = broadcast(
        DataFrame.union(
            *(
                ids.orderBy(xxhash64("doc_id")).limit(sample_rows)
                for ids in ids_by_class
            )
        )
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    sample = (
        labelled_docs.groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .filter("text != ''")
    )
    return _fit_classifier(
        staged(sample.select("quality", sha2("text", 256).alias("digest"), "text")),
        example_bytes,
    )


def score_quality(
    docs: DataFrame, classifier: CompressionClassifier, *, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and ``predicted``, 1 if ``score >= threshold``.

    The score depends only on the text, so duplicate rows score the same, as do all null or empty texts.
    No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        compressor = _DictionaryCompressor(
            broadcast_model.value.good, broadcast_model.value.bad
        )
        for texts in batches:
            features = compressor.features(texts.cast(pa.large_binary()).to_pylist())
            scores = sigmoid((features * broadcast_model.value.weights).sum(axis=1))
            yield scores, (scores >= threshold).astype(np.int32)

    return with_arrow_text_columns(docs, score_batches, "score double, predicted int")


def _fit_classifier(sample: DataFrame, example_bytes: int) -> CompressionClassifier:
    good, bad = _collect_examples(sample, example_bytes)
    if not good or not bad:
        return CompressionClassifier(
            b"", b"", (0.0, 0.0, -_SATURATED_LOGIT if bad else _SATURATED_LOGIT)
        )
    line_doc_counts = Counter(
        line for example in good + bad for line in set(example.excerpt.split(b"\n"))
    )
    dictionaries = [
        _build_dictionary(
            [example.excerpt for example in examples[::2]], line_doc_counts
        )
        for examples in (good, bad)
    ]
    held_out_good = good[1::2] or good
    held_out_bad = bad[1::2] or bad
    features_by_digest = _compute_full_text_features(sample, dictionaries)
    features = np.array(
        [features_by_digest[example.digest] for example in held_out_good + held_out_bad]
    )
    targets = np.repeat([1.0, 0.0], [len(held_out_good), len(held_out_bad)])

    mean = np.append(features[:, :-1].mean(axis=0), 0)
    std = np.append(features[:, :-1].std(axis=0) + 1e-9, 1)
    weights = fit_logistic((features - mean) / std, targets, _L2_PENALTY) / std
    weights[-1] -= weights @ mean
    return CompressionClassifier(*dictionaries, tuple(weights.tolist()))


def _collect_examples(
    sample: DataFrame, example_bytes: int
) -> list[list[_TrainingExample]]:
    """Collect the distinct good and bad examples to the driver as two lists, each sorted by hash."""

    def extract_excerpts(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            yield (
                [
                    _make_excerpt(text, example_bytes)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ],
            )

    rows = (
        with_arrow_text_columns(sample, extract_excerpts, "excerpt binary")
        .drop("text")
        .collect()
    )
    by_class = (
        {
            _TrainingExample(row.digest, bytes(row.excerpt))
            for row in rows
            if row.quality == label
        }
        for label in (1, 0)
    )
    return [
        sorted(
            examples, key=lambda example: (zlib.crc32(example.excerpt), example.digest)
        )
        for examples in by_class
    ]


def _make_excerpt(text: bytes, max_bytes: int) -> bytes:
    """Return the text if it fits in ``max_bytes``, otherwise evenly spaced chunks of it joined by newlines."""
    if len(text) <= max_bytes:
        return text
    n_chunks = max(-(-max_bytes // _EXCERPT_CHUNK_BYTES), 2)
    chunk_size = max(max_bytes // n_chunks - 1, 0)
    starts = ((len(text) - chunk_size) * i // (n_chunks - 1) for i in range(n_chunks))
    return b"\n".join(text[start : start + chunk_size] for start in starts)


def _compute_full_text_features(
    sample: DataFrame, dictionaries: Sequence[bytes]
) -> dict[str, list[float]]:
    """Return each text's features keyed by its digest. The texts themselves stay on the executors."""

    def compute_features(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        compressor = _DictionaryCompressor(*dictionaries)
        for texts in batches:
            yield (
                compressor.features(texts.cast(pa.large_binary()).to_pylist()).tolist(),
            )

    return dict(
        with_arrow_text_columns(sample, compute_features, "features array<double>")
        .select("digest", "features")
        .collect()
    )


def _build_dictionary(texts: Sequence[bytes], line_doc_counts: Counter[bytes]) -> bytes:
    """Train a dictionary on the texts, dropping lines shared by several examples as uninformative boilerplate."""
    filtered_texts = [
        b"\n".join(line for line in text.split(b"\n") if line_doc_counts[line] == 1)
        for text in texts
    ]
    chunks = [chunk for text in filtered_texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return b" " + b"".join(chunks)[:_DICTIONARY_BYTES]


def _pieces(text: bytes) -> Iterator[bytes]:
    n_chunks = -(-len(text) // _EXCERPT_CHUNK_BYTES)
    return (
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    )
