"""Read and write token ids as flat binary shards, with Elias-Fano encoded document boundaries.

Each shard is a single little-endian file with this layout:

    ids          concatenated token ids of all documents, as uint16 if they all fit, otherwise uint32
    boundaries   Elias-Fano: 0, followed by the end offset of each document
    doc ids      Elias-Fano: each ``doc_id`` minus the first; null ids sort last and are omitted
    footer       shard sort key, token count, token id width, first ``doc_id``, magic bytes

Token ids start at byte 0, so a trainer can memory-map them directly. Shards are written with Spark's text
writer, which passes bytes through unchanged and names the files ``part-*.txt``. This works on any file
system that Spark supports, and failed or retried tasks leave no stray output.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, shiftright, substring, xxhash64

from duebook.llm.arrays import build_binary_array, to_byte_buffer, iter_slices
from duebook.llm.frames import add_package_to_worker_path, staged, text_or_empty
from duebook.llm.tokens import elias_fano
from duebook.llm.tokens.chunks import TOKEN_ID_DTYPE
from duebook.llm.tokens.library import library_encoder
from duebook.operators.joins import broadcast_if_small
from duebook.operators.skew import sort_with_salt
from duebook.sources.file_columns import STRICT_READ_OPTIONS
from duebook.sources.paths import SharedPath

MAGIC = "DUETOKS1"
_FOOTER = struct.Struct("<qqqq")
_TAIL_BYTES = _FOOTER.size + len(MAGIC)
# A shard's sort key (``place``) has its index within the partition in these low bits, and the partition id above.
_SHARD_BITS = 24
_SECTION_BITS = _SHARD_BITS + 10


class TokenShard:
    """Random access to the documents of one shard, given its bytes or ``numpy.memmap(path, mode="r")``."""

    def __init__(self, content: bytes | np.ndarray) -> None:
        data = np.frombuffer(content, np.uint8)
        _, token_count, itemsize, self._first_id = _read_footer(data)
        self.ids = data[: token_count * itemsize].view(f"<u{itemsize}")
        self.boundaries = elias_fano.EliasFano(data[token_count * itemsize :])
        self._doc_ids = elias_fano.EliasFano(
            data[token_count * itemsize + self.boundaries.nbytes :]
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        start, end = self.boundaries.take([place, place + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null_ids = (
            self._doc_ids.take(np.arange(len(self._doc_ids))).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order to a new ``folder``.

    ``tokenizer_json`` is the contents of a ``tokenizers`` JSON file. A shard is closed once it reaches
    ``shard_tokens`` tokens, and documents never span shards. A null or empty text produces only ``end_id``. Null
    doc ids sort last, ties are broken by a hash of the text, and duplicate rows are kept. The write is atomic.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(broadcast_tokenizer.value)
        for batch in _slice_batches(batches, "text"):
            ids, offsets = encoder(batch["text"])
            terminated_ids = build_binary_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sort_key = TaskContext.get().partitionId() << _SHARD_BITS
        for sort_key, shard in enumerate(
            _rebatch_into_shards(encode_batches(batches), shard_tokens), first_sort_key
        ):
            yield pa.record_batch({"content": [_serialize_shard(shard, sort_key)]})

    add_package_to_worker_path(spark)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sorted_texts = sort_with_salt(texts, [asc_nulls_last("doc_id"), xxhash64("text")])
    shards = sorted_texts.mapInArrow(build_shards, "content binary").select(
        col("content").cast("string")
    )
    writer = shards.write.format("text").options(
        maxRecordsPerFile=1, lineSep=MAGIC, compression="none"
    )
    SharedPath(spark, folder).write_once(writer)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds packed little-endian uint32 values. The read fails if a file is truncated or is not a shard.
    """
    # The writer leaves one empty file if its first task had no rows.
    files = (
        spark.read.format("binaryFile")
        .options(**STRICT_READ_OPTIONS)
        .load(folder)
        .filter("length > 0")
    )

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, shard_offset in zip(
                batch["content"], batch["before"].to_pylist(), strict=True
            ):
                shard = TokenShard(content.as_buffer())
                offsets = shard.boundaries.take(np.arange(len(shard) + 1)).astype(
                    np.int64
                )
                metadata = {
                    "doc_id": shard.doc_ids(),
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                documents = pa.record_batch(
                    metadata
                    | {
                        "ids": build_binary_array(
                            shard.ids.astype(TOKEN_ID_DTYPE), offsets
                        )
                    }
                )
                yield from _slice_batches([documents], "ids")

    add_package_to_worker_path(spark)
    files_with_offsets = files.join(
        broadcast_if_small(_compute_shard_offsets(files)), "path"
    ).select("content", "before")
    return files_with_offsets.mapInArrow(
        unpack_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _compute_shard_offsets(files: DataFrame) -> DataFrame:
    """Compute the token offset (``before``) of each ``path`` as a two-level prefix sum over sections of 1,024 tasks."""

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_keys, token_counts, *_ = zip(
                *map(_read_footer, batch["tail"].to_pylist()), strict=True
            )
            yield pa.record_batch(
                {"path": batch["path"], "place": sort_keys, "ids": token_counts}
            )

    footers = files.select(
        "path", substring("content", -_TAIL_BYTES, _TAIL_BYTES).alias("tail")
    )
    shards = staged(
        footers.mapInArrow(parse_footers, "path string, place long, ids long")
    )
    shards = shards.withColumn("section", shiftright("place", _SECTION_BITS))
    section_totals = shards.groupBy("section").agg(F.sum("ids").alias("ids"))
    section_offsets = section_totals.select(
        "section",
        (F.sum("ids").over(Window.orderBy("section")) - col("ids")).alias("earlier"),
    )
    offset_in_section = F.sum("ids").over(
        Window.partitionBy("section").orderBy("place")
    ) - col("ids")
    return shards.join(section_offsets, "section").select(
        "path", (col("earlier") + offset_in_section).alias("before")
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit the size of ``column`` in each one."""
    for batch in batches:
        for column_slice in iter_slices([batch[column]]):
            yield batch[: len(column_slice)]
            batch = batch[len(column_slice) :]


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into one batch per shard, closing each at the document that reaches ``shard_tokens``."""
    pending, remaining_tokens = [], shard_tokens
    for batch in batches:
        while len(batch):
            offsets = to_byte_buffer(batch["ids"])[1] // TOKEN_ID_DTYPE.itemsize
            doc_count = min(int(np.searchsorted(offsets, remaining_tokens)), len(batch))
            pending.append(batch[:doc_count])
            batch = batch[doc_count:]
            remaining_tokens = remaining_tokens - offsets[doc_count]
            if remaining_tokens <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_tokens = [], shard_tokens
    if pending:
        yield pa.concat_batches(pending)


def _serialize_shard(shard: pa.RecordBatch, place: int) -> bytes:
    """Serialize a shard without the magic bytes, which the writer appends as its line separator."""
    data, offsets = to_byte_buffer(shard["ids"])
    ids = data.view(TOKEN_ID_DTYPE)
    ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
    doc_ids = shard["doc_id"].drop_null().to_numpy()
    first_id = doc_ids[0] if len(doc_ids) else 0
    indexes = map(
        elias_fano.encode,
        (offsets // TOKEN_ID_DTYPE.itemsize, (doc_ids - first_id).view(np.uint64)),
    )
    return b"".join(
        (ids, *indexes, _FOOTER.pack(place, len(ids), ids.itemsize, first_id))
    )


def _read_footer(content: bytes | np.ndarray) -> tuple[int, int, int, int]:
    tail = bytes(content[-_TAIL_BYTES:])
    if len(tail) < _TAIL_BYTES or not tail.endswith(MAGIC.encode()):
        raise ValueError("this is no token shard, or it has been cut short")
    return _FOOTER.unpack_from(tail)
