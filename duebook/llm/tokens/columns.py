"""BPE encoding and decoding of DataFrame columns. Both work row by row, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.arrays import (
    build_binary_array,
    to_byte_buffer,
    iter_slices,
    build_list_array,
    lengths_to_offsets,
)
from duebook.llm.frames import with_arrow_text_columns, with_arrow_columns
from duebook.llm.tokens.bpe import BytePairCodec
from duebook.llm.tokens.chunks import TOKEN_ID_DTYPE


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need a copy of the file."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, *, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` and ``n_tokens``. Null and empty texts have no tokens.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values. With ``decode``, the
    same pass also decodes the ids into a ``decoded`` column. Duplicate rows get identical encodings.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for ids, offsets in map(broadcast_codec.value.batch_encoder(), batches):
            ids_column = (
                build_binary_array(ids, offsets)
                if packed
                else build_list_array(ids.astype(np.int32), offsets)
            )
            yield ids_column, np.diff(offsets), *(
                [broadcast_codec.value.decode(ids, offsets)] if decode else []
            )

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decode else ''}"
    return with_arrow_text_columns(docs, encode_batches, schema)


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed or array ``ids`` into a ``decoded`` column. Null values and null elements decode to empty text."""
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for batch in iter_slices(map(_pack_token_ids, batches)):
            data, offsets = to_byte_buffer(batch)
            yield [
                broadcast_codec.value.decode(
                    data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
                )
            ]

    return with_arrow_columns(df, col("ids"), decode_batches, "decoded string")


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    if not pa.types.is_list(ids.type):
        return ids.fill_null(b"")
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return build_binary_array(
        ids.flatten().fill_null(-1).to_numpy().astype(TOKEN_ID_DTYPE), offsets
    )
