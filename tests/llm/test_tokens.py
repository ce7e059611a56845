"""Test encoding against the tokenizers library, and token files with write/read round trips."""

from __future__ import annotations

from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from duebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from duebook.llm.tokens import (
    BytePairCodec,
    TokenShard,
    decode_documents,
    elias_fano,
    encode_documents,
    read_token_files,
    read_tokenizer,
    write_token_files,
)
from duebook.llm.tokens.library import library_encoder
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_placeholder_columns,
)
from tests.llm.memory import measure_peak_bytes

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0    　'<>=|.!-aZé1٣Σİ😀中̸́՘",
    *(
        "'s",
        "'ll",
        "'T",
        "the",
        "ing",
        "aaaa",
        "0000",
        "====",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    max_size=5,
)
THOROUGH_SETTINGS = settings(database=None, deadline=None, max_examples=300)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def by_bytes() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def by_words() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@THOROUGH_SETTINGS
@given(texts=TEXTS)
def test_backtracking_encoder_matches_library(codec, by_bytes, texts):
    expected = [encode_token_ids(by_bytes, text) for text in texts]
    assert [codec.encode(text) for text in texts] == expected
    assert split(*codec.batch_encoder()(pa.array(texts, pa.string()))) == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(codec, name):
    rng = Random(0)
    tokenizer_json = read_tokenizer(name)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *"   a"], k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for encoder in [
        library_encoder(tokenizer_json),
        *([codec.batch_encoder()] if name == BYTE_TOKENIZER else []),
    ]:
        assert split(*encoder(pa.array(texts))) == [
            encoding.ids for encoding in encodings
        ]


@THOROUGH_SETTINGS
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300) | st.just(50_256)))
def test_decoding_arbitrary_ids_matches_library(codec, by_bytes, ids):
    decoded = codec.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [by_bytes.decode(ids, skip_special_tokens=False)]


def test_decoding_does_not_allocate_per_byte_index(codec):
    text = " understanding" * 200_000
    encoded = codec.batch_encoder()(pa.array([text]))
    assert codec.decode(*encoded).to_pylist() == [text]
    assert measure_peak_bytes(lambda: codec.decode(*encoded)) < 3 * len(text)


def test_codec_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_tokenizer(WORD_TOKENIZER))


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, codec, by_bytes, packed):
    long_text = prose(Random(7), 160_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text[:100_000].replace(" ", "")]),
        (None, "a"),
        (3, "a"),
    ]
    docs_df = with_placeholder_columns(documents(spark, rows), "ids N_TOKENS other")
    encoded_df = encode_documents(
        docs_df, codec, packed=packed, decode=True
    ).withColumnRenamed("decoded", "at_once")
    actual = [
        (*row[:-1], np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids)
        for row in decode_documents(encoded_df, codec)
        .select("doc_id", "at_once", "decoded", "n_tokens", "ids")
        .collect()
    ]
    expected = [
        (doc_id, text or "", text or "", encode_token_ids(by_bytes, text))
        for doc_id, text in rows
    ]
    assert_same_rows(actual, [(*row[:-1], len(row[-1]), row[-1]) for row in expected])


def test_handles_null_ids_and_empty_input(spark, codec):
    ids_df = table(spark, [(None,), ([64, None, -5, 65],)], "ids array<int>")
    assert [row.decoded for row in decode_documents(ids_df, codec).collect()] == [
        "",
        "ab",
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


@THOROUGH_SETTINGS
@given(
    values=st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=200).map(
        sorted
    )
)
def test_elias_fano_round_trip(values):
    sequence = elias_fano.EliasFano(
        elias_fano.encode(np.array(values, np.uint64)) + b"what follows"
    )
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.6
    assert (
        elias_fano.EliasFano(encoded).take(np.arange(len(offsets))) == offsets
    ).all()


def test_token_files_contain_all_documents_in_order(spark, configure, out, by_words):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 160_000),
        *(prose(rng, rng.randrange(40)) for _ in range(400)),
    ]
    rows = [
        (-(2**63), "least"),
        *enumerate(texts),
        *[(2**63 - 1, "same")] * 3,
        (None, "last"),
    ]
    docs_df = with_placeholder_columns(
        documents(spark, rng.sample(rows, len(rows))), "ids content"
    )
    write_token_files(
        docs_df, out, read_tokenizer(WORD_TOKENIZER), end_id=1, shard_tokens=1500
    )

    ids = [[*encode_token_ids(by_words, text), 1] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), np.array(tokens, "<u4").tobytes())
        for row, tokens, start in zip(rows, ids, starts)
    ]
    assert_same_rows(read_token_files(spark, out).collect(), expected)

    shards = [
        TokenShard(np.memmap(file, mode="r"))
        for file in sorted(Path(out).glob("part-*"))
    ]
    assert len(shards) > 16
    assert {shard.ids.itemsize for shard in shards} == {2}
    assert [
        shard[index].tolist() for shard in shards for index in range(len(shard))
    ] == ids


def test_token_files_support_wide_ids_and_reject_overwrite_and_non_shard_files(
    spark, out
):
    write_token_files(
        documents(spark, [(None, None)]),
        out,
        read_tokenizer(WORD_TOKENIZER),
        end_id=70_000,
    )
    assert_same_rows(
        read_token_files(spark, out).collect(),
        [(None, 0, 1, (70_000).to_bytes(4, "little"))],
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), out, read_tokenizer(WORD_TOKENIZER), end_id=1
        )
    Path(out, "stray").write_text("made up for the test, and no shard")
    with pytest.raises(PythonException, match="no token shard"):
        read_token_files(spark, out).collect()


def test_empty_input_writes_no_shards(spark, out):
    write_token_files(
        documents(spark, []), out, read_tokenizer(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, out).collect() == []
