"""Encode text to token ids, decode ids back to text, and store ids in flat binary files."""

from duebook.llm.tokens.bpe import BytePairCodec
from duebook.llm.tokens.columns import (
    decode_documents,
    encode_documents,
    read_tokenizer,
)
from duebook.llm.tokens.files import TokenShard, read_token_files, write_token_files

__all__ = [
    "BytePairCodec",
    "TokenShard",
    "decode_documents",
    "encode_documents",
    "read_token_files",
    "read_tokenizer",
    "write_token_files",
]
