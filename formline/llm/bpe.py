"""Byte-level BPE with tiktoken and a local rank file. Special tokens are treated as plain text."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.columns import ColumnOrName
from formline.llm.batches import map_text_batches

# Pre-tokenization pattern of the rank files' vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no `SPLIT_PATTERN` match or lookahead crosses: where whitespace begins, and where
# punctuation follows a Latin letter, a digit, a kana or a Chinese character.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=[ \t\r\n])|(?<=[A-Za-z0-9ぁ-ゖ一-龥])(?=\p{P})"
)
# A whitespace run long enough to risk a stack overflow in tiktoken's regex engine.
_LONG_WHITESPACE_RUN = regex.compile(
    r"(?<!\p{White_Space})\p{White_Space}{1000}\p{White_Space}*+"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file, in which each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass
class ByteCodec:
    """Encodes text of any length in chunks, producing the same ids as encoding it in one call."""

    ranks: dict[bytes, int]
    chunk_chars: int = 50_000

    def encode(self, text: str) -> np.ndarray:
        """Encode the text to token ids."""
        id_arrays = [
            ids for chunk in self._chunks(text) for ids in self._encode_chunk(chunk)
        ]
        return np.concatenate(id_arrays).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, which may contain incomplete UTF-8 sequences."""
        return self._splitting.decode_bytes(ids.tolist())

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self.chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> Iterator[np.ndarray]:
        """Encode a chunk, treating each long whitespace run as a single pre-token.

        If more text follows a run, the run's last character is encoded with that text.
        """
        start = 0
        for match in (
            _LONG_WHITESPACE_RUN.finditer(chunk)
            if len(chunk) > 2 * self.chunk_chars
            else ()
        ):
            yield _encode_to_ids(self._splitting, chunk[start : match.start()])
            start = match.end() - (match.end() < len(chunk))
            yield _encode_to_ids(self._unsplit, chunk[match.start() : start])
        yield _encode_to_ids(self._splitting, chunk[start:])

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _encode_to_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    passthrough_cols: Sequence[str] = ("doc_id",),
    checksums: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `passthrough_cols`, `n_tokens` and `token_ids`.

    Duplicate rows and rows without an id are kept. Null or empty text yields no tokens. Invalid
    UTF-8 bytes are replaced with U+FFFD.

    With `checksums`, the same pass also decodes the ids and adds two hex digests: `ids_sha256` of
    the ids as little-endian unsigned 32-bit integers, and `decoded_sha256` of the decoded bytes.
    """
    codec = ByteCodec(ranks)

    def encode(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        id_arrays = [codec.encode(text.decode(errors="replace")) for text in texts]
        columns = {name: batch[name] for name in passthrough_cols}
        columns |= {"n_tokens": list(map(len, id_arrays)), "token_ids": id_arrays}
        if checksums:
            columns["ids_sha256"] = [
                sha256(ids.astype("<u4")).hexdigest() for ids in id_arrays
            ]
            columns["decoded_sha256"] = [
                sha256(codec.decode(ids)).hexdigest() for ids in id_arrays
            ]
        return columns

    fields = [
        f"{name} {dtype}" for name, dtype in docs.select(*passthrough_cols).dtypes
    ]
    fields += ["n_tokens long", "token_ids array<int>"]
    if checksums:
        fields += ["ids_sha256 string", "decoded_sha256 string"]
    return map_text_batches(
        docs.select(*passthrough_cols, "text"), encode, ", ".join(fields)
    )


def decode_tokens(token_ids: ColumnOrName, ranks: dict[bytes, int]) -> Column:
    """Decode arrays of token ids to raw bytes, preserving nulls. An unknown id fails the job."""
    codec = ByteCodec(ranks)

    def decode(id_arrays: pa.Array) -> pa.Array:
        decoded = [
            codec.decode(ids.values.to_numpy()) if ids.is_valid else None
            for ids in id_arrays
        ]
        return pa.array(decoded, pa.binary())

    return F.arrow_udf(decode, "binary")(token_ids)
