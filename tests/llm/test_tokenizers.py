"""Tests of BPE encoding and unigram token counts against reference tokenizers run on unchunked text."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from formline.llm import queries
from formline.llm.bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_tokens,
    encode_documents,
    read_ranks,
)
from formline.llm.settings import (
    SENTENCEPIECE_MODEL_FILE,
    RANK_FILE,
    get_tokenizer_path,
)
from formline.llm.tables import read_documents
from formline.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, row_counts, documents, table

FRAGMENTS = [
    *"as1.'é字。😀▁ \n\t\r\x00\x1c\x85 ",
    "the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<s>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
# Appending these bytes to a serialised SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def whole(ranks):
    reference_encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@pytest.fixture(scope="module")
def cutting_codec(ranks):
    return ByteCodec(ranks, chunk_chars=1)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes())


@pytest.fixture(scope="module")
def unigram(counter):
    return SentencePieceProcessor(model_proto=counter.model + UNIGRAM_MODEL_TYPE_BYTES)


def build_unigram_model(pieces):
    """Build a serialised unigram model from (text, score, type) pieces, without byte fallback."""
    encoded = [
        (text.encode(), score, piece_type)
        for text, score, piece_type in [("<unk>", 0, 2), *pieces]
    ]
    entries = [
        b"\x0a%c%s\x15%s\x18%c"
        % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in encoded
    ]
    return (
        b"".join(b"\x0a%c%s" % (len(entry), entry) for entry in entries)
        + UNIGRAM_MODEL_TYPE_BYTES
    )


@given(
    text=TEXT_STRATEGY,
    suffix=TEXT_STRATEGY,
    whitespace=st.sampled_from(["", " " * 1001, "\n " * 600, "  " * 600]),
)
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    cutting_codec, whole, text, suffix, whitespace
):
    text = text + whitespace + suffix
    token_ids = cutting_codec.encode(text)
    assert (
        token_ids.tolist() == whole(text)
        and cutting_codec.decode(token_ids) == text.encode()
    )


def test_round_trips_character_runs_too_long_for_regex_engine(ranks):
    codec = ByteCodec(ranks)
    text = "a" + " " * 1_200_000 + "ab" * 100_000
    assert codec.decode(codec.encode(text)) == text.encode()


def test_encodes_and_decodes_edge_case_rows(spark, ranks, whole):
    encoded = encode_documents(table(spark, EDGE_CASE_ROWS), ranks)
    rows = encoded.withColumn("decoded", decode_tokens("token_ids", ranks)).collect()
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    assert rows == [
        (doc_id, len(whole(text)), whole(text), text.encode()) for doc_id, text in texts
    ]
    assert encode_documents(documents(spark, []), ranks).isEmpty()


def test_decode_returns_raw_bytes_for_incomplete_utf8_sequence(spark, ranks):
    token_ids_df = spark.createDataFrame(
        [([ranks[b"\xf0"]],), (None,)], "ids array<int>"
    )
    assert token_ids_df.select(decode_tokens("ids", ranks)).collect() == [
        (b"\xf0",),
        (None,),
    ]


@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
def test_token_counts_match_unigram_encoder(counter, unigram, texts):
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == [len(unigram.encode(text)) for text in texts]


@pytest.mark.parametrize(
    "scores", [(-1, -2, -3), (-0.1, -0.2, -0.3), (-70.1, -140.2, -210.3)]
)
def test_counts_match_encoder_for_ties_rounding_unknowns_and_user_defined_pieces(
    scores,
):
    rng = random.Random(1)
    piece_texts = {
        "".join(rng.choices("ab▁é", k=rng.randint(1, 4))) for _ in range(90)
    } - {"é"}
    pieces = [(text, rng.choice(scores), 1) for text in sorted(piece_texts)]
    model = build_unigram_model([*pieces, ("ac", 0, 4), ("cé", 0, 4), ("cc", 0, 5)])
    samples = [
        "".join(rng.choices("aabb éc", k=size)) for size in [*range(200), 30_000]
    ]
    encoder = SentencePieceProcessor(model_proto=model)
    counts = TokenCounter(model).count([text.encode() for text in samples])
    assert counts.tolist() == [len(encoder.encode(text)) for text in samples]


def test_counts_tokens_for_edge_case_rows(spark, unigram):
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    expected = Counter(
        (doc_id, len(unigram.encode(text or ""))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        row_counts(count_tokens(table(spark, EDGE_CASE_ROWS), model_path)) == expected
    )
    assert count_tokens(documents(spark, []), model_path).isEmpty()


def test_queries_match_reference_tokenizers(spark, sample_dir, whole, unigram):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    texts = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert row_counts(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(whole(text)),
            sha256_hex(np.array(whole(text), "<u4")),
            sha256_hex(text.encode()),
        )
        for doc_id, text in texts
    )
    assert row_counts(queries.token_counts(spark, sample_dir)) == Counter(
        (doc_id, len(unigram.encode(text))) for doc_id, text in texts
    )
