"""Tests for perfect hashing and exact deduplication."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from formline.llm import exact_dedup, queries
from formline.llm.exact_dedup import (
    build_digest_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from formline.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    sql_row_counts,
    documents,
    table,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    digests = np.zeros((count, 4), np.uint64)
    digests[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 32


def test_exact_dedup_matches_sql_definition(spark, sample_dir):
    assert row_counts(queries.exact_dedup(spark, sample_dir)) == sql_row_counts(
        "exact_dedup", sample_dir
    )


def test_deduplicates_against_persisted_index_and_within_batch(spark, tmp_path):
    history = documents(spark, ["old", "OLD", "Élan", "unused"])
    build_digest_index(history, digests_per_task=2).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    texts = ["Old", "new", "NEW", "élan", *[f"text {i}" for i in range(60)]]
    batch = table(spark, [(10 + i, text, None) for i, text in enumerate(texts)])

    result = find_exact_duplicates(batch, history, index, digests_per_task=2)
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in range(13, 74)]
    duplicate_rows = [(10, 1, 1, False), (11, 12, 2, False), (12, 12, 2, True)]
    assert row_counts(result, *DEDUP_RESULT_COLUMNS) == Counter(
        duplicate_rows + unique_rows
    )


def test_resolves_digest_collisions_by_comparing_bytes(spark, monkeypatch):
    def digest_by_length(texts):
        return [hashlib.sha256(bytes(len(text))).digest() for text in texts]

    monkeypatch.setattr(exact_dedup, "_digest_texts", digest_by_length)
    history = table(spark, [(-1, "cat", None)])
    result = find_exact_duplicates(
        documents(spark, ["dog", "CAT", "Dog", "eel"]), history
    )
    expected = [(0, 2, 2, False), (1, -1, 1, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert row_counts(result, *DEDUP_RESULT_COLUMNS) == Counter(expected)


def test_deduplicates_edge_case_rows_and_keeps_null_ids(spark):
    deduped = drop_exact_duplicates(table(spark, EDGE_CASE_ROWS))
    assert row_counts(deduped) == row_counts(
        table(spark, set(EDGE_CASE_ROWS) - {(1, None, "a")})
    )


def test_handles_empty_input_and_empty_history(spark):
    empty_df = documents(spark, [])
    assert find_exact_duplicates(empty_df).isEmpty()
    result = find_exact_duplicates(documents(spark, [None, ""]), history=empty_df)
    assert row_counts(result, *DEDUP_RESULT_COLUMNS) == Counter(
        [(0, 1, 2, False), (1, 1, 2, True)]
    )
