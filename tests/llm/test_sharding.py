"""Tests for balanced sharding, which minimises the size of the largest shard."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formline.llm import queries
from formline.llm.minimax import (
    Cell,
    BoundarySummary,
    find_balanced_cuts,
    find_minimax_cuts,
    find_min_capacity,
)
from formline.llm.sharding import assign_shards, write_shards
from formline.llm.tables import read_documents
from tests.llm.support import EDGE_CASE_ROWS, row_counts, documents, table


def exact_outline(sizes):
    *starts, total = [0, *accumulate(sizes)]
    return BoundarySummary([Cell(start, start, 0) for start in starts], total)


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@given(
    st.lists(st.sampled_from([1, 2, 3, 7, 50]), min_size=1, max_size=14),
    st.integers(1, 6),
)
def test_balanced_cuts_minimise_largest_shard(sizes, num_shards):
    @cache
    def min_max_load(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_max_load(end, remaining_shards - 1))
            for end in ends
        )

    summary = exact_outline(sizes)
    cuts = find_balanced_cuts(
        summary, num_shards, find_min_capacity(summary, num_shards)
    )
    loads = np.diff([0, *cuts, sum(sizes)])
    assert set(cuts) <= set(accumulate(sizes)) and loads.min() >= 0
    assert loads.max() == min_max_load(0, num_shards)
    assert np.count_nonzero(loads) == min(num_shards, len(sizes))


def test_cuts_from_refined_summary_match_exact_cuts(spark):
    rng = random.Random(1)
    sizes = [int(rng.paretovariate(1.1) * 1e6) for _ in range(60_000)]
    *starts, total = [0, *accumulate(sizes)]
    boundaries = spark.createDataFrame(np.array(starts), ["start"]).cache()
    summary = exact_outline(sizes)
    for num_shards in (1, 3, 24):
        expected = find_balanced_cuts(
            summary, num_shards, find_min_capacity(summary, num_shards)
        )
        assert find_minimax_cuts(boundaries, total, num_shards) == expected


def test_balanced_shards_colocates_identical_texts_without_python_udfs(
    spark, sample_dir
):
    sharded = queries.balanced_shards(spark, sample_dir)
    assignments = sharded.toPandas().merge(
        read_documents(spark, sample_dir).toPandas(), how="outer"
    )
    loads = assignments.groupby("shard")["size"].sum()
    by_text = assignments.groupby("text")
    assert list(loads.index) == list(range(24)) and by_text.shard.nunique().eq(1).all()
    assert loads.max() <= loads.mean() + by_text["size"].sum().max()
    assert_contiguous_slots(assignments)
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()


def test_hot_key_fills_one_shard_and_sort_order_is_preserved(splitting_spark):
    texts = ["m"] * 150 + [f"{letter}{i:02}" for letter in "az" for i in range(80)]
    assignments = assign_shards(
        documents(splitting_spark, texts), 4, F.col("text")
    ).toPandas()
    ordered_ids = assignments.sort_values(["shard", "slot"]).doc_id.tolist()
    assert ordered_ids == sorted(range(len(texts)), key=texts.__getitem__)
    assert assignments.groupby("shard")["size"].sum().max() == 150 * 9
    assert_contiguous_slots(assignments)


def test_assign_shards_handles_edge_case_rows_and_empty_input(spark):
    assignments = assign_shards(table(spark, EDGE_CASE_ROWS), 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert row_counts(assignments, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(assignments.toPandas())
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_write_shards_writes_each_row_to_its_assigned_shard_and_slot(spark, tmp_path):
    docs = table(spark, EDGE_CASE_ROWS)
    output_dir = str(tmp_path / "shards")
    write_shards(docs, output_dir, 3)
    written = spark.read.parquet(output_dir)
    assignment_columns = ("doc_id", "shard", "slot")
    assert row_counts(written, *assignment_columns) == row_counts(
        assign_shards(docs, 3), *assignment_columns
    )
    assert row_counts(written.drop("shard", "slot")) == row_counts(docs.drop("shard"))
