"""Tests for mixing sources according to a curriculum schedule."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from formline.llm import queries
from formline.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    build_ramped_schedules,
)
from formline.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    plain_words,
    random_text,
    table,
)


def schedules(spark, weights):
    rows = [
        (source, list(map(float, source_weights)))
        for source, source_weights in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>").coalesce(
        1
    )


def test_source_mix_samples_each_source_to_its_capped_target(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir).toPandas()
    docs.loc[:2, "source"] = ["Scarce", "scarce", "échantillon"]
    docs.to_parquet(tmp_path / "documents.parquet")
    mixed = (
        queries.source_mix(spark, str(tmp_path)).toPandas().merge(docs, validate="1:1")
    )
    assert len(mixed) == len(docs)
    assert mixed["size"].tolist() == [len(plain_words(text)) for text in mixed.text]
    assert set(mixed.taken / mixed["size"]) <= {0, 1, 2, 3}

    by_source = mixed.groupby("source")
    sizes = by_source["size"].sum().to_numpy()
    weights = np.resize([5, 2, 1], len(sizes))
    is_capped = np.zeros(len(sizes), bool)
    for _ in sizes:
        shares = (
            (sizes.sum() - 3 * sizes[is_capped].sum())
            * weights
            / weights[~is_capped].sum()
        )
        targets = np.where(is_capped, 3 * sizes, shares)
        is_capped |= targets > 3 * sizes
    assert is_capped.any() and np.allclose(
        by_source.target.first(), targets, rtol=1e-12
    )
    assert (abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2).all()


def test_positions_follow_schedules_regardless_of_partitioning(spark, splitting_spark):
    rows = [
        (doc_id, random_text(doc_id, 10), "ab"[doc_id % 2]) for doc_id in range(400)
    ]
    weights = {"a": [2, 0, 0], "b": [0, 2, 2]}
    sequence = plan_curriculum(table(spark, rows), schedules(spark, weights)).sequence
    samples = sequence.toPandas()
    assert samples.position.is_monotonic_increasing
    assert abs(samples.position - samples["size"].cumsum()).max() <= 20
    # Source "a" ramps down from 100% to 0% over the first half of the sequence.
    quarter_counts = (samples.source == "a").to_numpy().reshape(4, 100).sum(axis=1)
    assert abs(quarter_counts - [75, 25, 0, 0]).max() <= 1

    split_plan = plan_curriculum(
        table(splitting_spark, rows[::-1]), schedules(splitting_spark, weights)
    )
    assert row_counts(split_plan.sequence) == row_counts(sequence)


def test_redistributes_excess_from_capped_sources_and_skips_unscheduled_sources(spark):
    sources = ["a"] + [None] * 15 + ["c"] * 4
    docs = table(
        spark,
        [
            (doc_id, random_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan = plan_curriculum(docs, schedules(spark, {"a": [9, 9], None: [1, 1]}))
    assert set(row_counts(plan.rows, "source", "target")) == {
        ("a", 30),
        (None, 170),
        ("c", 0),
    }
    ordered_rows = apply_curriculum(docs, plan).collect()
    assert [row.doc_id for row in ordered_rows] == [
        row.doc_id for row in plan.sequence.collect()
    ]
    assert Counter(row.source for row in ordered_rows) == {"a": 3, None: 17}


def test_samples_all_non_blank_edge_case_rows_and_preserves_columns(spark):
    docs = table(spark, EDGE_CASE_ROWS)
    plan = plan_curriculum(
        docs, build_ramped_schedules(docs, (5, 2, 1)), volume=2, max_epochs=2
    )
    non_blank_rows = [row for row in EDGE_CASE_ROWS if plain_words(row[1])]
    assert plan.rows.count() == len(EDGE_CASE_ROWS)
    assert row_counts(apply_curriculum(docs, plan)) == row_counts(
        table(spark, 2 * non_blank_rows)
    )


def test_rejects_schedules_with_mismatched_lengths_or_negative_weights(spark):
    docs = table(spark, EDGE_CASE_ROWS[:4])
    for weights in ({"a": [1, 1], "b": [1, 1, 1]}, {"a": [1, -1]}):
        with pytest.raises(ValueError, match="non-negative"):
            plan_curriculum(docs, schedules(spark, weights))
