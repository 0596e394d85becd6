"""Tests for the factorisation machine and quality scoring."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest

from formline.llm import queries
from formline.llm.factorisation import FactorisationMachine, SparseRows
from formline.llm.joins import sample_labelled_documents
from formline.llm.quality import QualitySettings, fit_quality_model, quality_score
from formline.llm.tables import read_labels
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    create_labels_df,
    random_text,
    table,
)


def scores(docs, model):
    return [row[0] for row in docs.select(quality_score(model)).collect()]


def test_linear_time_logits_match_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    rows = SparseRows(
        np.array([4, 0, 2, 3, 8, 1, 2]), rng.normal(size=7), np.array([1, 4, 2])
    )
    for row_index, logit in enumerate(model.logits(rows)):
        row = rows.take(np.array([row_index]))
        entries = list(zip(row.features, row.values))
        pairwise_terms = [
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        ]
        linear_terms = [model.weights[i] * x for i, x in entries]
        assert logit == pytest.approx(0.5 + sum(linear_terms) + sum(pairwise_terms))


def test_learns_nonlinear_feature_interaction(spark):
    """Uppercase text is labelled high quality in one source and low quality in the other."""
    rows = [
        (
            i,
            random_text(i, 30).upper() if i % 2 else random_text(i, 30),
            "ab"[i // 2 % 2],
        )
        for i in range(800)
    ]
    is_high_quality = [i % 2 == i // 2 % 2 for i in range(800)]
    labels = create_labels_df(spark, [(i, int(is_high_quality[i])) for i in range(600)])
    model = fit_quality_model(
        table(spark, rows), labels, QualitySettings(metadata=["source"])
    )
    assert [
        score > 0.5 for score in scores(table(spark, rows[600:]), model)
    ] == is_high_quality[600:]


def test_model_is_order_independent_and_scores_all_edge_case_rows(spark):
    labels = create_labels_df(
        spark, [(1, 0), (2, 0), (4, 1), (4, 0), (5, 1), (6, None), (None, 1)]
    )
    docs = table(spark, EDGE_CASE_ROWS)
    shuffled = table(spark, set(EDGE_CASE_ROWS)).repartition(5)
    model = fit_quality_model(docs, labels)
    actual = scores(docs, model)
    assert actual == scores(docs, fit_quality_model(shuffled, labels))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in actual
    )
    assert actual[0] == actual[1] < 0.3 < actual[3] == actual[4] == actual[5]
    assert scores(documents(spark, []), model) == []


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert scores(documents(spark, [None, random_text(1)]), model) == [0.5, 0.5]


def test_sample_respects_limit_and_keeps_all_rows_when_within_it(spark):
    docs = documents(spark, ["text"] * 500)
    labels = create_labels_df(spark, [(doc_id, 1) for doc_id in range(400)])
    assert 30 <= sample_labelled_documents(docs, labels, 50).count() <= 50
    assert sample_labelled_documents(docs, labels, 400).count() == 400


def test_quality_scores_are_accurate_on_held_out_documents(spark, tables_dir):
    data_dir = os.path.join(tables_dir, "sf0.1")
    scored = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled = scored.join(read_labels(spark, data_dir, "quality"), "doc_id")
    confusion = row_counts(labelled, "label", "predicted")
    assert (
        confusion[0, 1] < 0.05 * confusion[0, 0]
        and confusion[1, 0] < 0.01 * confusion[1, 1]
    )
