"""Tests for nearest-neighbour search on a grid with many cells."""

from __future__ import annotations

import numpy as np
import pandas as pd

from formline.operators import neighbours
from tests.support.compare import assert_same_rows


def test_search_prunes_cells_and_breaks_cross_cell_ties_exactly(spark, monkeypatch):
    original_descend = neighbours._descend
    frontiers = []

    def descend_spy(*args):
        frontiers.append(original_descend(*args))
        return frontiers[-1]

    monkeypatch.setattr(neighbours, "_descend", descend_spy)
    monkeypatch.setattr(neighbours, "_CELL_ROWS", 16)
    monkeypatch.setattr(neighbours, "_SLICE_QUERIES", 2)
    rng = np.random.default_rng(3)
    feature_cols = list("abcd")
    points = rng.normal(0, 4, (6000, 4)).round()
    queries = rng.normal(0, 4, (200, 4)).round()
    result_df = neighbours.nearest_neighbours(
        spark.createDataFrame(
            pd.DataFrame(queries, columns=feature_cols).reset_index(names="query")
        ),
        spark.createDataFrame(
            pd.DataFrame(points, columns=feature_cols).reset_index(names="place")
        ),
        feature_cols,
        "place",
        count=5,
    ).select("query", "position", "place")
    assert len(frontiers) == 2 and frontiers[-1].count() < 9 * len(queries)
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected = [
        (query_id, position, point_id)
        for query_id, nearest_ids in enumerate(
            distances.argsort(kind="stable")[:, :5].tolist()
        )
        for position, point_id in enumerate(nearest_ids, start=1)
    ]
    assert_same_rows(result_df, expected)
