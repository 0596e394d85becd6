"""Tests for the fixed-point solver on a star graph, where one hub links to all other nodes."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from formline.operators import fixed_point


def test_hub_with_weight_sum_near_one_does_not_slow_convergence(spark):
    num_spokes, hub_weight_sum = 100, 1 - 1e-9
    equations_df = spark.range(num_spokes + 1).selectExpr(
        "id AS node", "double(id > 0) AS constant"
    )
    edges = [(node, 0, 0.01) for node in range(1, num_spokes + 1)]
    edges += [
        (0, node, hub_weight_sum / num_spokes) for node in range(1, num_spokes + 1)
    ]
    weights_df = spark.createDataFrame(
        edges, "node bigint, source bigint, weight double"
    )
    with (
        patch.object(fixed_point, "_momentum", return_value=0.0),
        patch.object(fixed_point, "_sweep", wraps=fixed_point._sweep) as spy,
    ):
        solution = dict(
            fixed_point.solve_fixed_point(equations_df, weights_df, 1e-5).collect()
        )
    spoke_value = 1 / (1 - 0.01 * hub_weight_sum)
    assert solution == pytest.approx(
        dict.fromkeys(range(num_spokes + 1), spoke_value), abs=1e-5
    )
    assert spy.call_count == 1
