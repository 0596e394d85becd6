"""Sparse linear systems of the form x = constant + W x, solved by repeated joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.frames import union_tables
from formline.operators.keyed import lookup
from formline.sources.workspace import checkpoint, materialize

_ITERATIONS_PER_CHECKPOINT = 6
# A step this small, relative to the terms it was summed from, is rounding noise.
_NOISE_FLOOR = 1e-13
# Bounds the number of nodes grouped into one block.
_NODES_PER_BLOCK = 64


def solve_fixed_point(
    equations: DataFrame, weights: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each `node`'s `value`: its constant plus the weighted sum of its sources' values.

    Args:
        equations: One row per `node`, with its `constant`.
        weights: Rows of `node`, `source` and `weight`. A node's weights are non-negative and
            sum to less than 1, which makes the solution unique. Unknown sources count as 0.
        tolerance: The maximum absolute error allowed in any value.

    Runs Jacobi iterations with momentum until the error bound is within tolerance. The bound is
    twice the maximum of `step / leeway` over all nodes. A node's `leeway` is its slack (1 minus the
    sum of its weights) plus its sources' weighted slack, so it stays large for high-degree nodes.
    Momentum suits near-symmetric systems. If the bound stops improving, the solver falls back to
    plain Jacobi iterations, which always converge.
    """
    weight_sums = weights.groupBy("node").agg(F.sum("weight").alias("weight_sum"))
    # A self-link carries each node's constant and previous values through an iteration, so each
    # iteration reads the state only once and chaining them does not double the query plan.
    self_links = lookup(equations, weight_sums, ["node"]).select(
        "node",
        F.col("node").alias("source"),
        "constant",
        (1 - F.coalesce("weight_sum", F.lit(0.0))).alias("slack"),
    )
    links = materialize(
        _assign_blocks(materialize(union_tables([self_links, weights])))
    )
    total_slack = F.sum(F.coalesce("slack", F.col("weight") * F.col("source_slack")))
    slack_df = materialize(links.groupBy("node").agg(total_slack.alias("leeway"))).hint(
        "merge"
    )
    state = links.dropna(subset=["node", "slack"]).select(
        "node",
        "block",
        F.col("constant").alias("value"),
        F.col("constant").alias("previous"),
    )

    momentum, last_error = _momentum(links), math.inf
    while True:
        state = checkpoint(_sweep(state, links, momentum, _ITERATIONS_PER_CHECKPOINT))
        bound_df = state.join(slack_df, "node").agg(
            F.max(2 * F.col("step") / F.col("leeway"))
        )
        error = bound_df.first()[0] or 0.0
        if not math.isfinite(error):
            raise ValueError("the system's values are too large for a double")
        if error <= tolerance:
            return state.select("node", F.col("target").alias("value"))
        if error >= last_error:
            momentum = 0.0
        last_error = error


def _assign_blocks(links: DataFrame) -> DataFrame:
    """Add `source_slack` and `block` to each link, tending to co-locate sources of the same nodes.

    Each iteration pre-aggregates a node's terms within a block before the shuffle. A source's
    block is the minimum hash of the nodes it contributes to. A node's weights sum to less than 1,
    so ignoring links below a weight threshold bounds the block size, even for high-degree nodes.
    """
    is_significant = F.isnotnull("slack") | (F.col("weight") >= 1 / _NODES_PER_BLOCK)
    aggregates = [
        F.min(F.xxhash64("node")).alias("block"),
        F.max("slack").alias("source_slack"),
    ]
    blocks = links.filter(is_significant).groupBy("source").agg(*aggregates)
    assigned = lookup(links, blocks.hint("merge"), ["source"], "inner")
    # Sorting puts repeated node IDs next to each other, so they compress well in every shuffle.
    return assigned.repartition("block").sortWithinPartitions("block", "node")


def _momentum(links: DataFrame) -> float:
    """Return the optimal momentum for the spectral radius estimated by the all-ones Rayleigh quotient."""
    radius = 1 - 1 / (links.agg(F.avg(1 / F.col("slack"))).first()[0] or 1.0)
    return 2 / (1 + math.sqrt(1 - radius**2)) - 1


def _sweep(
    state: DataFrame, links: DataFrame, momentum: float, times: int
) -> DataFrame:
    is_self_link = F.isnotnull("slack")
    term = F.coalesce("constant", F.col("weight") * F.col("sent.value"))
    target = F.sum(term)
    current, previous, block = (
        F.max(F.when(is_self_link, F.col(name)))
        for name in ("sent.value", "sent.previous", "block")
    )
    step = F.abs(target - current) - _NOISE_FLOOR * F.sum(F.abs(term))
    outputs = [
        block.alias("block"),
        target.alias("target"),
        (target + momentum * (target - previous)).alias("value"),
        current.alias("previous"),
        step.alias("step"),
    ]
    members = F.map_from_entries(
        F.collect_list(F.struct("node", F.struct("value", "previous")))
    )
    for _ in range(times):
        blocks = (
            state.repartition("block").groupBy("block").agg(members.alias("members"))
        )
        joined = lookup(links, blocks.hint("shuffle_hash"), ["block"], "inner")
        terms = joined.withColumn("sent", F.try_element_at("members", "source"))
        state = terms.groupBy("node").agg(*outputs)
    return state
