"""Connected components via per-partition union-find, recursing on the edges between forests."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.joins import salted_join
from formline.llm.words import mix64
from formline.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    No task holds much more than `edges_per_task` edges, even for high-degree nodes. While the
    graph exceeds that limit, each task contracts the neighborhoods in its partition to random
    roots. Only a fraction of the nodes remain after each level, so the recursion depth is
    logarithmic in the graph size regardless of topology.
    """
    edges = materialize(edges.toDF("one", "other"))
    num_tasks = math.ceil(edges.count() / edges_per_task)
    if num_tasks <= 1:
        return _build_partition_forests(edges.coalesce(1), None).toDF(
            "node", "component"
        )

    symmetric_edges = edges.union(edges.select("other", "one"))
    forests = _build_partition_forests(
        symmetric_edges.repartitionByRange(2 * num_tasks, "one", "other"), level
    )
    primary_root = F.min_by("root", F.xxhash64("root", F.lit(level))).alias("home")
    node_roots = materialize(forests.groupBy("node").agg(primary_root))
    cross_edges = salted_join(forests, node_roots, "node", "root").filter(
        "root != home"
    )
    root_components = connected_components(
        cross_edges.drop("node").distinct(), edges_per_task, level + 1
    )

    joined = salted_join(
        node_roots, root_components.toDF("home", "top"), "home", "node", "left"
    )
    labeled = materialize(joined.select("node", F.coalesce("top", "home").alias("top")))
    component_ids = labeled.groupBy("top").agg(F.min("node").alias("component"))
    return materialize(salted_join(labeled, component_ids, "top", "node").drop("top"))


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node 0 .. num_nodes-1."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def _build_partition_forests(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each partition's nodes to a `root`: the smallest connected node, or random if seeded."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack(batch.columns).reshape(-1) for batch in batches]
        if edge_arrays:
            endpoints = np.concatenate(edge_arrays)
            ranks = (
                endpoints if seed is None else mix64(endpoints.view(np.uint64), seed)
            )
            _, first_indices, local_ids = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = nodes[union_find(len(nodes), local_ids[::2], local_ids[1::2])]
            yield pa.record_batch({"node": nodes, "root": roots})

    return materialize(edges.mapInArrow(contract_partition, "node long, root long"))
