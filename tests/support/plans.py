"""Helpers for inspecting executed Spark plans and their metrics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from formline.session import clone_session


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Clone the session with auto-broadcast disabled, so small tables join like large ones."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def executed_plan_nodes(df: DataFrame) -> list[Any]:
    """Execute the query and return the nodes of its final physical plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    shuffles = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(get_node_metric(node, "shuffleRecordsWritten") for node in shuffles)


def get_node_metric(node: Any, name: str) -> int:
    """Return the value of the named SQL metric on a plan node."""
    return node.metrics().apply(name).value()


def _walk_plan(node: Any) -> Iterator[Any]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
