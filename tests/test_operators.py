"""Tests for the generic operators against hand-computed results and reference implementations."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formline.operators import frames, keyed, ranking
from formline.operators.correlation import pairwise_correlations
from formline.operators.fixed_point import solve_fixed_point
from formline.operators.graph import connected_components
from formline.operators.neighbours import nearest_neighbours, assign_grid_cells
from formline.operators.sequences import scan_in_order
from tests.support.compare import assert_same_rows, collect_tuples


def test_rename_columns_applies_renames_simultaneously(spark):
    df = spark.createDataFrame([], "a int, b int, c int")
    assert frames.rename_columns(df, {"a": "b", "b": "a", "x": "y"}).columns == [
        "b",
        "a",
        "c",
    ]


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="the feed lacks required columns: a, b"):
        frames.require_columns(spark.range(1), ["id", "a", "b"], "the feed")


def test_union_tables_matches_columns_by_name_and_keeps_duplicates(spark):
    ab_df = spark.sql("SELECT 1 AS a, 2 AS b")
    ca_df = spark.sql("SELECT 3 AS c, 4 AS a")
    expected = [(1, 2, None), (1, 2, None), (4, None, 3)]
    assert_same_rows(frames.union_tables([ab_df, ca_df, ab_df]), expected)


def test_split_by_time_includes_cutoff_in_past_and_drops_null_timestamps(spark):
    cutoff = datetime(2025, 11, 1)
    rows = [(cutoff,), (cutoff + timedelta(hours=13),), (None,)]
    past, future = frames.split_by_time(
        spark.createDataFrame(rows, "t timestamp_ntz"), "t", cutoff
    )
    assert (collect_tuples(past), collect_tuples(future)) == (rows[:1], rows[1:2])


def test_drop_unlabelled_drops_null_targets_but_keeps_null_features(spark):
    df = spark.createDataFrame([(None, 1, 1), (1, None, 1)], "x int, y int, z int")
    assert collect_tuples(frames.drop_unlabelled(df, ["y", "z"])) == [(None, 1, 1)]


def test_dedup_keeps_entire_last_row_per_key(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, None, "x"), (None, 1, "y")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    deduped_df = keyed.dedup_keep_last(df, ["k"], ["n"], {"copies": F.count("*")})
    assert_same_rows(deduped_df, [("a", 2, None, 2), (None, 1, "y", 2)])


def test_lookup_matches_null_keys_only_with_nulls_equal(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    right = spark.createDataFrame([(1, "one"), (None, "none")], "k int, v string")
    assert_same_rows(keyed.lookup(left, right, ["k"]), [(1, "one"), (None, None)])
    assert_same_rows(keyed.lookup(left, right, ["k"], nulls_equal=True), right)
    with pytest.raises(TypeError, match="k is int on the left but bigint"):
        keyed.lookup(left, spark.range(1).toDF("k"), ["k"])


def test_lookup_against_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 20 > 0, 0).otherwise(F.col("id"))
    left = session.range(0, 60_000, 1, 8).withColumn("k", skewed_key)
    joined_df = keyed.lookup(left, left.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_uniqueness_checks_report_duplicate_key_even_if_unmatched(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    right = spark.createDataFrame([(1, "a"), (9, "b"), (9, "c")], "k int, v string")
    with pytest.raises(ValueError, match="repeats the key {'k': 9}"):
        keyed.join_many_to_one(left, right, ["k"])
    with pytest.raises(Exception, match='repeats the key {"k":9}'):
        keyed.with_uniqueness_check(right, ["k"]).select("v").collect()
    unique_df = right.where("v <> 'c'")
    assert_same_rows(
        keyed.join_many_to_one(left, unique_df, ["k"]), [(1, "a"), (2, None)]
    )


def make_skewed_df(spark, num_rows):
    """Build rows where a third share one key, a sixth have a null key, and timestamps include ties and nulls."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot \"key\"' WHEN id % 6 > 1 THEN string(id % 997) END AS k",
        "timestampadd(MICROSECOND, nullif(id * 7 % 11, 0), TIMESTAMP_NTZ '2025-03-09 02:30') AS t",
        "nullif(id % 5, 0) AS v",
    )


@pytest.mark.parametrize(("keys", "reach"), [(["k"], 3), (["k"], 200), ([], 1)])
def test_chunked_scan_matches_single_window(splitting_spark, keys, reach):
    df = make_skewed_df(splitting_spark, 30_000)

    def build_lookback_columns(window):
        trailing = window.rowsBetween(-reach, -1)
        return {
            "mean": F.avg("v").over(trailing),
            "back": F.lag("id", reach).over(window),
        }

    key_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("t"), "id")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {"sum": F.sum("v"), "values": F.count("v"), "rows": F.count("*")}
    expected = df.withColumns(
        {name: totals[name].over(preceding) for name in totals}
        | build_lookback_columns(key_window)
    )
    actual = scan_in_order(
        df, keys, ["t", "id"], totals=totals, recent=build_lookback_columns, reach=reach
    )
    assert_same_rows(actual, expected.fillna(0, "sum"))


def test_row_number_spreads_hot_key_across_partitions(splitting_spark):
    df = make_skewed_df(splitting_spark, 600_000)
    numbered_df = ranking.with_row_number(df, ["k"], ["t", "id"])
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
        F.col("k").startswith("hot")
    )
    partition_stats = (
        hot_key_df.groupBy("task").agg(F.count("*"), F.max("position")).collect()
    )
    assert max(max_position for _, _, max_position in partition_stats) == 200_000
    assert max(row_count for _, row_count, _ in partition_stats) < 100_000


def test_rank_and_preview_sort_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", 5), ("c", None), ("a", 5), ("d", 9)], "team string, x int"
    )
    expected = [("d", 9, 1), ("a", 5, 2), ("b", 5, 3), ("c", None, 4)]
    assert_same_rows(ranking.rank_by_metric(df, "x", "team"), expected)
    assert collect_tuples(ranking.preview(df, ["x", "team"], 2)) == [
        (1, "a", 5),
        (2, "b", 5),
    ]


def test_category_codes_follow_code_point_order(spark):
    df = spark.createDataFrame(
        [("N",), (None,), ("@",), ("",), ("N",), ("a",)], "v string"
    )
    assert_same_rows(
        ranking.build_category_codes(df, "v"), [("", 0), ("@", 1), ("N", 2), ("a", 3)]
    )


def test_correlations_skip_nulls_per_column_and_are_null_for_constants(spark):
    columns = {
        "gappy": "if(id % 3 = 0, NULL, 1e9 + id * id)",
        "constant": "0.1D",
        "void": "double(NULL)",
        "y": "sin(id) + id",
        "gap": "int(id % 3 = 0)",
    }
    df = spark.range(0, 50, 1, 4).selectExpr(
        *[f"{sql} {name}" for name, sql in columns.items()]
    )
    pandas_corr = df.toPandas()[["gappy", "y"]].corr().iat[0, 1]
    expected = [("gappy", "y", 33, pandas_corr), ("gappy", "gap", 33, None)]
    expected += [
        (x, y, n, None)
        for x, n in [("constant", 50), ("void", 0)]
        for y in ("y", "gap")
    ]
    assert_same_rows(
        pairwise_correlations(df, list(columns)[:3], ["y", "gap"]), expected
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(60), 60)
    star = [(500, leaf) for leaf in range(100, 140)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        *star,
        (900, 900),
        (901, None),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_fixed_point_converges_on_directed_cycle_unsuited_to_momentum(spark):
    constants = [5.0, -3.0, 40.0]
    weights = [(0, 1, 0.7), (1, 2, 0.7), (2, 0, 0.7)]
    solution_df = solve_fixed_point(
        spark.createDataFrame(list(enumerate(constants)), "node int, constant double"),
        spark.createDataFrame(
            [*weights, (2, 77, 0.2)], "node int, source int, weight double"
        ),
        tolerance=1e-3,
    )
    expected = np.linalg.solve(
        np.eye(3) - 0.7 * np.roll(np.eye(3), 1, axis=1), constants
    )
    assert [value for _, value in sorted(collect_tuples(solution_df))] == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("size", [0, 3, 3000])
def test_nearest_neighbours_match_brute_force_with_duplicates_and_outliers(spark, size):
    rng = Random(size)
    points = [(rng.gauss(0, 5), rng.gauss(0, 5)) for _ in range(size + 60)]
    candidates = [(i, *points[i if i % 3 else 0]) for i in range(size)]
    queries = [
        (i, *point)
        for i, point in enumerate([*points[size:], points[0], (900.0, -40.0)])
    ]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(queries, "query int, x double, y double"),
        spark.createDataFrame(candidates, "place int, x double, y double"),
        ["x", "y"],
        "place",
        count=5,
    )
    expected = [
        (query_id, position, candidate_id, distance)
        for query_id, *point in queries
        for position, (distance, candidate_id) in enumerate(
            sorted(
                (math.dist(point, coords), candidate_id)
                for candidate_id, *coords in candidates
            )[:5],
            start=1,
        )
    ]
    assert_same_rows(
        neighbours_df.select("query", "position", "place", "distance"), expected
    )


def test_extreme_outliers_do_not_skew_grid_cell_join_key(spark):
    inliers_df = spark.range(20_000).selectExpr(
        "randn(1) AS x", "x + 0.2 * randn(2) AS y"
    )
    candidates_df = inliers_df.union(spark.createDataFrame([(1e9, 0.0), (-3.0, 1e300)]))
    gridded_df, _ = assign_grid_cells(candidates_df, ["x", "y"], count=5)
    max_cell_rows, total_rows = (
        gridded_df.groupBy("_cell").count().agg(F.max("count"), F.sum("count")).first()
    )
    assert total_rows == 20_002 and max_cell_rows < total_rows / 100
