"""Test the generic operators against brute-force results on input with skewed keys."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, spark_partition_id

from tests.comparison import assert_tables_equal, with_read_counter, collect_rows
from vaxtally.operators import neighbours
from vaxtally.operators.chains import resolve_chain_ends
from vaxtally.operators.joins import null_safe_join, semi_join
from vaxtally.operators.neighbours import find_nearest_neighbours
from vaxtally.operators.percentiles import exact_percentiles
from vaxtally.operators.ranking import (
    sort_with_salt,
    top_k_per_group,
    with_global_row_number,
)
from vaxtally.operators.sequences import number_distinct_rows
from vaxtally.operators.skew import deduplicate_rows, deduplicate_by_range
from vaxtally.workspace import CHECKPOINT_DIR_CONF, materialize, shared_folder


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, a third with the hot key 0 and a few with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 500 END AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", key_expr, "hash(id) % 700 AS value"
    )


def test_global_row_numbers_are_consecutive_and_follow_sort_order(skewed):
    ranked = collect_rows(
        with_global_row_number(skewed.select("key"), [desc("key")], "place")
    )
    assert [row_number for _, row_number in ranked] == list(range(1, 30_001))
    keys = [-1 if key is None else key for key, _ in ranked]
    assert keys == sorted(keys, reverse=True)


def test_salted_sort_splits_hot_key_across_partitions(skewed):
    partition_sizes = (
        sort_with_salt(skewed.select("key"), ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_rows(partition_sizes)) < 6000


def test_top_k_per_group_is_unchanged_above_window_group_limit_threshold(
    skewed, configure
):
    expected = top_k_per_group(skewed, ["key"], ["value", "id"], 30).toArrow()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert_tables_equal(top_k_per_group(skewed, ["key"], ["value", "id"], 30), expected)


@pytest.mark.parametrize("crowded_above", [1, 1000, 10**6])
def test_row_numbering_is_independent_of_skew_threshold(skewed, crowded_above):
    df = skewed.where(isnotnull("key")).select("key", "value")
    values_by_key = {}
    for key, value in sorted(set(collect_rows(df))):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, value, row_number, next_value)
        for key, values in values_by_key.items()
        for row_number, (value, next_value) in enumerate(
            zip(values, [*values[1:], None]), start=1
        )
    ]
    numbered_df = number_distinct_rows(df, "key", ["value"], "value", crowded_above)
    assert sorted(collect_rows(numbered_df)) == expected


@pytest.mark.parametrize("crowded_above", [1000, 10**6])
def test_deduplicate_by_range_produces_non_overlapping_partitions(
    skewed, configure, crowded_above
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.where(isnotnull("key")).select("value", "key")

    result_df = deduplicate_by_range(df, "value", "key", crowded_above)

    assert_tables_equal(result_df, df.distinct())
    ranges_df = result_df.groupBy(spark_partition_id()).agg(
        F.min("value"), F.max("value")
    )
    bounds = [
        bound for _, *min_max in sorted(collect_rows(ranges_df)) for bound in min_max
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def test_deduplicate_rows_limits_partition_size(skewed, monkeypatch):
    monkeypatch.setattr("vaxtally.operators.skew.ROWS_PER_TASK", 2000)
    result_df = deduplicate_rows(skewed.union(skewed.where("id < 500")), "id")
    assert_tables_equal(result_df, skewed)
    assert (
        max(
            size
            for _, size in collect_rows(result_df.groupBy(spark_partition_id()).count())
        )
        < 2200
    )


def test_deduplicate_rows_sizes_partitions_and_detects_skew_in_one_scan(spark):
    df, read_counter = with_read_counter(spark.range(300, numPartitions=2))
    result_df = deduplicate_rows(df, "id", crowded_above=100)
    assert read_counter.value == 300
    assert_tables_equal(result_df, spark.range(300))


@pytest.mark.parametrize("kept", ["false", "id < 0", "key IS NULL"])
def test_deduplicate_rows_handles_empty_input_and_all_null_keys(skewed, kept):
    df = skewed.where(kept).select("value", "key")
    assert_tables_equal(deduplicate_rows(df, "key", crowded_above=10), df.distinct())


@pytest.mark.parametrize("crowded_above", [100, 10**6])
def test_deduplicate_rows_preserves_distinct_rows_with_hot_or_null_keys(
    skewed, crowded_above
):
    df = skewed.select("value", "key")
    assert_tables_equal(deduplicate_rows(df, "key", crowded_above), df.distinct())


@pytest.mark.parametrize("bin_width", [1, 64, 10**6])
def test_percentiles_are_exact_for_any_bin_width(skewed, bin_width):
    values_by_key = {}
    for _, key, value in collect_rows(skewed.orderBy("value")):
        values_by_key.setdefault(key, []).append(value)
    percents = {"low": 0, "some": 7, "half": 50, "top": 100}

    result = collect_rows(
        exact_percentiles(skewed, ["key"], "value", percents, bin_width)
    )

    assert len(result) == len(values_by_key)
    for key, count, *percentiles in result:
        ranks = [
            max(math.ceil(count * percent / 100), 1) for percent in percents.values()
        ]
        assert count == len(values_by_key[key])
        assert percentiles == [values_by_key[key][rank - 1] for rank in ranks]


def test_semi_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    skewed, configure, monkeypatch
):
    monkeypatch.setattr("vaxtally.operators.joins.BROADCAST_ROWS", 100)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = semi_join(skewed, skewed.where("key < 250 OR key IS NULL"), ["key"])
    assert sorted(joined_df.collect()) == skewed.where("key < 250").collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.sql("SELECT * FROM VALUES (1, 'a'), (NULL, 'b') AS t(key, name)")
    right_df = spark.sql("SELECT CAST(NULL AS INT) AS key, 7 AS size")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert set(collect_rows(joined_df)) == {(1, "a", None), (None, "b", 7)}


def test_resolve_chain_ends_handles_long_chains_and_cycles(spark):
    rng = random.Random(0)
    successor = {node: node + 1 for node in range(300)}
    successor |= {node: rng.randrange(1000, 1200) for node in range(1000, 1200)}
    successor |= {2000: 2000, 2001: 2000, 2002: None, 2003: 2002}
    expected = set()
    for start in successor:
        node, hops = start, 0
        while successor[node] in successor and hops <= len(successor):
            node, hops = successor[node], hops + 1
        expected.add(
            (start, None, None) if hops > len(successor) else (start, node, hops)
        )

    edges_df = spark.createDataFrame(successor.items(), "node long, to long")

    assert set(collect_rows(resolve_chain_ends(edges_df, "node", "to"))) == expected


@pytest.mark.parametrize(
    "count, cell_size", [(1, 100), (4, 100), (40, 2), (4000, 16_384)]
)
def test_nearest_neighbours_are_exact_for_clustered_and_duplicate_points(
    spark, count, cell_size
):
    rng = np.random.default_rng(0)
    points = rng.dirichlet(np.full(10, 0.5), count)
    points[::3] = points[0]
    points[1::5] = points[-1] + rng.normal(0, 1e-3, points[1::5].shape)
    df = spark.createDataFrame(
        pa.table({"key": range(count), "point": points.tolist()})
    )

    result = (
        find_nearest_neighbours(df, "key", "point", 5, cell_size).toArrow().to_pandas()
    )

    assert len(result) == count * min(5, count - 1)
    for key, peers in result.sort_values("place").groupby("key"):
        distances = np.linalg.norm(points - points[key], axis=1)
        assert key not in peers.neighbour.values and peers.neighbour.is_unique
        assert np.allclose(
            peers.distance, distances[peers.neighbour], rtol=0, atol=1e-12
        )
        assert np.allclose(peers.distance, np.sort(distances)[1:6], rtol=0, atol=1e-6)


def test_every_point_gets_k_neighbours_when_duplicates_span_leaves():
    # The only split falls among the duplicate points, putting two in the leaf with the other points.
    vectors = [[0.0]] * 202 + [[1.0 + n] for n in range(198)]
    points = pa.table(
        {"id": range(400), "vector": vectors, "nudge": np.linspace(0, 1e-9, 400)}
    )
    single_cell = neighbours._Cells.cut(np.array(vectors), depth=0)
    assert (
        len(
            neighbours._find_neighbours_in_cell(
                neighbours._assign_candidate_cells(single_cell, points, 6), 6
            )
        )
        == 400 * 6
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = shared_folder(spark)
    assert checkpoint_dir == spark.conf.get(CHECKPOINT_DIR_CONF, checkpoint_dir)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
