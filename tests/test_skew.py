"""Tests that joins stay correct and spread a hot key (half of all rows) across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbline.operators import skew
from ebbline.operators.components import connected_components
from ebbline.operators.identity import find_identity_groups
from ebbline.operators.medians import with_median_input
from ebbline.operators.neighbors import find_nearest_shapes
from tests.helpers import assert_same_rows
from tests.meters import measure_max_task_rows

NUM_ROWS = 16_000
NUM_HOT_KEY_ROWS = NUM_ROWS // 2


@pytest.fixture(autouse=True)
def nothing_is_broadcast(many_partitions, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


def collect_and_assert_no_skew(spark, build_df):
    """Return the rows of `build_df()`, asserting that no single task read all hot-key rows."""
    rows = []
    assert (
        0
        < measure_max_task_rows(spark, lambda: rows.extend(build_df().collect()))
        < NUM_HOT_KEY_ROWS
    )
    return rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") < NUM_HOT_KEY_ROWS, 0).when(
        F.col("id") % 7 > 0, F.col("id") % 90
    )
    skewed_df = spark.range(NUM_ROWS).select(
        join_key.alias("key"), (F.col("id") % 5000).alias("salt")
    )
    lookup_df = spark.range(61).select(
        (F.col("id") % 60 + F.col("id") / 60).cast("bigint"), "id"
    )
    lookup_df = lookup_df.toDF("key", "value")
    unsalted_rows = []
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    unsalted_max_task_rows = measure_max_task_rows(
        spark, lambda: unsalted_rows.extend(unsalted_df.collect())
    )
    salted_rows = collect_and_assert_no_skew(
        spark, lambda: skew.join_skewed(skewed_df, lookup_df, ["key"], "salt", how)
    )
    assert unsalted_max_task_rows >= NUM_HOT_KEY_ROWS and Counter(
        salted_rows
    ) == Counter(unsalted_rows)


def test_broadcasts_only_tables_within_size_threshold(spark, monkeypatch):
    rows = [("abc", [1.0, 2.0]), (None, None)]
    lookup_df = spark.createDataFrame(rows, "key string, shape array<double>")
    size_bytes = 3 + 2 * 8 + 4 * 16
    assert (
        skew.measure_size_bytes(lookup_df),
        skew.measure_size_bytes(lookup_df.limit(0)),
    ) == (size_bytes, 0)
    for threshold in (size_bytes - 1, size_bytes):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", threshold)
        joined_df = skew.join_skewed(lookup_df.select("key"), lookup_df, ["key"], "key")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == (threshold == size_bytes)


def test_identity_groups_handle_hot_symbol_without_skew(spark):
    symbol = F.when(F.col("id") < NUM_HOT_KEY_ROWS, "FUND").otherwise(
        F.concat(F.lit("S"), "id")
    )
    ticker = F.when(F.col("id") == 5, "OLD").otherwise(symbol)
    listings_df = (
        spark.range(NUM_ROWS)
        .select("id", symbol, ticker)
        .toDF("listing_id", "symbol", "ticker")
    )
    actual = collect_and_assert_no_skew(
        spark, lambda: find_identity_groups(listings_df)
    )
    assert sorted(actual) == [
        (n, 0, NUM_HOT_KEY_ROWS, 2) if n < NUM_HOT_KEY_ROWS else (n, n, 1, 1)
        for n in range(NUM_ROWS)
    ]


def test_connected_components_handle_high_degree_node_without_skew(spark):
    edges_df = (
        spark.range(1, NUM_HOT_KEY_ROWS + 1)
        .select(F.col("id") * 0, "id")
        .toDF("left", "right")
    )
    actual = collect_and_assert_no_skew(
        spark, lambda: connected_components(edges_df, max_task_edges=2000)
    )
    assert (
        len(actual) == NUM_HOT_KEY_ROWS + 1
        and len({row.component for row in actual}) == 1
    )


def test_median_handles_hot_key_with_many_duplicate_values(spark):
    group_key = F.when(F.col("id") < NUM_HOT_KEY_ROWS, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(NUM_ROWS).withColumns(
        {"key": group_key, "x": F.greatest("id", F.lit(3000.0))}
    )
    actual = collect_and_assert_no_skew(
        spark, lambda: with_median_input(skewed_df, ["key"], "x", "middle", 50)
    )
    hot_key_values = sorted(row.middle for row in actual if row.key == -1)
    assert len(actual) == NUM_ROWS and len(set(hot_key_values)) <= 50
    assert hot_key_values[NUM_HOT_KEY_ROWS // 2 - 1 : NUM_HOT_KEY_ROWS // 2 + 1] == [
        3999,
        4000,
    ]


def test_nearest_shapes_match_with_and_without_broadcast(spark, monkeypatch):
    coords = [F.hash("id", F.lit(axis)) / 2**31 for axis in range(6)]
    norm = F.sqrt(sum(coord * coord for coord in coords))
    shape = F.array(*(coord / norm for coord in coords))
    shapes_df = (
        spark.range(300)
        .select(F.col("id").cast("string"), shape)
        .toDF("ticker", "shape")
    )
    salted_result = find_nearest_shapes(shapes_df, block_shapes=16).toArrow()
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1 << 20)
    assert_same_rows(
        salted_result, find_nearest_shapes(shapes_df, block_shapes=16).toArrow()
    )
