"""Tests for code paths used only on large or skewed data, triggered by lowering thresholds."""

import statistics
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ebbline.operators.bars import resample
from ebbline.operators.components import connected_components
from ebbline.operators.market import aggregate_industry_weeks
from ebbline.operators.medians import with_median_input
from ebbline.operators.ranking import with_global_row_number, with_tied_position
from ebbline.operators.revisions import build_revision_history
from tests.helpers import (
    AS_OF,
    assert_same_rows,
    make_evening_timestamp,
    make_input_df,
    group_rows_by_key,
    make_price_record,
    make_price_records,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("size", [0, 3, 2000])
def test_global_row_numbers_are_consecutive_across_partitions(spark, size):
    df = spark.range(size).withColumn("key", F.least(F.hash("id") % 50, F.lit(0)))
    ranked_rows = with_global_row_number(df, ["key", "id"], "position").collect()
    sorted_rows = sorted(ranked_rows, key=lambda row: (row.key, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, size + 1))


@pytest.mark.parametrize("max_range_rows", [899, 900])
def test_near_equal_values_tie_transitively_across_partitions(spark, max_range_rows):
    # Increments of 4e-10 link 300 rows transitively into one tie group. Groups are 1 apart.
    base_a = F.floor(F.col("id") / 300)
    base_b = F.col("id") % 2
    drift = F.col("id") * 4e-10
    columns = {"a": base_a + drift, "b": base_b + drift, "c": F.hash("id")}
    df = spark.range(900).withColumns(columns)
    ranked_rows = with_tied_position(
        df, [*"abc"], [*"ab"], "position", max_range_rows
    ).collect()
    sorted_rows = sorted(
        ranked_rows, key=lambda row: (row.id // 300, row.id % 2, row.c)
    )
    assert [row.position for row in sorted_rows] == list(range(1, 901))


def test_volume_sum_tolerates_intermediate_overflow(spark):
    volumes = {"A": [2**62, 2**62, -(2**62)], "B": [2**62, 2**62]}
    rows = [
        (ticker, ticker, AS_OF + timedelta(days=day), 1.0, volume)
        for ticker in volumes
        for day, volume in enumerate(volumes[ticker])
    ]
    df = spark.createDataFrame(rows, ["ticker", "industry", "date", "close", "volume"])
    for weekly_df in (
        resample(df.coalesce(1), ["week"]),
        aggregate_industry_weeks(df.coalesce(1)),
    ):
        assert {row[0]: row.volume for row in weekly_df.collect()} == {
            "A": 2**62,
            "B": None,
        }


def test_narrowing_large_groups_preserves_exact_median(spark):
    rng = np.random.default_rng(0)
    groups = {
        "odd": rng.normal(size=3001).tolist(),
        "even": rng.normal(size=3000).tolist(),
        "outliers": [*rng.normal(size=2000), 1e9, -1e7],
        "tied": [0.0] * 1000 + rng.normal(size=500).tolist(),
        "two humps": [*rng.normal(-50, 1, 400), *rng.normal(50, 1, 400)],
        "constant": [3.0] * 100,
        "small": [1.0, 2.0],
    }
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    narrowed_df = with_median_input(df, ["key"], "x", "middle", max_group_values=10)
    actual = (
        narrowed_df.groupBy("key")
        .agg(F.median("middle"), F.count_distinct("middle"))
        .collect()
    )
    assert len(actual) == len(groups)
    for key, median, distinct_count in actual:
        assert median == pytest.approx(statistics.median(groups[key]), abs=1e-12), key
        assert distinct_count <= 10


@pytest.mark.parametrize("max_task_edges", [8, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_task_edges):
    graphs = {
        "chain": [(n, n + 1) for n in range(150)],
        "hub": [(0, n) for n in range(100)] * 2,
        "ring": [(n, (n + 1) % 5) for n in range(5)],
        "pair": [(0, 1), (1, 0)],
    }
    rows = [
        {"left": f"{name}{a}", "right": f"{name}{b}"}
        for name, edges in graphs.items()
        for a, b in edges
    ]
    labels = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(rows)), max_task_edges
    )
    components = group_rows_by_key(labels.toArrow(), "component").values()
    assert sorted(
        sorted(row["node"] for row in members) for members in components
    ) == sorted(
        sorted({f"{name}{n}" for edge in edges for n in edge})
        for name, edges in graphs.items()
    )


def test_splitting_a_hot_key_preserves_revision_history(spark):
    closes = [
        *np.random.default_rng(0).choice([1.0, 2.0, None], 150),
        *[5.0] * 200,
        6.0,
        5.0,
    ]
    hot_key_rows = [
        make_price_record(
            "FUND",
            AS_OF,
            close,
            fetched_at=make_evening_timestamp(AS_OF) + timedelta(seconds=index // 3),
        )
        for index, close in enumerate(closes)
    ]
    other_rows = make_price_records(
        "FUND", [1.0, 2.0], AS_OF - timedelta(days=1)
    ) + make_price_records("QUIET", [1.0, 1.0])
    feed = make_input_df(
        spark, "price_feed", hot_key_rows + hot_key_rows[::2] + other_rows
    )
    expected = build_revision_history(feed).toArrow()
    assert expected.num_rows == 5 + sum(a != b for a, b in zip(closes, closes[1:]))
    assert_same_rows(build_revision_history(feed, max_task_rows=10).toArrow(), expected)
