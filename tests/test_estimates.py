"""Test approximate algorithms and fitted models against exact reference results."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from ebbline.operators import clusters, models, neighbors
from ebbline.operators.indicators import with_momentum
from tests.helpers import (
    AS_OF,
    assert_same_rows,
    make_closes_df,
    make_date_range,
    group_rows_by_key,
)


def assert_quantiles(row, values, percentiles, rank_error):
    values = sorted(values)
    for percentile in percentiles:
        min_rank = max(math.floor((percentile / 100 - rank_error) * len(values)), 1)
        max_rank = min(
            math.ceil((percentile / 100 + rank_error) * len(values)) + 1, len(values)
        )
        estimate = row[f"p{percentile:02}"]
        assert (
            values[min_rank - 1] - estimate <= 1e-7
            and estimate - values[max_rank - 1] <= 1e-7
        ), row


def test_rsi_quantiles_are_within_rank_tolerance(query, defined):
    readings = group_rows_by_key(
        defined("rsi_indicator").select(["date", "rsi"]).drop_null(), "date"
    )
    actual = group_rows_by_key(query("rsi_quantiles_by_day"), "date")
    assert set(actual) == set(readings)
    for day, (row,) in actual.items():
        assert row["readings"] == len(readings[day])
        assert_quantiles(
            row, [reading["rsi"] for reading in readings[day]], (5, 50, 95), 0.002
        )


def test_volume_quantiles_are_within_rank_tolerance(query, defined):
    volumes = defaultdict(list)
    for bar in (
        defined("current_bars").join(defined("ticker_industries"), "ticker").to_pylist()
    ):
        if bar["volume"] is not None:
            volumes["industry", bar["industry"], bar["date"].year].append(bar["volume"])
            volumes["market", "ALL", bar["date"].year].append(bar["volume"])
    actual = group_rows_by_key(
        query("liquidity_quantiles"), "scope", "industry", "year"
    )
    assert set(actual) == set(volumes)
    for group, (row,) in actual.items():
        assert row["bars"] == len(volumes[group])
        assert row["liquid_bars"] == sum(volume > 500_000 for volume in volumes[group])
        assert_quantiles(row, volumes[group], (10, 50, 90), 0.002)


def scaled(closes):
    return (np.array(closes) - np.mean(closes)) / np.std(closes)


def validate_and_compute_recall(neighbor_table, shapes):
    """Validate a neighbor table and return its recall against the exact nearest neighbors."""
    index_by_ticker = {ticker: index for index, ticker in enumerate(shapes)}
    points, hits = np.array(list(shapes.values())), []
    neighbors_by_ticker = group_rows_by_key(neighbor_table, "ticker", order="place")
    assert set(neighbors_by_ticker) == set(shapes)
    for ticker, rows in neighbors_by_ticker.items():
        exact_distances = np.linalg.norm(points - shapes[ticker], axis=1)
        reported_distances = [row["distance"] for row in rows]
        assert [row["place"] for row in rows] == list(range(1, min(6, len(shapes))))
        assert len({ticker, *(row["neighbor"] for row in rows)}) == len(rows) + 1
        assert reported_distances == sorted(reported_distances)
        assert reported_distances == pytest.approx(
            [exact_distances[index_by_ticker[row["neighbor"]]] for row in rows]
        )
        hits += [
            distance <= np.sort(exact_distances)[len(rows)] + 1e-6
            for distance in reported_distances
        ]
    return np.mean(hits)


def test_similar_charts_meets_recall_threshold(query, defined):
    history = defined("signal_history").select(["ticker", "date", "close"]).drop_null()
    shapes = {}
    for ticker, rows in group_rows_by_key(history, "ticker", order="date").items():
        closes = [row["close"] for row in rows[-60:]]
        if len(closes) == 60 and len(set(closes)) > 1:
            shapes[ticker] = scaled(closes)
    assert validate_and_compute_recall(query("similar_charts"), shapes) >= 0.85


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("walks", "copies"), [(3, 0), (2000, 1000)])
def test_neighbor_search_with_small_blocks_meets_recall_threshold(spark, walks, copies):
    paths = np.random.default_rng(0).normal(size=(walks, 60)).cumsum(axis=1)
    shapes = {
        f"T{n}": scaled(path) for n, path in enumerate([*paths, *[paths[0]] * copies])
    }
    table = pa.table({"ticker": list(shapes), "shape": list(shapes.values())})
    shapes_df = spark.createDataFrame(table)
    assert (
        validate_and_compute_recall(
            neighbors.find_nearest_shapes(shapes_df, block_shapes=100).toArrow(), shapes
        )
        >= 0.85
    )


def test_neighbor_search_raises_when_recall_is_below_target(spark):
    shapes = [*map(scaled, np.random.default_rng(0).normal(size=(500, 60)))]
    shapes_df = spark.createDataFrame(
        pa.table({"ticker": [*map(str, range(500))], "shape": shapes})
    )
    with pytest.raises(RuntimeError, match="short of 0.9"):
        neighbors.find_nearest_shapes(shapes_df, block_shapes=12, max_passes=1)


def compute_within_cluster_sse(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def test_cluster_sse_is_close_to_best_kmeans_restart(spark):
    rng = np.random.default_rng(1)
    columns = rng.normal(size=700), rng.exponential(size=700), rng.standard_t(2, 700)
    profiles_df = spark.createDataFrame(
        pa.table(dict(zip(clusters.PROFILE_FEATURES, columns)))
    )
    actual = clusters.with_cluster(profiles_df).toArrow()
    points = np.column_stack(
        [scaled(actual[name].to_numpy()) for name in clusters.PROFILE_FEATURES]
    )
    baseline_sses = []
    for _ in range(60):
        centroids = rng.permutation(points)[:5]
        for _ in range(25):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        baseline_sses.append(compute_within_cluster_sse(points, labels))
    assert compute_within_cluster_sse(
        points, actual["cluster"].to_numpy()
    ) <= 1.05 * min(baseline_sses)


def test_clustering_converges_from_poor_initialization(spark, monkeypatch):
    values = np.linspace(0, 1, 500)
    profiles_df = spark.createDataFrame(
        pa.table(dict.fromkeys(clusters.PROFILE_FEATURES, values))
    )
    monkeypatch.setattr(
        clusters, "_best_start", lambda *_: np.array([[-1.7] * 3, [-1.6] * 3])
    )
    monkeypatch.setattr(clusters, "_SETTLED", 9)
    actual = (
        clusters.with_cluster(profiles_df, clusters=2).toArrow().sort_by("mean_rsi")
    )
    labels = actual["cluster"].to_numpy()
    centroids = [values[labels == cluster].mean() for cluster in range(2)]
    assert np.mean(np.abs(values[:, None] - centroids).argmin(axis=1) == labels) >= 0.98


def test_ticker_clusters_match_expected_profiles_and_nearest_centroids(query, defined):
    expected = []
    for ticker, rows in group_rows_by_key(defined("signal_history"), "ticker").items():
        rsi_values = [row["rsi"] for row in rows if row["rsi"] is not None]
        if rsi_values and rows[0]["mean_volume"] > 0:
            signal_share = np.mean(
                [row["action_signal"] != "No signal" for row in rows]
            )
            profile = (
                np.mean(rsi_values),
                signal_share,
                math.log(rows[0]["mean_volume"]),
            )
            expected.append(
                {"ticker": ticker, **dict(zip(clusters.PROFILE_FEATURES, profile))}
            )
    actual = query("ticker_clusters")
    assert_same_rows(actual.drop_columns("cluster"), pa.Table.from_pylist(expected))

    points = np.column_stack(
        [scaled(actual[name].to_numpy()) for name in clusters.PROFILE_FEATURES]
    )
    labels = actual["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.98


@pytest.mark.parametrize("far", [60, 60_000])
def test_clustering_recovers_imbalanced_clusters(spark, far):
    centroids = np.array([(0, 0), (0, 9), (9, 0), (9, 9), (far, far)])
    true_labels = np.repeat(np.arange(5), [600, 200, 100, 50, 3])
    points = centroids[true_labels] + np.random.default_rng(0).normal(
        0, 0.5, (len(true_labels), 2)
    )
    features = dict(
        zip(clusters.PROFILE_FEATURES, [*points.T, np.full(len(true_labels), 13.1)])
    )
    profiles_df = spark.createDataFrame(pa.table({"truth": true_labels, **features}))
    single_partition_result, multi_partition_result = (
        set(
            clusters.with_cluster(profiles_df.repartition(n))
            .select("truth", "cluster")
            .collect()
        )
        for n in (1, 7)
    )
    assert single_partition_result == multi_partition_result
    assert sorted(row.cluster for row in single_partition_result) == [0, 1, 2, 3, 4]


def test_regression_matches_least_squares_when_solution_is_unique(spark):
    rng = np.random.default_rng(0)
    close = rng.uniform(40, 60, 41)
    rsi = rng.uniform(0, 100, 41)
    hist = rng.normal(size=41)
    industries = {
        "usual": (close, rsi, hist),
        "few": (close[:30], rsi[:30], hist[:30]),
        "constant rsi": (close, np.full(41, 100.0), hist),
        "collinear": (close, rsi, close * rsi / 700),
        "equal returns": (2.0 ** np.arange(41), rsi, hist),
    }
    rows = [
        dict(
            zip(
                ("ticker", "industry", "date", "close", "rsi", "macd_hist"),
                (name, name, *bar),
            )
        )
        for name, columns in industries.items()
        for bar in zip(make_date_range(AS_OF, 41), *columns)
    ]
    fits = models.fit_return_regression(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).collect()
    fits = {row.industry: row[2:] for row in fits}
    returns = close[1:] / close[:-1] - 1
    design_matrix = np.column_stack([np.ones(41), rsi / 100, hist / close])[:-1]
    coefficients, (sse,), *_ = np.linalg.lstsq(design_matrix, returns)
    assert fits["usual"] == pytest.approx(
        (*coefficients, 1 - sse / (40 * returns.var()))
    )
    assert fits["equal returns"] == (1, 0, 0, None)
    assert fits["few"] == fits["constant rsi"] == fits["collinear"] == (None,) * 4


def test_classifier_scores_and_labels_all_holdout_examples(query, defined):
    expected = []
    for ticker, rows in group_rows_by_key(
        defined("causal_signal_history"), "ticker", order="date"
    ).items():
        for row, future_close in zip(
            rows, [row["close"] for row in rows[5:]] + [None] * 5
        ):
            if row["date"].year >= 2025 and row["rsi"] is not None and row["close"] > 0:
                label = (
                    None if future_close is None else int(future_close > row["close"])
                )
                expected.append((ticker, row["date"], label))
    scores = query("direction_classifier").to_pylist()
    assert sorted(tuple(row.values())[:3] for row in scores) == sorted(expected)
    assert all(0 < row["probability"] < 1 for row in scores)


def test_classifier_predicts_mean_reversion_in_holdout_year(spark):
    noise = np.random.default_rng(0).normal(50, 0.5, (6, 900))
    closes_df = make_closes_df(
        spark, **{f"T{n}": row.tolist() for n, row in enumerate(noise)}
    )
    examples_df = spark.createDataFrame(
        models.direction_examples(with_momentum(closes_df)).toArrow()
    )
    model = models.fit_direction_model(examples_df, before=date(2025, 1, 1))
    holdout_df = examples_df.filter("year(date) = 2025 AND label IS NOT NULL")
    predictions = models.predict_direction(model, holdout_df).collect()
    assert np.mean([(row.probability > 0.5) == row.label for row in predictions]) > 0.7

    labels, probabilities = (
        np.array([row[column] for row in predictions])
        for column in ("label", "probability")
    )
    base_rate = examples_df.filter("year(date) < 2025").agg({"label": "avg"}).first()[0]
    assert log_loss(labels, probabilities) < log_loss(labels, base_rate)
    rsi_auc = roc_auc(*np.array(holdout_df.select("label", "rsi").collect()).T)
    assert roc_auc(labels, probabilities) >= max(rsi_auc, 1 - rsi_auc) - 0.015


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def roc_auc(labels, scores):
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
