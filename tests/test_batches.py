"""Test batch overwrite semantics and partition pruning for incremental tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbline.jobs import bar_store
from ebbline.operators.newest import get_latest_per_key
from ebbline.sources import batches
from ebbline.streaming.feed import compute_latest_readings
from tests.helpers import SETTINGS, make_evening_timestamp
from tests.meters import opened_files

OLD, JUST_TOO_OLD, FIRST, LAST = date(2020, 1, 2), date(2024, 6, 29), *SETTINGS.lookback
TICKERS = [f"T{n}" for n in range(40)]


def make_bars_df(spark, keys, close):
    rows = [
        (*key, close, 1, make_evening_timestamp(LAST) + timedelta(close), 0)
        for key in keys
    ]
    schema = (
        "ticker string, date date, close double, volume long, fetched_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, f"{schema}, record_id long")


def get_scanned_partitions(opened_paths):
    return sorted(
        {path.rpartition("/")[0] for path in opened_paths if path.endswith(".parquet")}
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Create a bar store with a large initial batch and three small corrections in fewer buckets."""
    store_dir = tmp_path_factory.mktemp("bars")
    batch_specs = [
        (
            8,
            [
                (ticker, day)
                for ticker in TICKERS
                for day in (OLD, JUST_TOO_OLD, FIRST, LAST)
            ],
        ),
        (2, [("T7", LAST), ("T7", JUST_TOO_OLD), ("T8", OLD)]),
        (1, [("T9", JUST_TOO_OLD)]),
        (1, [("T9", OLD)]),
    ]
    for batch, (num_buckets, keys) in enumerate(batch_specs):
        batches.write_bars(
            make_bars_df(spark, keys, float(batch)), str(store_dir), batch, num_buckets
        )
    return store_dir


@pytest.fixture(scope="module")
def first_readings(spark, store):
    initial_df = batches.read_bars(spark, str(store)).filter("batch = 0")
    return spark.createDataFrame(
        compute_latest_readings(initial_df, 0, None, SETTINGS).toArrow()
    )


def test_single_ticker_correction_scans_only_affected_partitions(
    spark, store, first_readings, capsys
):
    versions_df = batches.read_bars(spark, str(store)).filter("batch <= 1")
    with opened_files(store) as opened_paths:
        readings_df = compute_latest_readings(versions_df, 1, first_readings, SETTINGS)
        closes = {row.ticker: row.close for row in readings_df.collect()}
    assert closes == dict.fromkeys(TICKERS, 0) | {"T7": 1}
    assert [
        re.sub(r"\d+of", "", partition)
        for partition in get_scanned_partitions(opened_paths)
    ] == [
        f"batch={batch}/last_year={year}/bucket={num_buckets}"
        for batch, num_buckets in ((0, 8), (1, 2))
        for year in (2024, 2025)
    ]
    readings_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*\(last_year#\d+ >= 2024\).*array_contains.*bucket#", plan
    )
    assert "GreaterThanOrEqual(ticker,T7), LessThanOrEqual(ticker,T7)" in plan


@pytest.mark.parametrize("batch", [2, 3])
def test_correction_before_lookback_leaves_readings_unchanged(
    spark, store, first_readings, batch
):
    versions_df = batches.read_bars(spark, str(store))
    with opened_files(store) as opened_paths:
        readings = compute_latest_readings(
            versions_df, batch, first_readings, SETTINGS
        ).collect()
    assert sorted(readings) == sorted(first_readings.collect())
    assert all(
        partition.startswith(f"batch={batch}/")
        for partition in get_scanned_partitions(opened_paths)
    )


def test_merge_scans_only_affected_years_and_buckets(spark, store):
    versions_df = batches.read_bars(spark, str(store))
    incoming_df = make_bars_df(spark, [("T9", OLD)], 9.0)
    with opened_files(store) as opened_paths:
        (matched_bar,) = bar_store.find_overlapping_bars(
            versions_df, incoming_df
        ).collect()
    assert (matched_bar.ticker, matched_bar.date, matched_bar.close) == ("T9", OLD, 3)
    assert all(
        "last_year=2020" in partition
        for partition in get_scanned_partitions(opened_paths)
    )
    assert (
        sum(
            partition.startswith("batch=0/")
            for partition in get_scanned_partitions(opened_paths)
        )
        == 1
    )


def test_store_is_readable_as_plain_parquet(spark, store):
    versions_df = spark.read.parquet(str(store))
    latest_df = get_latest_per_key(versions_df, ["ticker", "date"], ["batch"])
    assert sorted(row.close for row in latest_df.collect()) == [0] * 155 + [
        1,
        1,
        1,
        2,
        3,
    ]
    non_data_entries = {
        path.name
        for path in store.rglob("*")
        if path.suffix not in (".parquet", ".crc")
    }
    assert {name for name in non_data_entries if "=" not in name} == {"_SUCCESS"}


def test_pooled_years_share_one_file_and_support_date_filters(spark, tmp_path):
    days = [date(year, 5, 6) for year in (1, 1990, 2023, 2024, 9999)]
    bars_df = make_bars_df(spark, [("A", day) for day in days], 1.0)
    stored_df = batches.write_bars(bars_df, str(tmp_path), 0, 1, pooled_until=2023)
    assert len([*tmp_path.rglob("*.parquet")]) == 3
    for day in days:
        assert [
            row.date
            for row in batches.filter_by_date_range(stored_df, day, day).collect()
        ] == [day]
    with pytest.raises(ValueError, match="power of two"):
        batches.write_bars(bars_df, str(tmp_path), 0, 3)


def test_batch_overwrite_is_idempotent_and_commits_only_on_success(spark, tmp_path):
    path = str(tmp_path / "table")

    def write_and_read_latest(batch, values_sql):
        batch_df = spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, value)")
        batches.write_batch(batch_df, path, batch, ["key"])
        latest_df = get_latest_per_key(spark.read.parquet(path), ["key"], ["batch"])
        return dict(latest_df.select("key", "value").collect())

    with pytest.raises(FileNotFoundError):
        batches.get_last_committed_batch(spark, path)
    write_and_read_latest(0, "('a', 0), ('b', 0)")
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("made up")).cast("int")
    )
    with pytest.raises(PySparkException, match="made up"):
        batches.write_batch(failing_df.toDF("value"), path, 1)
    assert (
        batches.get_last_committed_batch(spark, path) == 0
        and spark.read.parquet(path).count() == 2
    )
    write_and_read_latest(1, "('a', 9), ('x', 9)")
    assert write_and_read_latest(1, "('a', 1)") == {"a": 1, "b": 0}
    assert (
        write_and_read_latest(2, "('b', 2)")
        == write_and_read_latest(2, "('b', 2)")
        == {"a": 1, "b": 2}
    )
    assert batches.get_last_committed_batch(spark, path) == 2


def test_append_reads_only_affected_days(spark, tmp_path):
    def append_batch(batch, days):
        batch_df = spark.createDataFrame(
            [(day, batch) for day in days], "day date, value int"
        )
        return sorted(
            batches.append_and_read_affected_days(
                batch_df, str(tmp_path), batch, "day", "month"
            ).collect()
        )

    assert append_batch(0, []) == []
    append_batch(1, [OLD, JUST_TOO_OLD, FIRST, LAST])
    with opened_files(tmp_path) as opened_paths:
        assert append_batch(2, [OLD, FIRST]) == [
            (OLD, 1),
            (OLD, 2),
            (FIRST, 1),
            (FIRST, 2),
        ]
    assert get_scanned_partitions(opened_paths) == [
        "batch=1/period=2020-01-01",
        "batch=1/period=2024-06-01",
    ]
