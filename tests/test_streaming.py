"""Tests for the incremental jobs under restarts, corrections and out-of-order data."""

from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.operators import screen
from ebbline.sources import batches
from ebbline.sources.schemas import PRICE_FEED
from ebbline.streaming import feed, payloads
from ebbline.streaming.landing import LandingZone, create_replay_source
from tests.helpers import (
    AS_OF,
    FALLING_CLOSES,
    PLATEAU_CLOSES,
    SETTINGS,
    make_listing_rows,
    make_price_record,
    make_price_records,
    save,
)
from tests.odd_market import make_payload_body

EARLIER = datetime(2025, 6, 30, 12)
LATER = datetime(2025, 7, 9, 12)


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes rows to a new landing file and returns the LandingZone."""
    file_ids = count()

    def write_landing_file(rows, table="price_feed"):
        save(tmp_path / "landing" / f"{next(file_ids)}.parquet", table, rows)
        return LandingZone(str(tmp_path / "landing"))

    return write_landing_file


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def listings(tmp_path):
    return save(tmp_path / "listings", "listings", make_listing_rows("A", "B", "C"))


@pytest.fixture
def stop_once(monkeypatch):
    """Provide a runner that crashes a job after its first non-rejects write, then restarts it."""
    original_write_batch = batches.write_batch

    def write_and_crash(df, path, *args):
        result = original_write_batch(df, path, *args)
        if not path.endswith("rejects"):
            raise OSError("a made-up failure")
        return result

    def crash_and_restart(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(batches, "write_batch", write_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                job(*args)
        return job(*args)

    return crash_and_restart


@pytest.mark.parametrize("files", [1, 6])
def test_replay_source_emits_all_rows_in_three_batches(
    spark, land, tmp_path, out, files
):
    source, *_ = [
        land(make_price_records("A", [1.0] * (12 // files))) for _ in range(files)
    ]
    landing = create_replay_source(
        spark, source.landing_dir, PRICE_FEED, str(tmp_path / "copy")
    )
    batch_sizes = []
    landing.drain(
        spark, PRICE_FEED, out, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [4, 4, 4]
    assert (tmp_path / "copy").exists() == (files == 1)


def test_corrections_add_and_retract_alerts_after_crash_recovery(
    spark, land, listings, out, monkeypatch
):
    def refresh(landing, settings=SETTINGS):
        feed.refresh_alerts(spark, landing, listings, out, settings)
        return [
            row.ticker for row in sorted(spark.read.parquet(f"{out}/alerts").collect())
        ]

    def crash(*_):
        raise OSError("a made-up failure")

    initial_records = (
        make_price_records("A", FALLING_CLOSES)
        + make_price_records("B", PLATEAU_CLOSES)
        + make_price_records("C", [*FALLING_CLOSES[:-1], 300.0])
    )
    assert refresh(land(initial_records)) == ["A", "B"]

    invalid_date_record = (1, "A", "N/A", 1.0, 1.0, 1.0, 1, LATER)
    corrections = [
        ("A", 300.0, LATER),
        ("B", 300.0, EARLIER),
        ("C", FALLING_CLOSES[-1], LATER),
    ]
    landing = land(
        [
            invalid_date_record,
            *(
                make_price_record(ticker, AS_OF, close, fetched_at=ts)
                for ticker, close, ts in corrections
            ),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(screen, "alert_table", crash)
        refresh(landing)
    assert refresh(landing) == ["C", "B"]
    assert spark.read.parquet(f"{out}/rejected_records").count() == 1

    assert refresh(landing, replace(SETTINGS, as_of=date(2025, 6, 29))) == [
        "A",
        "C",
        "B",
    ]


def test_latest_indicators_are_independent_of_arrival_order(
    spark, land, out, stop_once
):
    closes = [None, *FALLING_CLOSES[:8], None, *FALLING_CLOSES]
    single_batch, in_order, out_of_order = (
        make_price_records(ticker, closes) for ticker in "ABC"
    )
    feed.refresh_latest_indicators(
        spark, land(single_batch + in_order[:33] + out_of_order[20:]), out
    )
    landing = land(in_order[33:] + out_of_order[:21])
    latest_rows = stop_once(
        feed.refresh_latest_indicators, spark, landing, out
    ).collect()
    assert len(latest_rows) == 3 and len({row[1:] for row in latest_rows}) == 1
    assert (latest_rows[0].bars, latest_rows[0].action_signal) == (len(closes), "Buy")
    updated_df = spark.read.parquet(f"{out}/latest_indicators/batch=1")
    assert sorted(row.ticker for row in updated_df.collect()) == ["B", "C"]


def test_correction_replaces_original_record_in_weekly_aggregates(
    spark, land, listings, out, stop_once
):
    landing = land(make_price_records("A", [1.0] * 3, volume=10))
    feed.refresh_industry_weeks(spark, landing, listings, out, SETTINGS)
    landing = land(
        [make_price_record("A", date(2025, 6, 29), 2.0, volume=50, fetched_at=LATER)]
    )
    weekly_df = stop_once(
        feed.refresh_industry_weeks, spark, landing, listings, out, SETTINGS
    )
    assert sorted(map(tuple, weekly_df.collect())) == [
        ("Banks", date(2025, 6, 23), 2, 1, 60, 110.0),
        ("Banks", date(2025, 6, 30), 1, 1, 10, 10.0),
    ]


def test_monitor_deduplicates_redelivered_records(spark, land, out, stop_once):
    late_record, null_close_record = (
        make_price_record("A", AS_OF, close, fetched_at=LATER) for close in (1.0, None)
    )
    feed.monitor_feed(spark, land([late_record, late_record]), out)
    (hourly_stats,) = stop_once(
        feed.monitor_feed, spark, land([late_record, null_close_record]), out
    ).collect()
    assert tuple(hourly_stats) == (LATER.date(), 12, 2, 0, 1, 2, 9)


def test_stale_or_failed_payloads_do_not_overwrite_bars(spark, land, out, stop_once):
    first_batch = [(1, "A", LATER, make_payload_body([1.0, "n/a"]))]
    second_batch = [
        (2, "A", EARLIER, make_payload_body([7.0, 8.0])),
        (3, "A", LATER, None),
    ]
    payloads.ingest_landing_payloads(spark, land(first_batch, "price_payloads"), out)
    bars_df = stop_once(
        payloads.ingest_landing_payloads,
        spark,
        land(second_batch, "price_payloads"),
        out,
    )
    assert [(row.close, row.payload_id) for row in sorted(bars_df.collect())] == [
        (1, 1),
        (8, 2),
    ]
    rejects = (
        spark.read.parquet(f"{out}/rejects").select("payload_id", "reason").collect()
    )
    assert sorted(map(tuple, rejects)) == [(1, "bad_number"), (3, "bad_payload")]


def test_first_batch_without_valid_records_produces_empty_tables(
    spark, land, listings, out
):
    landing = land([(1, "A", "N/A", 1.0, 1.0, 1.0, 1, LATER)])
    jobs = [
        lambda: feed.refresh_alerts(
            spark, landing, listings, f"{out}/alerts", SETTINGS
        ),
        lambda: feed.refresh_latest_indicators(spark, landing, f"{out}/indicators"),
        lambda: feed.refresh_industry_weeks(
            spark, landing, listings, f"{out}/weeks", SETTINGS
        ),
    ]
    assert [job().count() for job in jobs] == [0, 0, 0]
    land(make_price_records("A", FALLING_CLOSES))
    assert [job().count() for job in jobs] == [1, 1, 6]
