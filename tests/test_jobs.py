"""Tests for batch job outputs, including after an interruption or a rerun."""

import os
from datetime import date, datetime, timedelta
from html.parser import HTMLParser
from itertools import product

import pytest

from ebbline.jobs import archive, bar_store, daily, ingest, training
from ebbline.operators import models
from ebbline.settings import DigestSettings
from tests.helpers import (
    AS_OF,
    FALLING_CLOSES,
    PLATEAU_CLOSES,
    SETTINGS,
    make_evening_timestamp,
    make_listing_rows,
    make_price_records,
    save,
)
from tests.odd_market import make_payload_body, generate_random_walk


def list_subdirs(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def read_sorted_rows(spark, path, *columns):
    return sorted(
        map(tuple, spark.read.parquet(str(path)).select(*columns).collect()), key=repr
    )


def write_price_payloads(path, fetched_at=make_evening_timestamp(AS_OF), **bodies):
    rows = [
        (n, ticker, fetched_at, body) for n, (ticker, body) in enumerate(bodies.items())
    ]
    return save(path, "price_payloads", rows)


class HtmlTableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.rows, self.in_cell = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.in_cell = tag in ("th", "td")
        if tag == "tr":
            self.rows.append([])
        elif self.in_cell:
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.in_cell = False

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def test_empty_file_is_treated_as_failed_download(spark, tmp_path):
    for ticker, name, body in [
        *product("AB", ["old"], [make_payload_body(FALLING_CLOSES)]),
        ("A", "ne w", ""),
    ]:
        path = tmp_path / "landing" / f"ticker={ticker}" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (0, 1000 if body else 2000))
    listings_path = save(tmp_path / "sheet", "listings", make_listing_rows("A", "B"))
    output_dir = str(tmp_path / "out")
    alerts = daily.run_screen(
        spark, listings_path, f"{tmp_path}/landing/*.json", output_dir, SETTINGS
    )
    assert [row.ticker for row in alerts.collect()] == ["B"]
    assert read_sorted_rows(spark, f"{output_dir}/quarantine", "ticker", "reason") == [
        ("A", "bad_payload")
    ]

    (tmp_path / "C.csv").touch()
    ingest.ingest_research_files(spark, f"{tmp_path}/*.csv", output_dir)
    rejects = read_sorted_rows(
        spark, f"{output_dir}/research_rejects", "file_name", "reason"
    )
    assert rejects == [("C.csv", "empty_file")]


def test_interrupted_daily_run_can_be_rerun_on_different_data(
    spark, tmp_path, monkeypatch
):
    listings_path = save(
        tmp_path / "listings",
        "listings",
        make_listing_rows("A", "B", "BROKEN", "SILENT"),
    )
    # The malformed response is synthetic.
    first_path = write_price_payloads(
        tmp_path / "first",
        A=make_payload_body(FALLING_CLOSES),
        B=make_payload_body(PLATEAU_CLOSES),
        BROKEN="<p>",
    )
    second_path = write_price_payloads(
        tmp_path / "second",
        A=make_payload_body(FALLING_CLOSES[::-1]),
        B=make_payload_body(PLATEAU_CLOSES),
    )
    output_dir = tmp_path / "out"

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily, "post_digests", raise_interrupt)
        daily.run_daily(spark, listings_path, first_path, str(output_dir), SETTINGS)
    quarantine = read_sorted_rows(spark, output_dir / "quarantine", "ticker", "reason")
    assert quarantine == [("BROKEN", "bad_payload"), ("SILENT", "no_data")]
    assert list_subdirs(output_dir / "charts") == [
        "report=A_2025-06-30.pdf",
        "report=B_2025-06-30.pdf",
    ]

    daily.run_daily(spark, listings_path, second_path, str(output_dir), SETTINGS)
    assert read_sorted_rows(spark, output_dir / "alerts", "alert_no", "ticker") == [
        (1, "B")
    ]
    assert list_subdirs(output_dir / "charts") == ["report=B_2025-06-30.pdf"]
    assert read_sorted_rows(spark, output_dir / "outbox", "report_names") == [
        (["B_2025-06-30.pdf"],)
    ]

    daily.run_daily(
        spark,
        listings_path,
        write_price_payloads(tmp_path / "none"),
        str(output_dir),
        SETTINGS,
    )
    assert (
        read_sorted_rows(spark, output_dir / "alerts", "ticker")
        == list_subdirs(output_dir / "charts")
        == []
    )
    assert read_sorted_rows(
        spark, output_dir / "outbox", "run_date", "alert_count"
    ) == [(AS_OF, 0)]


def test_outbox_contains_only_due_digests_without_duplicates(spark, tmp_path):
    run_dates = [date(2025, 6, day) for day in (26, 27, 27, 30)]
    paths = (
        save(tmp_path / "feed", "price_feed", make_price_records("A", FALLING_CLOSES)),
        save(tmp_path / "listings", "listings", make_listing_rows("A")),
        save(
            tmp_path / "runs",
            "screen_runs",
            [(n, d, make_evening_timestamp(d)) for n, d in enumerate(run_dates)],
        ),
    )
    outbox = tmp_path / "outbox"
    skip_fridays = DigestSettings(skip_weekdays=(4,))
    digests = archive.schedule_digests(
        spark, *paths, str(outbox), SETTINGS, skip_fridays
    )
    daily.post_digests(digests, str(outbox))
    assert digests.count() == 3
    assert read_sorted_rows(spark, outbox, "run_date", "buys") == [
        (run_dates[0], 1),
        (run_dates[-1], 1),
    ]


def test_backfill_adds_missing_runs_and_reprocesses_only_requested_runs(
    spark, tmp_path
):
    run_log = [
        (n, day, make_evening_timestamp(day))
        for n, day in enumerate([date(2025, 6, 29), AS_OF, AS_OF])
    ]
    listings_path = save(tmp_path / "listings", "listings", make_listing_rows("A", "B"))

    def run_backfill(attempt, feed_rows, runs, rerun_ids=()):
        feed_path = save(tmp_path / attempt / "feed", "price_feed", feed_rows)
        runs_path = save(tmp_path / attempt / "runs", "screen_runs", runs)
        paths = feed_path, listings_path, runs_path, str(tmp_path / "archive")
        alerts = archive.backfill_alerts(spark, *paths, SETTINGS, rerun_ids)
        return sorted((row.run_id, row.ticker) for row in alerts.collect())

    assert run_backfill(
        "first", make_price_records("A", FALLING_CLOSES), run_log[:2]
    ) == [(0, "A"), (1, "A")]
    assert run_backfill(
        "resumed", make_price_records("B", FALLING_CLOSES), run_log
    ) == [(0, "A"), (1, "A"), (2, "B")]
    assert run_backfill("redone", [], run_log, rerun_ids=(1,)) == [(0, "A"), (2, "B")]
    assert run_backfill("idle", make_price_records("B", FALLING_CLOSES), run_log) == [
        (0, "A"),
        (2, "B"),
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    feed_path = save(
        tmp_path / "feed",
        "price_feed",
        make_price_records("A", [1.0, 2.0], date(2025, 6, 29)),
    )
    refetched_at = make_evening_timestamp(AS_OF) + timedelta(hours=1)
    payloads_path = write_price_payloads(
        tmp_path / "responses", refetched_at, A=make_payload_body([5.0, 6.0]), B="{}"
    )
    store_path = str(tmp_path / "store")

    def run_merge():
        bars = bar_store.merge_payloads(spark, payloads_path, store_path).orderBy(
            "date"
        )
        return [(row.close, row.outcome) for row in bars.collect()]

    bar_store.create_store(spark, feed_path, store_path)
    run_merge()
    (tmp_path / "store/bars/batch=1/_SUCCESS").unlink()
    stored_df = bar_store.create_store(spark, feed_path, store_path)
    assert sorted(row.close for row in stored_df.collect()) == [1, 2]
    assert run_merge() == [(1, "kept"), (5, "updated"), (6, "inserted")]
    assert read_sorted_rows(spark, f"{store_path}/rejects", "ticker", "reason") == [
        ("B", "bad_payload")
    ]
    assert run_merge() == [(1, "kept"), (5, "kept"), (6, "kept")]

    copied_df = bar_store.copy_store(spark, store_path, f"{store_path}-copy")
    assert sorted(copied_df.collect()) == sorted(
        bar_store.read_store(spark, store_path).collect()
    )
    assert spark.read.parquet(f"{store_path}-copy/bars").count() == 3
    with pytest.raises(FileExistsError):
        bar_store.copy_store(spark, store_path, store_path)


def test_ingestion_writes_invalid_input_to_reject_tables(spark, tmp_path):
    listings_path = save(
        tmp_path / "sheet",
        "listings",
        [*make_listing_rows("A"), (7, None, "B", None, None)],
    )
    ingest.ingest_listings(spark, listings_path, str(tmp_path), SETTINGS)
    assert read_sorted_rows(spark, tmp_path / "rejected_listings", "listing_id") == [
        (7,)
    ]

    payloads_path = write_price_payloads(
        tmp_path / "responses", A=make_payload_body([1.0]), B="[]", C=None
    )
    assert ingest.ingest_payloads(spark, payloads_path, str(tmp_path)).count() == 1
    rejects = read_sorted_rows(
        spark, tmp_path / "payload_rejects", "payload_id", "reason"
    )
    assert rejects == [(1, "no_data"), (2, "bad_payload")]

    invalid_date_row = (1, "A", "N/A", 1.0, 1.0, 1.0, 1, datetime(2025, 1, 1))
    feed_path = save(
        tmp_path / "feed",
        "price_feed",
        [invalid_date_row, *make_price_records("A", [1.0])],
    )
    assert ingest.ingest_feed(spark, feed_path, str(tmp_path)).count() == 1
    assert read_sorted_rows(spark, tmp_path / "rejected_records", "record_id") == [(1,)]


def test_research_training_trains_one_agent_per_valid_file(spark, tmp_path):
    lines = [
        f"{row[2][:10]},{row[5]},1"
        for row in make_price_records("A", generate_random_walk(0, 40))
    ]
    files = [
        ("A.csv", "\n".join(["Date,Close,Volume", *lines])),
        ("B.csv", "Date,Last"),
    ]
    path = save(tmp_path / "files", "research_files", files)
    assert training.train_on_research_files(spark, path, str(tmp_path)).count() == 24
    q_table_rows = read_sorted_rows(spark, tmp_path / "q_tables", "file_name", "visits")
    assert (len(q_table_rows), sum(visits for _, visits in q_table_rows)) == (16, 24)
    assert read_sorted_rows(spark, tmp_path / "research_rejects", "file_name") == [
        ("B.csv",)
    ]


def test_loaded_direction_model_matches_fitted_model_predictions(spark, tmp_path):
    feed_path = save(
        tmp_path / "feed",
        "price_feed",
        make_price_records("A", [*generate_random_walk(0, 400), *FALLING_CLOSES]),
    )
    paths = (
        feed_path,
        save(tmp_path / "listings", "listings", make_listing_rows("A")),
        str(tmp_path),
    )
    expected_df = training.train_direction_model(
        spark, *paths, SETTINGS, test_from=date(2025, 1, 1)
    )
    examples = training.build_direction_examples(spark, *paths[:2], SETTINGS).filter(
        "year(date) = 2025"
    )
    actual_df = models.predict_direction(
        training.load_direction_model(str(tmp_path)), examples
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
