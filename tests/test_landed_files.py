"""Tests for reading landed response and price history files with minimal I/O and shuffling."""

import os
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark import SparkConf

from ebbline.jobs import daily, ingest, training
from ebbline.operators import payloads, research, sieve
from ebbline.sources import inputs, landed, responses
from ebbline.sources.landed import LandedFiles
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
from tests.meters import opened_files, measure_shuffle_write_bytes
from tests.odd_market import make_payload_body, generate_random_walk

NOON = datetime(2025, 6, 30, 12)


def write_landing_file(path, body, offset_minutes=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body if isinstance(body, bytes) else body.encode())
    os.utime(
        path,
        (0, (NOON + timedelta(minutes=offset_minutes)).replace(tzinfo=UTC).timestamp()),
    )


def make_price_csv(closes):
    lines = [f"{row[2][:10]},{row[5]},1" for row in make_price_records("A", closes)]
    return "\n".join(["Date,Close,Volume", *lines])


@pytest.fixture(scope="module")
def mount(spark, tmp_path_factory):
    """Return a function that maps a temp directory to a ViewFS URI only Hadoop can resolve."""
    base_dir = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./all", base_dir.as_uri()
    )
    return lambda directory: f"viewfs://tests/all/{directory.relative_to(base_dir)}"


@pytest.fixture(params=["arrow", "hadoop"])
def address(request, mount):
    return str if request.param == "arrow" else mount


@pytest.fixture
def landing(tmp_path):
    """Write synthetic valid, failed and superseded responses, plus some non-response files."""
    files = {
        "ticker=A/first.json": ("<p>busy</p>", 0),
        "ticker=A/retry/second.json": (make_payload_body(FALLING_CLOSES), 1),
        "ticker=B/payload_id=7.json": ("{}", 0),
        "ticker=B/payload_id=10.json": (make_payload_body(PLATEAU_CLOSES), 0),
        "ticker=CUT/old.json": (make_payload_body(FALLING_CLOSES), 0),
        "ticker=CUT/payload_id=3.json": ("", 5),
        "ticker=UNLISTED/only.json": (make_payload_body(FALLING_CLOSES), 0),
        "ticker=A/.partial.json": ("[", 9),
        "ticker=A/_temporary/third.json": ("[", 9),
        "ticker=A/notes.txt": ("[", 9),
        "stray.json": ("[]", 9),
    }
    for name, (body, offset_minutes) in files.items():
        write_landing_file(tmp_path / "landing" / name, body, offset_minutes)
    return tmp_path / "landing"


@pytest.fixture
def sheet(tmp_path):
    return save(
        tmp_path / "sheet", "listings", make_listing_rows("A", "B", "CUT", "SILENT")
    )


def test_inventory_is_built_without_opening_files(
    spark, landing, sheet, address, tmp_path
):
    with opened_files(landing) as open_counts:
        pattern = f"{address(landing)}/*.json"
        inventory = ingest.list_responses(
            spark, sheet, pattern, str(tmp_path), SETTINGS
        ).collect()
    assert not open_counts
    rows_by_path = {row.path.partition("/landing/")[2]: row for row in inventory}
    assert {name: row.status for name, row in rows_by_path.items()} == {
        "ticker=A/first.json": "superseded",
        "ticker=A/retry/second.json": "current",
        "ticker=B/payload_id=7.json": "superseded",
        "ticker=B/payload_id=10.json": "current",
        "ticker=CUT/old.json": "superseded",
        "ticker=CUT/payload_id=3.json": "current",
        "ticker=UNLISTED/only.json": "unscreened",
    }
    assert all(
        row.length == (landing / name).stat().st_size
        for name, row in rows_by_path.items()
    )
    assert rows_by_path["ticker=CUT/payload_id=3.json"][:3] == (
        3,
        "CUT",
        NOON + timedelta(minutes=5),
    )
    assert len({row.payload_id for row in inventory}) == len(inventory)


def test_daily_run_reads_each_landed_file_at_most_once(
    spark, landing, sheet, address, tmp_path
):
    output_dir = str(tmp_path / "out")
    with opened_files(landing) as open_counts:
        daily.run_daily(
            spark, sheet, f"{address(landing)}/*.json", output_dir, SETTINGS
        ).collect()
    assert open_counts == {
        "ticker=A/retry/second.json": 1,
        "ticker=B/payload_id=10.json": 1,
    }
    assert [
        row.ticker
        for row in sorted(spark.read.parquet(f"{output_dir}/alerts").collect())
    ] == [*"AB"]
    quarantine = sorted(spark.read.parquet(f"{output_dir}/quarantine").collect())
    assert quarantine == [("CUT", "bad_payload", 3), ("SILENT", "no_data", None)]


@pytest.mark.parametrize("job", [daily.run_quarantine, daily.run_split_adjustment])
def test_quarantine_and_split_jobs_open_only_latest_files_once(
    spark, landing, sheet, tmp_path, job
):
    with opened_files(landing) as open_counts:
        job(
            spark, sheet, f"{landing}/*.json", str(tmp_path / "out"), SETTINGS
        ).collect()
    assert open_counts == {
        "ticker=A/retry/second.json": 1,
        "ticker=B/payload_id=10.json": 1,
    }


@pytest.mark.parametrize(("words", "most_opened"), [(1 << 18, 61), (1, 600)])
def test_saturated_bloom_filter_on_hadoop_opens_more_files_but_returns_same_rows(
    spark, mount, tmp_path, monkeypatch, words, most_opened
):
    monkeypatch.setattr(landed, "_MAX_PRUNING_WORDS", words)
    for day in range(10):
        for index in range(60):
            write_landing_file(
                tmp_path / f"day {day}" / f"T{index}.csv", f"{index} on {day}", day
            )
    with opened_files(tmp_path) as open_counts:
        files = inputs.read_research_files(
            spark, f"{mount(tmp_path)}/*/*.csv"
        ).collect()
    assert sorted(files) == sorted(
        (f"T{index}.csv", f"{index} on 9") for index in range(60)
    )
    assert (
        set(open_counts.values()) == {1}
        and most_opened / 2 < len(open_counts) <= most_opened
    )


def test_payload_ingestion_opens_each_response_once(spark, landing, tmp_path):
    with opened_files(landing) as open_counts:
        parsed_df = ingest.ingest_payloads(
            spark, f"{landing}/*.json", str(tmp_path / "out")
        )
        assert parsed_df.count() == 4 * len(FALLING_CLOSES)
    assert len(open_counts) == sum(open_counts.values()) == 6
    rejects = spark.read.parquet(f"{tmp_path}/out/payload_rejects").select(
        "ticker", "reason"
    )
    assert sorted(rejects.collect()) == [
        (ticker, "bad_payload") for ticker in ("A", "B", "CUT")
    ]


def test_tickers_round_trip_through_partition_directory_names(spark, address, tmp_path):
    tickers = ["007", "A/B", "a b+c", "50%", "É", "x=y", "[A]*", ""]
    for ticker in tickers:
        write_landing_file(
            tmp_path / f"ticker={quote(ticker, safe=' +É')}" / "1.json", ticker + "!"
        )
    actual_df = inputs.read_payloads(spark, f"{address(tmp_path)}/*.json").select(
        "ticker", "body"
    )
    assert sorted(actual_df.collect()) == sorted(
        (ticker, ticker + "!") for ticker in tickers
    )


@pytest.mark.parametrize(
    "job", [ingest.ingest_research_files, training.train_on_research_files]
)
def test_research_files_are_read_once_and_empty_files_rejected(
    spark, address, tmp_path, job
):
    bodies = {
        "A.csv": make_price_csv(generate_random_walk(0, 40)),
        "B %+.csv": "Date,Last\n2025-01-02,1",
        "C.csv": "",
    }
    for name, body in bodies.items():
        write_landing_file(tmp_path / "downloads" / name, body)
    with opened_files(tmp_path / "downloads") as open_counts:
        result = job(
            spark, f"{address(tmp_path)}/downloads/*.csv", str(tmp_path / "out")
        )
        assert {row.file_name for row in result.collect()} == {"A.csv"}
    assert open_counts == {"A.csv": 1, "B %+.csv": 1}
    rejects = spark.read.parquet(f"{tmp_path}/out/research_rejects").select(
        "file_name", "reason"
    )
    assert sorted(rejects.collect()) == [
        ("B %+.csv", "missing_column"),
        ("C.csv", "empty_file"),
    ]


def test_reads_only_latest_download_of_each_research_file(spark, address, tmp_path):
    for offset_minutes, name in enumerate(
        ["may/A.csv", "june/A.csv", "may/B.csv", "may/nested/C.csv"]
    ):
        write_landing_file(tmp_path / name, name, offset_minutes)
    with opened_files(tmp_path) as open_counts:
        files = dict(
            inputs.read_research_files(spark, f"{address(tmp_path)}/*/*.csv").collect()
        )
    assert files == {"A.csv": "june/A.csv", "B.csv": "may/B.csv"}
    assert set(open_counts) == set(files.values())


def test_file_deleted_after_listing_is_rejected_as_unreadable(spark, address, tmp_path):
    for name in "AB":
        write_landing_file(tmp_path / f"{name}.csv", make_price_csv([1.0]))
    files = inputs.read_research_files(spark, f"{address(tmp_path)}/*.csv")
    (tmp_path / "A.csv").unlink()
    write_landing_file(tmp_path / "LATE.csv", make_price_csv([1.0]))
    lines = research.parse_research_lines(files).select("file_name", "reason")
    assert dict(lines.collect()) == {"A.csv": "unreadable_file", "B.csv": None}


def test_file_contents_are_intact_across_listing_pages_and_read_batches(
    spark, address, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "_PAGE_ENTRIES", 16)
    monkeypatch.setattr(landed, "_PORTION_BYTES", 4000)
    # The contents are synthetic, and some are not valid UTF-8.
    bodies = [bytes([n + 100]) * (n % 4) * 1500 for n in range(40)]
    for index, body in enumerate(bodies):
        write_landing_file(tmp_path / f"{index:02}.bin", body)
    files = LandedFiles(spark, f"{address(tmp_path)}/*.bin")
    actual_df = files.with_bodies(files.listing).selectExpr(
        "path", "binary(body) AS body"
    )
    assert actual_df.toArrow().sort_by("path")["body"].to_pylist() == bodies


def test_empty_directory_returns_no_rows_and_missing_directory_raises(
    spark, address, tmp_path
):
    assert inputs.read_payloads(spark, f"{address(tmp_path)}/*.json").collect() == []
    with pytest.raises(FileNotFoundError, match="nowhere"):
        inputs.read_research_files(spark, f"{address(tmp_path)}/nowhere/*.csv")


def write_refetched_payloads(directory, tickers, num_fetches, num_files):
    """Write `num_fetches` payloads per ticker. Only the first ticker's latest one is invalid."""
    rows = [
        (
            ticker,
            make_evening_timestamp(AS_OF) - timedelta(hours=age),
            make_payload_body(generate_random_walk(age * 1000 + n, 100)),
        )
        for age in range(num_fetches)
        for n, ticker in enumerate(tickers)
    ]
    rows = [
        (index, *row[:2], row[2] if index else "{}") for index, row in enumerate(rows)
    ]
    for part in range(num_files):
        save(directory / f"{part}.parquet", "price_payloads", rows[part::num_files])
    return str(directory)


@pytest.mark.parametrize("files", [1, 67])
@pytest.mark.parametrize("job", [daily.run_quarantine, daily.run_screen])
def test_shuffle_size_does_not_scale_with_superseded_responses(
    spark, many_partitions, tmp_path, job, files
):
    tickers = [f"T{n}" for n in range(67)]
    listings_path = save(tmp_path / "sheet", "listings", make_listing_rows(*tickers))
    output_dir = str(tmp_path / "out")
    shuffle_bytes = {}
    for num_fetches in (1, 20):
        payloads_path = write_refetched_payloads(
            tmp_path / str(num_fetches), tickers, num_fetches, files
        )
        shuffle_bytes[num_fetches] = measure_shuffle_write_bytes(
            spark,
            lambda: job(spark, listings_path, payloads_path, output_dir, SETTINGS),
        )
        assert spark.read.parquet(f"{output_dir}/quarantine").collect() == [
            ("T0", "bad_payload", 0)
        ]
    assert 0 < shuffle_bytes[20] < 1.2 * shuffle_bytes[1]


def test_bloom_filter_false_positives_are_dropped(spark, tmp_path, monkeypatch):
    def make_single_word_filter(*args, **kwargs):
        return sieve.Sieve(*args, words=1, **kwargs)

    monkeypatch.setattr(responses, "Sieve", make_single_word_filter)
    tickers = [f"T{n}" for n in range(50)]
    table = responses.open_responses(
        spark, write_refetched_payloads(tmp_path, tickers, 3, 2)
    )
    validated_df = table.summarize(
        payloads.get_latest_headers(table.headers), payloads.judge_responses
    )
    assert sorted(row.payload_id for row in validated_df.collect()) == [*range(50)]


@pytest.mark.parametrize(
    ("heaps", "words"),
    [
        ({}, 1 << 20),
        ({"driver": "750m", "executor": "64g"}, 1 << 20),
        ({"driver": "32G", "executor": "16384mb"}, 1 << 24),
        ({"driver": "1t", "executor": "1t"}, 1 << 26),
    ],
)
def test_bloom_filter_size_is_bounded_by_smaller_heap(heaps, words):
    settings = [(f"spark.{role}.memory", size) for role, size in heaps.items()]
    assert (
        sieve.affordable_words(SparkConf(loadDefaults=False).setAll(settings)) == words
    )


def test_more_memory_keeps_high_cardinality_bloom_filter_selective(spark, monkeypatch):
    ids, match_counts = spark.range(20_000), []
    for words in (16, sieve.MAX_BLOOM_FILTER_WORDS):
        monkeypatch.setattr(sieve, "affordable_words", lambda conf: words)
        bloom_filter = sieve.Sieve(ids.filter("id % 4 = 0"), "id", reused=False)
        match_counts.append(bloom_filter.keep(ids, "id").count())
    assert match_counts == [20_000, 5000]
