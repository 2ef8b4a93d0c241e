"""Tests for readers, writers and the shared workspace directory."""

import os
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline import workspace
from ebbline.sources import inputs
from ebbline.sources.history_csv import read_history_csv, write_history_csv
from ebbline.sources.schemas import SIGNAL_HISTORY
from ebbline.sources.tables import SchemaError
from tests.helpers import AS_OF, assert_same_rows, make_price_record, make_arrow_table


def test_schema_error_names_mistyped_and_missing_columns(spark, tmp_path):
    feed = make_arrow_table(
        "price_feed", [make_price_record("A", AS_OF, 1.0)]
    ).drop_columns(["volume", "close"])
    pq.write_table(
        feed.append_column("close", pa.array(["1.0"])), tmp_path / "feed.parquet"
    )
    with pytest.raises(
        SchemaError, match="'close' is string, not double.*'volume' is missing"
    ):
        inputs.read_feed(spark, str(tmp_path / "feed.parquet"))


def test_reads_narrow_numeric_types_and_tz_aware_timestamps_losslessly(spark, tmp_path):
    row = make_price_record("A", AS_OF, 1.0)
    feed = make_arrow_table("price_feed", [row])
    type_overrides = {
        "close": pa.float32(),
        "volume": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
    }
    schema = pa.schema(
        {
            field.name: type_overrides.get(field.name, field.type)
            for field in feed.schema
        }
    )
    pq.write_table(feed.cast(schema), tmp_path / "feed.parquet")
    assert tuple(inputs.read_feed(spark, str(tmp_path / "feed.parquet")).first()) == row


def test_read_listings_maps_csv_columns_by_header(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        'Industry,Notes,Ticker,Company Name,Symbol2\nMining ,x,A.B,"Two\nlines, ""quoted""",A-B\n'
        ",,007,Bond,007\n"
    )
    assert [
        tuple(row) for row in inputs.read_listings(spark, str(csv_path)).collect()
    ] == [
        (0, "A-B", "A.B", 'Two\nlines, "quoted"', "Mining "),
        (1, "007", "007", "Bond", None),
    ]
    csv_path.write_text("listing_id,symbol,ticker,company_name\n1,A,A,Acme\n")
    with pytest.raises(SchemaError, match="'industry' is missing"):
        inputs.read_listings(spark, str(csv_path))


def test_read_payloads_takes_ticker_from_path_and_timestamp_from_mtime(spark, tmp_path):
    modified_at = datetime(2025, 3, 9, 2, 30)
    for ticker in ("007", "A-B"):
        path = tmp_path / f"ticker={ticker}" / "response.json"
        path.parent.mkdir()
        path.write_text("[\n]")
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    actual = inputs.read_payloads(spark, f"{tmp_path}/*.json").collect()
    assert sorted(row[1:] for row in actual) == [
        (t, modified_at, "[\n]") for t in ("007", "A-B")
    ]
    assert actual[0].payload_id != actual[1].payload_id


def test_read_research_files_preserves_file_names_and_contents(spark, tmp_path):
    contents_by_name = {
        "A B+%.csv": "Date,Close,Volume\r\n2025-01-02,1,1\r\n",
        "C.csv": "Date",
    }
    for name, content in contents_by_name.items():
        (tmp_path / name).write_bytes(content.encode())
    assert (
        dict(inputs.read_research_files(spark, f"{tmp_path}/*.csv").collect())
        == contents_by_name
    )


def test_history_csv_round_trips_exactly_and_overwrites_previous_output(
    spark, defined, tmp_path
):
    sort_keys = [("ticker", "ascending"), ("date", "ascending")]
    path = str(tmp_path / "history")
    history = defined("signal_history").sort_by(sort_keys)
    write_history_csv(spark.createDataFrame(history), path)
    assert (
        read_history_csv(spark, path).toArrow().sort_by(sort_keys).to_pylist()
        == history.to_pylist()
    )
    write_history_csv(spark.createDataFrame(history.slice(0, 0)), path)
    assert read_history_csv(spark, path).collect() == []


def test_history_csv_round_trips_edge_case_tickers_and_dates(spark, tmp_path):
    tickers = [
        "A\rB",
        "A\r\nB",
        "\n",
        "\\",
        '\\"',
        '"',
        '""',
        "#A",
        "\ufeffA",
        "null",
        "\t",
        "",
    ]
    rows = [
        (ticker, day)
        for ticker in tickers
        for day in (date(1, 1, 1), date(1582, 10, 10))
    ]
    schema = to_arrow_schema(SIGNAL_HISTORY)
    history = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    write_history_csv(spark.createDataFrame(history), str(tmp_path / "history"))
    assert_same_rows(
        read_history_csv(spark, str(tmp_path / "history")).toArrow(), history
    )


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        workspace.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(workspace.get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    # Stub a Spark session running on a cluster.
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
