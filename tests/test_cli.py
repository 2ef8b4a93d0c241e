"""Test the command-line interface."""

import pytest

from ebbline import cli
from ebbline.plans.catalog import QUERIES
from tests.helpers import FALLING_CLOSES, make_listing_rows, make_price_records, save


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


@pytest.mark.parametrize("command", cli.JOBS)
def test_job_reports_missing_required_paths(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "-dir" in capsys.readouterr().err.partition("required:")[2]


def test_options_are_passed_to_job_and_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    options = {
        "--feed-path": save(
            tmp_path / "feed", "price_feed", make_price_records("A", FALLING_CLOSES)
        ),
        "--listings-path": save(
            tmp_path / "listings", "listings", make_listing_rows("A")
        ),
        "--output-dir": tmp_path,
        "--as-of": "2025-06-20",
        "--lookback-days": 2,
    }
    cli.main(["history", *(f"{flag}={value}" for flag, value in options.items())])
    history = spark.read.parquet(str(tmp_path / "signal_history")).collect()
    assert sorted(row.date.day for row in history) == [18, 19, 20]


def test_query_writes_parquet_to_output_path(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    cli.main(
        ["query", "exclude_industry", small_dir, f"--output-path={tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
