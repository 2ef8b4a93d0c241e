"""The daily pipeline over newly landed responses: screening, chart data and digest.

Each stage overwrites its own tables in the output directory, so an interrupted run can safely be
restarted.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import payloads, reports, screen, splits
from ebbline.operators.histories import signal_history
from ebbline.operators.universe import get_eligible_tickers
from ebbline.settings import DigestSettings, ScreenSettings
from ebbline.sources.history_csv import read_history_csv, write_history_csv
from ebbline.sources.inputs import read_listings
from ebbline.sources.responses import open_responses
from ebbline.sources.tables import repartition_scan, write_partitioned, write_table
from ebbline.workspace import materialize

HISTORY_FOLDER = "alerted_history"


def _load_latest_responses(
    spark: SparkSession,
    payloads_path: str,
    tickers: DataFrame,
    *,
    with_splits: bool = False,
) -> DataFrame:
    responses = open_responses(spark, payloads_path)
    latest_headers = payloads.get_latest_headers(responses.headers).join(
        tickers, "ticker", "left_semi"
    )
    return responses.summarize(
        latest_headers, partial(payloads.judge_responses, with_splits=with_splits)
    )


def run_quarantine(
    spark: SparkSession,
    listings_path: str,
    payloads_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Write only the `quarantine` table, which lists the tickers that cannot be screened."""
    tickers = get_eligible_tickers(read_listings(spark, listings_path), settings)
    quarantined = payloads.get_quarantined_tickers(
        _load_latest_responses(spark, payloads_path, tickers), tickers
    )
    return write_table(quarantined, f"{output_dir}/quarantine")


def run_screen(
    spark: SparkSession,
    listings_path: str,
    payloads_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Screen the latest response for each eligible ticker, and write the `alerts` table.

    Tickers with an invalid response are written to `quarantine`. For alerted tickers, the full
    lookback window is exported as CSV to `alerted_history`.
    """
    listings = read_listings(spark, listings_path)
    tickers = get_eligible_tickers(listings, settings)
    screened = materialize(
        screen.screen_series(
            _load_latest_responses(spark, payloads_path, tickers), settings
        )
    )
    write_table(
        payloads.get_quarantined_tickers(screened, tickers), f"{output_dir}/quarantine"
    )

    alerted = screened.filter(F.col("reason").isNull() & F.col("bars").isNotNull())
    history = signal_history(alerted.select("ticker", F.inline("bars")), settings)
    write_history_csv(history, f"{output_dir}/{HISTORY_FOLDER}")
    return write_table(screen.alert_table(alerted, listings), f"{output_dir}/alerts")


def run_split_adjustment(
    spark: SparkSession,
    listings_path: str,
    payloads_path: str,
    output_dir: str,
    settings: ScreenSettings,
) -> DataFrame:
    """Apply the vendor's split factors to the screened responses, and write `adjusted_history`.

    `split_alerts` lists the alerts that the adjustment adds, removes or reverses. Tickers with an
    invalid response are written to `quarantine`.
    """
    tickers = get_eligible_tickers(read_listings(spark, listings_path), settings)
    responses = materialize(
        _load_latest_responses(spark, payloads_path, tickers, with_splits=True)
    )
    write_table(
        payloads.get_quarantined_tickers(responses, tickers), f"{output_dir}/quarantine"
    )
    bars = responses.filter(F.col("reason").isNull()).select("ticker", F.inline("bars"))
    history = write_table(
        splits.build_split_adjusted_history(bars, settings),
        f"{output_dir}/adjusted_history",
    )
    write_table(splits.get_changed_alerts(history), f"{output_dir}/split_alerts")
    return history


def run_chart_report(
    spark: SparkSession, history_path: str, output_dir: str, run_date: date
) -> DataFrame:
    """Write `charts` from a history export, partitioned by report, deleting older reports."""
    history = repartition_scan(read_history_csv(spark, history_path), "ticker")
    charts = reports.build_chart_series(history, run_date)
    # URL-encode the report name so that any ticker gives a valid directory name on any file system.
    charts_with_partition = charts.withColumn("report", F.url_encode("report_name"))
    write_partitioned(
        charts_with_partition, f"{output_dir}/charts", "report", keep_others=False
    )
    return charts


def post_digests(digests: DataFrame, outbox_dir: str) -> None:
    """Write the digests that are due to the outbox, overwriting their `run_date` partitions."""
    write_partitioned(
        digests.filter("is_due"), outbox_dir, "run_date", keep_others=True
    )


def run_daily(
    spark: SparkSession,
    listings_path: str,
    payloads_path: str,
    output_dir: str,
    settings: ScreenSettings,
    digest_settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """Run the screen and the chart report, and write the daily digest to `outbox` if it is due."""
    alerts = run_screen(spark, listings_path, payloads_path, output_dir, settings)
    run_chart_report(
        spark, f"{output_dir}/{HISTORY_FOLDER}", output_dir, settings.as_of
    )
    digest = materialize(reports.digest(alerts, settings.as_of, digest_settings))
    post_digests(digest, f"{output_dir}/outbox")
    return digest
