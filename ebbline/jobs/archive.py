"""Jobs that build the alert archive and the digest outbox from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.jobs.daily import post_digests
from ebbline.operators.reports import build_digest_schedule
from ebbline.operators.runs import compute_run_alerts, iter_run_batches, get_latest_runs
from ebbline.settings import DigestSettings, ScreenSettings
from ebbline.sources import filesystem
from ebbline.sources.inputs import read_feed, read_listings, read_runs
from ebbline.sources.schemas import ALERT_ARCHIVE
from ebbline.sources.tables import write_partitioned
from ebbline.workspace import materialize


def _read_archive_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    return (
        spark.read.schema(ALERT_ARCHIVE)
        .parquet(archive_dir)
        .select(*ALERT_ARCHIVE.names)
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived alerts of all runs, excluding completion marker rows."""
    return _read_archive_rows(spark, archive_dir).filter(F.col("ticker").isNotNull())


def backfill_alerts(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    runs_path: str,
    archive_dir: str,
    settings: ScreenSettings,
    redo: tuple[int, ...] = (),
) -> DataFrame:
    """Backfill alerts for logged runs missing from the archive, and for the run ids in `redo`.

    Each run has its own partition, holding its alerts plus a marker row with a null ticker. The
    marker ensures that a run without alerts still counts as complete and still overwrites the
    output of any earlier attempt.
    """
    runs = read_runs(spark, runs_path)
    if filesystem.exists(spark, archive_dir):
        completed_runs = _read_archive_rows(spark, archive_dir).filter(
            F.col("ticker").isNull()
        )
        runs_to_skip = completed_runs.filter(~F.col("run_id").isin(list(redo)))
        runs = materialize(runs.join(runs_to_skip, "run_id", "left_anti"))
    feed = read_feed(spark, feed_path)
    listings = read_listings(spark, listings_path)
    for run_batch in iter_run_batches(runs):
        alerts = compute_run_alerts(feed, listings, run_batch, settings)
        archive_rows = alerts.unionByName(run_batch, allowMissingColumns=True).select(
            *ALERT_ARCHIVE.names
        )
        write_partitioned(
            archive_rows.hint("rebalance", "run_id"),
            archive_dir,
            "run_id",
            keep_others=True,
        )
    return read_archive(spark, archive_dir)


def schedule_digests(
    spark: SparkSession,
    feed_path: str,
    listings_path: str,
    runs_path: str,
    outbox_dir: str,
    settings: ScreenSettings,
    digest_settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """Build a digest for the latest run of each date, and write those due to the outbox."""
    runs = get_latest_runs(read_runs(spark, runs_path))
    feed = read_feed(spark, feed_path)
    listings = read_listings(spark, listings_path)
    alerts = compute_run_alerts(feed, listings, runs, settings)
    digests = materialize(build_digest_schedule(alerts, runs, digest_settings))
    post_digests(digests, outbox_dir)
    return digests
