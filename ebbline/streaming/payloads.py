"""Incremental ingestion of raw vendor responses."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import payloads
from ebbline.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS
from ebbline.operators.newest import get_latest_per_key
from ebbline.sources import batches
from ebbline.sources.schemas import PRICE_PAYLOADS
from ebbline.sources.tables import ensure_parallelism
from ebbline.streaming.landing import LandingZone
from ebbline.workspace import stage


def ingest_landing_payloads(
    spark: SparkSession,
    landing: LandingZone,
    output_dir: str,
    buckets: int | None = None,
) -> DataFrame:
    """Parse new responses into the `bars` table and write invalid data to `rejects`.

    The most recently fetched version of a bar takes precedence regardless of arrival order.
    Responses never delete existing bars.
    """
    bars_path = f"{output_dir}/bars"

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        parsed = stage(
            payloads.parse_payloads(ensure_parallelism(responses, "payload_id"))
        )
        batches.write_batch(
            payloads.payload_rejects(parsed), f"{output_dir}/rejects", batch_id
        )
        new_bars = payloads.get_payload_bars(parsed)
        batches.write_bars(
            new_bars,
            bars_path,
            batch_id,
            buckets or batches.choose_bucket_count(responses),
        )

    landing.drain(spark, PRICE_PAYLOADS, output_dir, process_batch)
    precedence = payloads.RECORD_PRECEDENCE
    versions = batches.read_bars(spark, bars_path).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, *precedence
    )
    return get_latest_per_key(versions, BAR_KEY, precedence).drop(
        "fetched_at", "record_no"
    )
