"""Build the revision history of each bar, with a validity interval per version (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    FEED_PRECEDENCE,
    get_valid_records,
)
from ebbline.workspace import materialize, stage

# A bar with more records than this is a hot key and is split across several tasks.
MAX_TASK_ROWS = 100_000

_REVISION_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS, "version", "valid_from", "valid_to")


def build_revision_history(
    feed: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return one row per `version` of each bar, valid from its fetch time until the next version's.

    A record starts a new version if its values differ from the previous record's. Unlike the
    current bar, versions cannot be computed with an aggregate, so hot keys (constantly polled bars)
    take a separate path that distributes their records across many tasks.
    """
    records = get_valid_records(feed)
    key_columns = list(BAR_KEY)
    # Counting by ticker first is cheap and leaves few bars to count individually.
    hot_keys = _find_hot_keys(feed, ["ticker"], max_task_rows)
    if not hot_keys.isEmpty():
        hot_keys = _find_hot_keys(
            records.join(hot_keys, "ticker", "left_semi"), key_columns, max_task_rows
        )
    if hot_keys.isEmpty():
        return _detect_versions(records, key_columns).select(*_REVISION_COLUMNS)
    regular_versions = _detect_versions(
        records.join(hot_keys, key_columns, "left_anti"), key_columns
    )
    hot_key_versions = _detect_versions_by_slice(
        records.distinct().join(hot_keys, key_columns, "left_semi")
    )
    return regular_versions.select(*_REVISION_COLUMNS).unionByName(
        hot_key_versions.select(*_REVISION_COLUMNS)
    )


def _find_hot_keys(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Return keys with over `max_rows` rows, staged so Spark sees they are cheap to broadcast."""
    return stage(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )


def _detect_versions(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*FEED_PRECEDENCE)
    values = F.struct(*BAR_VALUE_COLUMNS)
    version_columns = {
        "version": F.row_number().over(window).cast("bigint"),
        "valid_from": F.col("fetched_at"),
        "valid_to": F.lead("fetched_at").over(window),
    }
    return (
        records.withColumn("differs", ~values.eqNullSafe(F.lag(values).over(window)))
        .filter("differs")
        .withColumns(version_columns)
    )


def _detect_versions_by_slice(records: DataFrame) -> DataFrame:
    """Detect versions per range partition (slice), then reconcile them across slice boundaries."""
    partitioned = records.repartitionByRange(*BAR_KEY, *FEED_PRECEDENCE)
    slice_key = [*BAR_KEY, "slice"]
    slice_versions = materialize(
        _detect_versions(
            partitioned.withColumn("slice", F.spark_partition_id()), slice_key
        )
    )

    is_first = F.col("version") == 1
    is_last = F.col("valid_to").isNull()
    version_struct = F.struct(
        F.struct(*BAR_VALUE_COLUMNS).alias("values"),
        "version",
        "valid_from",
        "valid_to",
    )
    slice_window = Window.partitionBy(*BAR_KEY).orderBy("slice")
    earlier_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    later_slices = slice_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A slice's first version is a duplicate if it matches the previous slice's last version.
    continues_previous = F.col("first.values").eqNullSafe(
        F.lag("last.values").over(slice_window)
    )
    duplicate_count = F.col("continues").cast("bigint")
    prior_version_count = F.coalesce(
        F.sum(F.col("last.version") - duplicate_count).over(earlier_slices), F.lit(0)
    )
    first_change_at = F.when(F.col("continues"), F.col("first.valid_to")).otherwise(
        F.col("first.valid_from")
    )
    boundaries = stage(
        slice_versions.filter(is_first | is_last)
        .groupBy(*slice_key)
        .agg(
            F.min_by(version_struct, "version").alias("first"),
            F.max_by(version_struct, "version").alias("last"),
        )
        .withColumn("continues", continues_previous)
        .select(
            *slice_key,
            "continues",
            (prior_version_count - duplicate_count).alias("shift"),
            F.last(first_change_at, ignorenulls=True)
            .over(later_slices)
            .alias("next_change"),
        )
    )
    adjusted_columns = {
        "version": F.col("version") + F.col("shift"),
        "valid_to": F.coalesce("valid_to", "next_change"),
    }
    return (
        slice_versions.join(boundaries, slice_key)
        .filter(~(is_first & F.col("continues")))
        .withColumns(adjusted_columns)
    )
