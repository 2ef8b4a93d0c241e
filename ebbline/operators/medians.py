"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.skew import join_skewed
from ebbline.sources.tables import enough_partitions
from ebbline.workspace import stage

MAX_GROUP_VALUES = 100_000
_HISTOGRAM_BUCKETS = 1024
# Only ranges with an infinite bound fail to converge within this limit. Their median is still exact.
_MAX_PASSES = 12


def with_median_input(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    max_group_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Add a low-cardinality column with the same exact median per group as `value`.

    Spark's exact `median` collects a group's distinct values in one task. Clamping values to a
    range that contains the middle values preserves the median, so for each large group this
    iteratively narrows such a range using histograms until it holds at most `max_group_values`
    values. Every pass scans `frame`, so it should be materialized. The keys must not be null.
    """
    keys, value_col = list(keys), F.col(value)
    non_null_df = frame.filter(value_col.isNotNull())
    row_struct = F.struct(*frame.columns)
    needs_narrowing = (F.col("_inside") > max_group_values) & (
        F.col("_low") < F.col("_high")
    )
    group_bounds = non_null_df.groupBy(*keys).agg(
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.count("*").alias("_inside"),
    )
    ranges = stage(group_bounds.filter(needs_narrowing))
    if ranges.isEmpty():
        return frame.withColumn(name, value_col)
    # Each task shuffles a partial histogram per group, including underflow and overflow buckets.
    max_rows_per_group = non_null_df.rdd.getNumPartitions() * (_HISTOGRAM_BUCKETS + 2)
    (shuffle_rows,) = ranges.agg(
        F.sum(F.least("_inside", F.lit(max_rows_per_group)))
    ).first()
    for _ in range(_MAX_PASSES):
        joined = join_skewed(
            non_null_df, ranges.filter(needs_narrowing), keys, row_struct
        )
        with enough_partitions(frame, shuffle_rows):
            ranges = stage(
                ranges.filter(~needs_narrowing).unionByName(
                    _narrow_median_range(joined, keys, value)
                )
            )
        if ranges.filter(needs_narrowing).isEmpty():
            break
    clamped = F.when(value_col.isNotNull(), F.least(F.greatest(value, "_low"), "_high"))
    joined = join_skewed(frame, ranges, keys, row_struct, "left")
    return joined.select(*frame.columns, clamped.alias(name))


def _narrow_median_range(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Narrow each group's range to the histogram bucket that contains the middle values."""
    window = Window.partitionBy(*keys)
    total_rows = F.sum("rows").over(window)
    cumulative_rows = F.sum("rows").over(window.orderBy("bucket"))
    is_median_bucket = (cumulative_rows * 2 >= total_rows) & (
        (cumulative_rows - F.col("rows")) * 2 <= total_rows
    )
    # If the middle values span two buckets, they are the lower one's max and the upper one's min.
    spans_two_buckets = F.count("*") == 2
    return (
        df.groupBy(
            *keys,
            F.width_bucket(value, "_low", "_high", _HISTOGRAM_BUCKETS).alias("bucket"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .withColumn("holds_middle", is_median_bucket)
        .filter("holds_middle")
        .groupBy(*keys)
        .agg(
            F.when(spans_two_buckets, F.min("most"))
            .otherwise(F.min("least"))
            .alias("_low"),
            F.when(spans_two_buckets, F.max("least"))
            .otherwise(F.max("most"))
            .alias("_high"),
            F.when(spans_two_buckets, 0).otherwise(F.sum("rows")).alias("_inside"),
        )
    )
