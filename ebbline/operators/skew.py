"""Joins and aggregations for skewed data, where one key may hold a large share of all rows.

Spark skips its own skew handling when it would add a shuffle, and it cannot split a window
partition. These helpers salt hot keys regardless of the surrounding query plan.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.names import unique_column_name

MAX_BROADCAST_BYTES = 64 << 20


def _add_salt(df: DataFrame, spread_by: Column | str) -> tuple[DataFrame, str]:
    """Add a salt column with as many possible values as there are shuffle partitions.

    The salt is a deterministic hash of `spread_by`, so a retried task partitions rows identically.
    """
    salt_column = unique_column_name(df, "salt")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(salt_column, F.pmod(F.xxhash64(spread_by), F.lit(num_salts))),
        salt_column,
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    totals: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    `totals` maps each new column to an aggregate expression and the function that merges its
    partial results. Groups are salted by the `spread_by` column. The keys must not be null.
    """
    salted_df, salt_column = _add_salt(df, spread_by)
    partial_aggs = [aggregate.alias(name) for name, (aggregate, _) in totals.items()]
    group_window = Window.partitionBy(*keys)
    merged_aggs = {
        name: merge(name).over(group_window) for name, (_, merge) in totals.items()
    }
    totals_df = (
        salted_df.groupBy(*keys, salt_column)
        .agg(*partial_aggs)
        .withColumns(merged_aggs)
    )
    return salted_df.join(totals_df, [*keys, salt_column]).drop(salt_column)


def lookup_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, salting the join keys by `spread_by`."""
    return join_salted(df, lookup_df, keys, spread_by, "left")


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of `left_df` by `spread_by`.

    Each `right_df` row is replicated only for the salts that occur with its key, so `left_df` is
    read twice.
    """
    salted_df, salt_column = _add_salt(left_df, spread_by)
    replicated_df = (
        salted_df.select(*keys, salt_column).distinct().join(right_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, salt_column], how).drop(salt_column)


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a materialized `right_df` if it fits `MAX_BROADCAST_BYTES`; otherwise salt."""
    if measure_size_bytes(right_df) <= MAX_BROADCAST_BYTES:
        return left_df.join(F.broadcast(right_df), list(keys), how)
    return join_salted(left_df, right_df, keys, spread_by, how)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings and numeric arrays."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    element_count = sum(
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in array_columns
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", *string_columns))
        + 8 * element_count
        + 16 * len(df.columns)
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
