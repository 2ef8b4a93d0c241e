"""Deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest values in the `precedence` columns.

    This uses an aggregate rather than a window, so partial aggregation reduces each key to one row
    per task before the shuffle, however many versions or duplicates it has. Select only the columns
    you need first: Spark cannot prune them out of the aggregate.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *value_columns)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)
