"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
