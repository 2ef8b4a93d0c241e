"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.operators.sieve import Sieve
from ebbline.operators.skew import join_salted, measure_size_bytes
from ebbline.workspace import create_scratch_dir, stage

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet options for already-compressed rows of about 1 MB each.
_BLOB_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing null with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def select_text_rows(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id` as a long and `text` as UTF-8 bytes, followed by `extra_cols`."""
    doc_id = F.col(id_col).cast("bigint").alias("doc_id")
    return docs.select(
        doc_id, text_or_empty(text_col).cast("binary").alias("text"), *extra_cols
    )


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending `sorted_values` that are less than `value`, using binary search."""
    constants = array_literal(sorted_values, "bigint")
    steps = array_literal(
        (1 << bit for bit in reversed(range(len(sorted_values).bit_length()))), "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(constants, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def write_blobs(df: DataFrame, path: str) -> DataFrame:
    """Write large, already-compressed rows to a new Parquet table and read it back."""
    df.write.options(**_BLOB_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_blobs(df: DataFrame) -> DataFrame:
    """Materialise large, compressed rows like `stage`, then clean up their shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return write_blobs(df, f"{create_scratch_dir(df.sparkSession, 'stage')}/rows")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends instead of at garbage collection.

    The setting is session-wide, so it also applies to queries that other threads start meanwhile.
    Results are unaffected: at worst, re-evaluating such a DataFrame recomputes a shuffle.
    """
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def join_measured(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, max_bytes: int
) -> DataFrame:
    """Inner join `rows` with a `table` of numbers and strings, choosing the strategy by size.

    `table` is staged and measured first, and broadcast if it is at most `max_bytes`. Otherwise,
    `rows` is pre-filtered on the join key with a `Sieve` and a salted join is used.
    """
    table = stage(table)
    if measure_size_bytes(table) <= max_bytes:
        return rows.join(F.broadcast(table), key)
    return join_salted(Sieve(table, key).keep(rows, key), table, [key], spread_by)
