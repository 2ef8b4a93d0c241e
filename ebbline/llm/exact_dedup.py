"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

The first scan stores only the length and prefix hash of each document. Documents with a unique
length are ruled out, then those whose prefix is unique for their length. The second scan hashes the
full text only for the remaining candidate groups. It selects them with a `Sieve` filter, so this
step shuffles no text. Everything runs in the JVM.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.names import unique_column_name
from ebbline.llm.frames import text_or_empty
from ebbline.operators.sieve import Sieve
from ebbline.operators.skew import with_group_totals
from ebbline.workspace import stage

PREFIX_CHARS = 256
_KEEP_AGGREGATES = {"largest": (F.max, F.max_by), "smallest": (F.min, F.min_by)}


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["largest", "smallest"] = "largest",
    prefix_chars: int = PREFIX_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with the text dropped and `keep_id`, `group_size` and `kept` added.

    Texts are compared byte for byte, with null treated as empty. `keep_id` is the largest or
    smallest id among equal texts, and `kept` indicates whether the row has that id. Duplicate rows
    count towards `group_size` and get the same result. A row with a null id is kept only if its
    group has no non-null id. Input columns named like the three output columns are replaced. Empty
    input returns empty output. Even very long texts are hashed in full if their length and prefix
    do not rule out a duplicate.
    """
    keep_agg, _ = _KEEP_AGGREGATES[keep]
    docs = docs.drop("keep_id", "group_size", "kept")
    digest_col = unique_column_name(docs, "digest")
    blocking_key = _length_and_prefix_hash(text_col, prefix_chars)
    flagged_df = _find_candidate_groups(docs, blocking_key).flag(
        docs, digest_col, *blocking_key
    )
    hashed_df = flagged_df.withColumn(
        digest_col, F.when(F.col(digest_col), _full_hash(text_col))
    )
    staged_df = stage(hashed_df.drop(text_col))

    singleton_cols = {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("bigint")}
    unique_df = staged_df.filter(F.col(digest_col).isNull()).withColumns(singleton_cols)
    group_aggs = {
        "keep_id": (keep_agg(id_col), keep_agg),
        "group_size": (F.count("*"), F.sum),
    }
    grouped_df = with_group_totals(
        staged_df.filter(F.col(digest_col).isNotNull()),
        [digest_col],
        id_col,
        group_aggs,
    )
    is_kept = F.col(id_col).eqNullSafe(F.col("keep_id"))
    return (
        unique_df.unionByName(grouped_df).drop(digest_col).withColumn("kept", is_kept)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["largest", "smallest"] = "largest",
    prefix_chars: int = PREFIX_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged row per distinct text: the row that `mark_exact_duplicates` keeps.

    Rows with the same id and text are reduced to one. Only candidate groups are shuffled, after
    map-side aggregation to one row per text. Null, empty and very long texts are handled as in
    `mark_exact_duplicates`. Empty input returns empty output.
    """
    _, keep_by_agg = _KEEP_AGGREGATES[keep]
    blocking_key = _length_and_prefix_hash(text_col, prefix_chars)
    candidates_df, unique_df = _find_candidate_groups(docs, blocking_key).split(
        docs, *blocking_key
    )
    has_id = F.col(id_col).isNotNull()
    sort_key = F.struct(has_id if keep == "largest" else ~has_id, id_col)
    deduplicated_df = candidates_df.groupBy(_full_hash(text_col).alias("digest")).agg(
        keep_by_agg(F.struct("*"), sort_key).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _length_and_prefix_hash(text_col: str, prefix_chars: int) -> tuple[Column, Column]:
    text = text_or_empty(text_col)
    return F.octet_length(text), F.xxhash64(F.substring(text, 1, prefix_chars))


def _full_hash(text_col: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def _find_candidate_groups(
    docs: DataFrame, blocking_key: tuple[Column, Column]
) -> Sieve:
    """Build a filter on the (length, prefix hash) pairs shared by multiple documents."""
    keys_df = stage(docs.select(*blocking_key).toDF("length", "prefix"))
    same_length_df, _ = Sieve(_find_duplicate_keys(keys_df, "length"), "length").split(
        keys_df, "length"
    )
    return Sieve(
        _find_duplicate_keys(same_length_df, "length", "prefix"), "length", "prefix"
    )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1)
