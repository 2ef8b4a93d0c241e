"""Collocation mining: find phrases whose parts occur together far more often than apart.

Splitting a phrase with count `a` into parts with counts `l` and `r` gives the symmetric conditional
probability `a * a / (l * r)`. A phrase's score is the minimum over its splits. Both parts are at
least as frequent as the phrase, so the frequent-phrase table contains every required count.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.phrase_counts import MIN_COUNT, count_phrases
from ebbline.operators.skew import lookup_salted
from ebbline.workspace import stage

DEFAULT_TOP_K = 2000
NESTED_PERCENT = 50
SCORE_SCALE = 1_000_000

# Each top-k round reduces the rows in a bucket by this factor.
_REDUCTION_FACTOR = 50


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
    top: int = DEFAULT_TOP_K,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Count the phrases in `docs` with `count_phrases` and rank them with `rank_collocations`.

    A null language becomes 'und'. Null and empty texts contribute no words, long texts are not
    truncated, and rows are not deduplicated. Other columns are ignored, and empty input gives empty
    output.
    """
    counts = count_phrases(
        docs, min_count=min_count, text_col=text_col, lang_col=lang_col
    )
    return rank_collocations(counts, nested_percent=nested_percent, top=top)


def rank_collocations(
    counts: DataFrame, *, nested_percent: int = NESTED_PERCENT, top: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `top` multi-word phrases per language from the output of `count_phrases`.

    The output has `lang`, a 1-based `rank`, `phrase`, its count `a`, the part counts `l` and `r` at
    its lowest-scoring split, the language's total word count `n`, and that split's `score` in
    millionths, floored using exact arithmetic. If splits tie, the first is used. A phrase is
    dropped if a longer phrase contains it and has at least `nested_percent` of its count. Score
    ties are broken by descending count, then by UTF-8 byte order.
    """
    if top < 1:
        raise ValueError(f"top must be at least 1, got {top}")
    candidates = counts.filter(F.col("n_words") > 1).withColumnRenamed("count", "a")
    scored = stage(
        _find_weakest_splits(
            stage(_drop_nested_phrases(candidates, nested_percent)), counts
        )
    )
    totals = counts.filter(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    ranked = _rank_top_k(scored, top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _take_words(num_words: Column) -> Column:
    """Take `num_words` words from the start of the phrase, or from the end if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    nested_bigram = F.explode(F.array(_take_words(F.lit(2)), _take_words(F.lit(-2))))
    max_trigram_counts = (
        candidates.filter(F.col("n_words") == 3)
        .select("lang", nested_bigram.alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    is_nested = 100 * _to_decimal("longer") >= nested_percent * _to_decimal("a")
    is_standalone = F.col("longer").isNull() | ~is_nested
    return (
        candidates.join(max_trigram_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    n_words = F.col("n_words")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    part_counts = counts.filter(n_words.between(1, 2)).select("lang", "phrase", "count")

    def with_part_count(df: DataFrame, count_col: str, part: Column) -> DataFrame:
        lookup = part_counts.toDF("lang", "part", count_col)
        join_keys = ["lang", "part"]
        return lookup_salted(
            df.withColumn("part", part), lookup, join_keys, "phrase"
        ).drop("part")

    splits = stage(with_part_count(splits, "l", _take_words(split_pos)))
    splits = with_part_count(splits, "r", _take_words(split_pos - n_words))
    phrase_count, left_count, right_count = map(_to_decimal, "alr")
    score = F.call_function(
        "div", SCORE_SCALE * phrase_count * phrase_count, left_count * right_count
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("*", "weakest.*")
        .drop("weakest")
    )


def _to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def _rank_top_k(scored: DataFrame, top: int) -> DataFrame:
    """Rank the top rows per language in salted rounds, so window partitions stay bounded in size."""
    (num_buckets,) = (
        scored.groupBy("lang").count().agg(F.ceil(F.max("count") / top)).first()
    )
    while True:
        num_buckets = ceil((num_buckets or 1) / _REDUCTION_FACTOR)
        phrase_hash = F.xxhash64("phrase", F.lit(num_buckets))
        bucket_window = Window.partitionBy(
            "lang", F.pmod(phrase_hash, F.lit(num_buckets))
        )
        rank = F.row_number().over(
            bucket_window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("bigint")).filter(
            F.col("rank") <= top
        )
        if num_buckets == 1:
            return scored
