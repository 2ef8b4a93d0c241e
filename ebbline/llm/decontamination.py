"""Detect benchmark contamination in a corpus by phrase search on its positional index.

Each benchmark item is split into sliding windows of consecutive words (n-grams). Windows are
deduplicated across items, so each is searched once. The index is independent of the benchmark, so
checking a new one only requires a search. No Python code runs on executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.frames import join_measured, text_or_empty
from ebbline.llm.positional_index import (
    PositionalIndex,
    find_phrases,
    split_at_terms,
    extract_terms,
)
from ebbline.operators.sieve import Sieve
from ebbline.operators.skew import MAX_BROADCAST_BYTES, lookup_salted
from ebbline.workspace import stage

WINDOW_WORDS = 10


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Report which words of each indexed document fall within a match of a benchmark window.

    The output has `doc_id`, `n_words`, the matched word count `n_hit`, the merged `spans` (word
    positions, `start` inclusive and `stop` exclusive), and the matching `item_ids` as sorted
    strings. A match may contain up to `slop` inserted words, which also count as matched.

    An item shorter than `window_words` forms one window, and an empty or null item forms none.
    Items and documents are never truncated. Duplicate item IDs are listed once, and an item with a
    null ID still matches but is not listed. Documents with null or duplicate IDs each get their own
    row. Other columns are ignored. An empty benchmark gives no matches, and an empty index gives no
    rows.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    windows = stage(_distinct_windows(benchmark, window_words, id_col, text_col))
    matches = stage(
        find_phrases(index, windows, slop, max_broadcast_bytes=max_broadcast_bytes)
    )

    phrase_items = windows.select("phrase_id", F.explode("item_ids").alias("item_id"))
    matched_phrases = matches.select("row", "phrase_id").distinct()
    items_by_doc = (
        join_measured(
            matched_phrases, phrase_items, "phrase_id", "row", max_broadcast_bytes
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = _merge_spans(matches).join(items_by_doc, "row", "left")
    return (
        index.documents()
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )
    )


def extract_clean_passages(
    docs: DataFrame,
    report: DataFrame,
    *,
    min_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the passages left after removing the `compute_contamination` spans from `docs`.

    The output has `doc_id`, the position `start` of the passage's first word, and its original
    `text`. Each passage gets its own row, because concatenating two could create a new matching
    window. Passages left with fewer than `min_words` words by a removal are dropped. Only texts
    that may contain matches are shuffled.

    A document with no matches yields one passage, even if it is empty, and null text is treated as
    empty. Long documents are split like any other. Duplicate rows each yield their passages, but
    rows with the same ID, including null, share their spans. Other columns are ignored, and empty
    input gives empty output.
    """
    if min_words < 1:
        raise ValueError(f"a passage needs at least one word, got {min_words}")
    doc_id = F.col(id_col).cast("bigint").alias("doc_id")
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_docs = docs.select(
        F.struct(doc_id).alias("row"), text_or_empty(text_col).alias("text")
    )
    spans = stage(
        _merge_spans(report.select(F.struct("doc_id").alias("row"), F.inline("spans")))
    )
    candidate_docs, clean_docs = Sieve(spans, "row").split(keyed_docs, "row")
    full_passage = F.array(F.struct(F.lit(0).alias("start"), "text"))
    split_passages = _split_around_spans(F.col("text"), F.col("spans"), min_words)
    passages = F.when(F.col("spans").isNull(), full_passage).otherwise(split_passages)
    return (
        lookup_salted(stage(candidate_docs), spans, ["row"], "text")
        .select("row.doc_id", F.inline(passages))
        .union(clean_docs.select("row.doc_id", F.inline(full_passage)))
    )


def _split_around_spans(text: Column, spans: Column, min_words: int) -> Column:
    """Return the `start` and `text` of the passages before, between and after sorted `spans`."""

    def build_passages(words: Column) -> Column:
        def slice_passage(start: Column, stop: Column) -> Column:
            n_words = F.least(stop, F.size(words)) - start
            passage_text = F.array_join(F.slice(words, start + 1, n_words), "").alias(
                "text"
            )
            return F.when(
                n_words >= min_words, F.struct(start.alias("start"), passage_text)
            )

        starts = F.array_prepend(spans["stop"], 0).cast("array<int>")
        stops = F.array_append(spans["start"], F.size(words)).cast("array<int>")
        return F.array_compact(F.zip_with(starts, stops, slice_passage))

    # Bind the words to a lambda variable so Spark splits the text once, not once per passage.
    return F.transform(F.array(split_at_terms(text)), build_passages)[0]


def _distinct_windows(
    benchmark: DataFrame, size: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct window's `terms`, the `item_ids` containing it, and a `phrase_id`."""
    items = benchmark.select(
        F.col(id_col).cast("string").alias("item_id"),
        extract_terms(text_or_empty(text_col)).alias("words"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("first", F.explode(starts))
        .groupBy(F.slice("words", "first", size).alias("terms"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into per-document `spans` with word count `n_hit`."""
    doc_window = Window.partitionBy("row").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("row")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )
