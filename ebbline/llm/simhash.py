"""Near-duplicate text detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.names import unique_column_name
from ebbline.llm.frames import select_text_rows
from ebbline.llm.hamming_trie import MAX_SUBTRIE, find_spanning_edges
from ebbline.operators.components import connected_components
from ebbline.operators.sieve import Sieve
from ebbline.operators.skew import lookup_salted, with_group_totals
from ebbline.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
# Process shingles in chunks of this size so the 16-bit counters cannot overflow.
_SHINGLES_PER_CHUNK = 1 << 15


def compute_fingerprints(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for every row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the XXH64 hashes of the word shingles, including duplicates. A text shorter
    than `shingle_words` is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_text_rows(docs, id_col, text_col).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtrie: int = MAX_SUBTRIE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `group_size` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Texts with no words are linked like any others.
    Duplicate rows count towards `group_size`. Rows with a null id are linked too, but
    `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns an empty DataFrame.

    Null text is treated as empty, and long texts are hashed without truncation. Only distinct
    fingerprints are inserted into the trie, so exact duplicates add no search cost.
    """
    fingerprints = stage(
        compute_fingerprints(
            docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col
        )
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance, max_subtrie)
    duplicate_clusters = stage(clusters.filter(F.col("linked") | (F.col("copies") > 1)))
    aggregations = {
        "component_id": (F.min("first_id"), F.min),
        "group_size": (F.sum("copies"), F.sum),
    }
    groups = with_group_totals(duplicate_clusters, ["component"], "code", aggregations)
    groups = groups.select(F.col("code").alias("fingerprint"), *aggregations)
    return lookup_salted(fingerprints, groups, ["fingerprint"], "doc_id").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose id is a `component_id` in `find_near_duplicate_groups`, unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id cannot be distinguished,
    so all are kept. A `Sieve` prefilter lets nearly all retained documents skip the shuffle. Null,
    empty and long texts are handled as in `find_near_duplicate_groups`, and empty input returns an
    empty DataFrame.
    """
    fingerprints = stage(
        compute_fingerprints(
            docs, shingle_words=shingle_words, id_col=id_col, text_col=text_col
        )
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance, MAX_SUBTRIE)
    canonical_ids = clusters.groupBy("component").agg(F.min("first_id").alias("doc_id"))
    # Match rows to canonical ids by id, not fingerprint, so a large group is not a hot key.
    tagged_ids = fingerprints.select("doc_id", F.lit(False).alias("as_name")).union(
        canonical_ids.select("doc_id", F.lit(True))
    )
    id_stats = tagged_ids.groupBy("doc_id").agg(
        F.bool_or("as_name").alias("stays"),
        F.count_if(~F.col("as_name")).alias("n_rows"),
    )
    duplicate_ids = stage(id_stats.filter(~F.col("stays") | (F.col("n_rows") > 1)))
    doc_id = F.col(id_col).cast("bigint")
    temp_col = unique_column_name(docs, "loser")
    flagged = Sieve(duplicate_ids, "doc_id").flag(docs, temp_col, doc_id)
    is_candidate = F.col(temp_col) & doc_id.isNotNull()
    candidates, passthrough = (
        flagged.filter(condition).drop(temp_col)
        for condition in (is_candidate, ~is_candidate)
    )
    ids_to_drop = duplicate_ids.filter(~F.col("stays")).select(
        F.col("doc_id").alias(temp_col)
    )
    retained = candidates.join(ids_to_drop, doc_id == F.col(temp_col), "left_anti")
    return passthrough.union(retained.dropDuplicates([id_col, text_col]))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_subtrie: int
) -> DataFrame:
    """Return `code`, `first_id`, `copies`, `component` and `linked` per distinct fingerprint."""
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    distinct_codes = stage(
        fingerprints.groupBy(F.col("fingerprint").alias("code")).agg(*aggregations)
    )
    components = connected_components(
        find_spanning_edges(distinct_codes, max_distance, max_subtrie)
    )
    return distinct_codes.join(
        components.withColumnRenamed("node", "code"), "code", "left"
    ).withColumns(
        {
            "linked": F.isnotnull("component"),
            "component": F.coalesce("component", "code"),
        }
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        )
        fingerprints = np.frombuffer(digests, np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_weights = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_CHUNK
    ):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return np.packbits(bit_weights > 0).tobytes()
