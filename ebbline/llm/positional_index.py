"""Positional inverted index and phrase search, with no Python code running on executors.

Each corpus partition becomes a shard: a Parquet file of postings sorted by term, so that each
posting list is contiguous. Building the index shuffles only the term frequencies.

A phrase matches where the posting lists of its terms intersect, after subtracting each term's
offset in the phrase. A search first intersects the lists of each phrase's two rarest terms. The
other lists, however long, are then read only near the remaining candidate positions.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.frames import join_measured, text_or_empty
from ebbline.operators.sieve import BLOOM_FILTER_CAPACITY, Sieve
from ebbline.operators.skew import MAX_BROADCAST_BYTES, lookup_salted
from ebbline.workspace import stage

# A term is a sequence of digits, letters a-z and non-ASCII characters. Java matches this ten times
# faster than the equivalent negated character class.
_TERM_CHARS = r"a-z0-9\x80-\x{10FFFF}"
TERM_PATTERN = f"[{_TERM_CHARS}]++"

# Sentinel that ends every document. Its posting holds the document's id and, as position, its length.
_END_TERM = ""
_POSTINGS_SCHEMA = (
    "term_key bigint, term string, row bigint, position int, doc_id bigint"
)
_LEXICON_SCHEMA = "term_key bigint, frequency bigint"
# Postings are filtered in zones of 2 ** _ZONE_BITS positions.
_ZONE_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """The `postings` of a corpus, and a `lexicon` with the posting count of each `term_key`.

    Documents are identified by `row`, a surrogate key that is unique even for null or duplicate ids.
    """

    postings: DataFrame
    lexicon: DataFrame

    def documents(self) -> DataFrame:
        """Return the `row`, `doc_id` and `n_words` of every document."""
        is_end = (F.col("term_key") == F.xxhash64(F.lit(_END_TERM))) & (
            F.col("term") == _END_TERM
        )
        n_words = F.col("position").cast("bigint").alias("n_words")
        return self.postings.filter(is_end).select("row", "doc_id", n_words)


def extract_terms(text: Column) -> Column:
    """Tokenize a text into terms, lowercasing ASCII letters only."""
    # `lower` is much faster than `translate`, and equivalent for ASCII text.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0)


def split_at_terms(text: Column) -> Column:
    """Split a text into verbatim terms with trailing separators. The first keeps leading ones too."""
    separator = f"[^A-Z{_TERM_CHARS}]*+"
    return F.regexp_extract_all(
        text, F.lit(rf"\G{separator}[A-Z{_TERM_CHARS}]++{separator}"), 0
    )


def write_index(
    docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> PositionalIndex:
    """Index every term in `docs`, writing new postings and lexicon tables under `path`.

    Each row is a separate document, even with a null or duplicate id. Null and empty texts have no
    terms. Long texts are indexed in full, and need about twelve times their size in memory during
    tokenization. Other columns are ignored, and empty input produces an empty index.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    terms = F.concat(extract_terms(F.col("text")), F.array(F.lit(_END_TERM)))
    postings = rows.select(
        "row", "doc_id", F.posexplode(terms).alias("position", "term")
    ).select(
        F.xxhash64("term").alias("term_key"),
        "term",
        "row",
        "position",
        F.when(F.col("term") == _END_TERM, F.col("doc_id")).alias("doc_id"),
    )
    # A single integer key allows radix sort, which is several times faster than sorting by term.
    postings.sortWithinPartitions("term_key").write.parquet(f"{path}/postings")
    stored_postings = docs.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(
        f"{path}/postings"
    )
    stored_postings.groupBy("term_key").agg(
        F.count("*").alias("frequency")
    ).write.parquet(f"{path}/lexicon")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load an index written by `write_index`. It can be reused across searches."""
    postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
    return PositionalIndex(
        postings, spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon")
    )


def find_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    zones_per_pass: int = BLOOM_FILTER_CAPACITY,
) -> DataFrame:
    """Find all occurrences of `phrases`, which must have a unique integer `phrase_id` and `terms`.

    Returns `phrase_id`, the document's `row`, and the position range [`start`, `stop`). A match
    contains the terms in order, with at most `slop` intervening words in total. Only the shortest
    match is reported for each start. A phrase without terms never matches. `max_broadcast_bytes`
    and `zones_per_pass` affect only the query plan, never the result.
    """
    if slop < 0:
        raise ValueError(f"slop must not be negative, got {slop}")
    adaptive_join = partial(
        join_measured, spread_by="row", max_bytes=max_broadcast_bytes
    )
    shifts = F.explode(F.sequence(F.lit(0), F.lit(slop)))
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("size"),
        F.posexplode("terms").alias("offset", "term"),
    )
    rarest_pairs = stage(_find_rarest_term_pairs(terms, index.lexicon))

    # Overlapping phrases usually share their two rarest terms, so intersect each pair only once.
    seeds = rarest_pairs.select("seed", "term_key", "partner_key", "gap").distinct()
    postings = index.postings.select("term_key", "row", "position")
    distance = F.col("gap") + F.sign("gap").cast("int") * F.col("shift")
    probes = (
        adaptive_join(postings, seeds, "term_key")
        .withColumn("shift", shifts)
        .select(
            "seed",
            "row",
            F.col("position").alias("anchor"),
            (F.col("position") + distance).alias("position"),
            F.col("partner_key").alias("term_key"),
        )
    )
    partner_postings = Sieve(rarest_pairs, "partner_key", reused=False).keep(
        postings, "term_key"
    )
    seed_matches = probes.join(partner_postings, postings.columns, "left_semi").select(
        "seed", "row", "anchor"
    )

    start = F.col("anchor") - F.col("offset") - F.col("shift")
    candidates = stage(
        adaptive_join(
            stage(seed_matches),
            rarest_pairs.select("seed", "phrase_id", "size", "offset"),
            "seed",
        )
        .withColumn("shift", shifts)
        .select(
            "phrase_id",
            "row",
            start.alias("start"),
            (F.col("size") + slop).alias("reach"),
        )
        .filter(F.col("start") >= 0)
        .distinct()
    )
    expected_terms = (
        adaptive_join(candidates.drop("reach"), terms, "phrase_id")
        .withColumn("shift", shifts)
        .filter((F.col("offset") > 0) | (F.col("shift") == 0))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    nearby_postings = _find_nearby_postings(index.postings, candidates, zones_per_pass)
    return _filter_complete_matches(
        expected_terms.join(nearby_postings, ["row", "position", "term"], "left_semi"),
        slop,
    )


def _find_rarest_term_pairs(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each phrase's rarest term, its `offset`, and the `gap` to the second rarest term.

    A single-term phrase pairs the term with itself. Phrases with an unindexed term are dropped.
    """
    keyed_terms = terms.withColumn("term_key", F.xxhash64("term"))
    term_frequencies = lookup_salted(keyed_terms, lexicon, ["term_key"], "phrase_id")
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "term_key", "offset"
    )
    rarest = F.slice(F.sort_array(F.collect_list(sort_key)), 1, 2).alias("rarest")
    first = F.element_at("rarest", 1)
    second = F.element_at("rarest", -1)
    return (
        term_frequencies.groupBy("phrase_id", "size")
        .agg(rarest)
        .filter(first["frequency"] > 0)
        .select(
            "phrase_id",
            "size",
            first["term_key"].alias("term_key"),
            first["offset"].alias("offset"),
            second["term_key"].alias("partner_key"),
            (second["offset"] - first["offset"]).alias("gap"),
        )
        .withColumn("seed", F.xxhash64("term_key", "partner_key", "gap"))
    )


def _find_nearby_postings(
    postings: DataFrame, candidates: DataFrame, zones_per_pass: int
) -> DataFrame:
    """Return all postings within `reach` of a candidate's start, with a few false positives.

    A Bloom filter has limited capacity, so larger sets of zones take several passes, each over its
    own row range. Rows within a shard are consecutive, so Parquet skips shards outside that range.
    """
    bounds = F.col("start"), F.col("start") + F.col("reach") - 1
    zone = F.explode(F.sequence(*(F.shiftright(bound, _ZONE_BITS) for bound in bounds)))
    zones = candidates.select("row", zone.alias("zone"))
    stats = (
        F.approx_count_distinct(F.xxhash64("row", "zone")),
        F.min("row"),
        F.max("row"),
    )
    n_zones, min_row, max_row = zones.agg(*stats).first()
    postings = postings.select("row", "position", "term")
    if min_row is None:
        return postings.limit(0)

    def filter_postings(in_range: Column) -> DataFrame:
        zone_filter = Sieve(zones.filter(in_range), "row", "zone", reused=False)
        return stage(
            zone_filter.keep(
                postings.filter(in_range), "row", F.shiftright("position", _ZONE_BITS)
            )
        )

    width = (max_row - min_row) // ceil(n_zones / zones_per_pass) + 1
    row_ranges = (
        F.col("row").between(low, low + width - 1)
        for low in range(min_row, max_row + 1, width)
    )
    return reduce(DataFrame.union, map(filter_postings, row_ranges))


def _filter_complete_matches(matched_terms: DataFrame, slop: int) -> DataFrame:
    """Keep the candidates whose terms all matched, with non-decreasing shifts."""

    def advance_match(state: Column, term: Column) -> Column:
        is_next = (term["offset"] == state["terms"]) & (term["shift"] >= state["shift"])
        next_state = F.struct(
            (state["terms"] + 1).alias("terms"), term["shift"].alias("shift")
        )
        return F.when(is_next, next_state).otherwise(state)

    if slop:
        sorted_terms = F.sort_array(F.collect_list(F.struct("offset", "shift")))
        initial_state = F.struct(F.lit(0).alias("terms"), F.lit(0).alias("shift"))
        match = F.aggregate(sorted_terms, initial_state, advance_match)
    else:
        match = F.struct(F.count("*").alias("terms"), F.lit(0).alias("shift"))
    stop = F.col("start") + F.col("size") + F.col("match.shift")
    return (
        matched_terms.groupBy("phrase_id", "size", "row", "start")
        .agg(match.alias("match"))
        .filter(F.col("match.terms") == F.col("size"))
        .select("phrase_id", "row", "start", stop.alias("stop"))
    )
