"""Detect licences by matching digests of canonicalised text.

Canonicalisation normalises case and spelling variants and removes punctuation, whitespace, line
breaks, list markers and copyright notices, broadly following the SPDX matching guidelines. The
result's SHA-256 is the join key against known licence texts. An entire known text must match a
document, a paragraph, a line, or a run of lines starting with a known prefix, so a sentence that
only mentions a licence does not match. All processing runs in the JVM.

The end of a copyright notice can depend on line breaks. Texts containing one are therefore also
hashed with their notices retained, so a verbatim copy matches regardless of line wrapping.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.llm.frames import text_or_empty
from ebbline.llm.license_texts import iter_standard_texts
from ebbline.operators.skew import lookup_salted
from ebbline.workspace import stage

MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a notice to the end of its line or sentence, ignoring full stops after initials and titles.
_COPYRIGHT_NOTICE = (
    r"(?md)(?i:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
    r".*?(?:\.(?<!\b[A-Z]\.|\bDr\.|\bSt\.)(?=[ \t]++\p{Lu})|$)"
    r"(?i:\W{0,16}+all rights reserved\.?)?"
)
# Match list markers anywhere in a line. Version numbers can look like markers and are preserved.
_LIST_MARKER = (
    r"(version\W++\d)|(?<=[\s#*/;>-])\(?+(?:\d\d?+|[ivx]{2,4}+|[a-z])[.)](?=\s|\z)"
)

# Known texts with at least _MIN_RUN canonical characters are also searched for by prefix within
# documents. A bitmap of prefix hashes filters out nearly all lines before the join.
_MIN_RUN = 160
_OPENING = 24
_OPENING_FLAGS = 1 << 14


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` for the built-in licences, headers and notices."""
    license_ids, texts = zip(*iter_standard_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read `license_id` and `text` from files named by licence, such as `Apache-2.0.txt`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(directory, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def scan_licenses(
    docs: DataFrame,
    licenses_df: DataFrame,
    *,
    max_broadcast_digests: int = MAX_BROADCAST_DIGESTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document against the known texts in `licenses_df` (`license_id`, `text`).

    Returns `doc_id`, `canonical_sha256`, `document_license` (the licence matching the entire
    document, or null) and `licenses` (all licences matching all or part of it, sorted). If several
    known texts share a canonical form, all are listed and `document_license` is the smallest id.

    Null or empty text matches nothing, and long text is not truncated. Null ids are retained, and
    rows are deduplicated by id and canonical form. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """

    def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if lookup_df.count() <= max_broadcast_digests:
            return df.join(F.broadcast(lookup_df), join_key, "left")
        return lookup_salted(df, lookup_df, [join_key], "doc_id")

    digests_df, prefixes_df = _build_lookup_tables(licenses_df)
    texts_df = docs.select(F.col(id_col).cast("bigint"), text_or_empty(text_col)).toDF(
        "doc_id", "text"
    )
    passages_df = join_lookup(
        _extract_candidate_passages(_with_canonical_forms(texts_df), prefixes_df),
        prefixes_df,
        "opening",
    )
    hashed_df = passages_df.withColumn("length", F.explode_outer("lengths")).select(
        "doc_id",
        "whole",
        "is_whole",
        F.coalesce("digest", _digest(F.left("run", "length")), F.lit("")).alias(
            "digest"
        ),
    )
    joined_df = join_lookup(hashed_df, digests_df, "digest")
    findings_df = joined_df.filter(F.col("is_whole") | F.col("license_ids").isNotNull())
    findings_df = findings_df.withColumn("license_id", F.explode_outer("license_ids"))
    return findings_df.groupBy("doc_id", F.col("whole").alias("canonical_sha256")).agg(
        F.min(F.when(F.col("is_whole"), F.col("license_id"))).alias("document_license"),
        F.sort_array(F.collect_set("license_id")).alias("licenses"),
    )


def _build_lookup_tables(licenses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build lookups of `license_ids` by `digest` and of text `lengths` by prefix (`opening`)."""
    canonical_df = _with_canonical_forms(
        licenses_df.select("license_id", text_or_empty("text").alias("text"))
    )
    canonical_df = canonical_df.select(
        "license_id", F.explode(F.array("lines", "verbatim")).alias("form")
    )
    canonical_df = stage(
        canonical_df.withColumn("form", F.replace("form", F.lit("\n")))
    ).filter("form != ''")
    by_digest = canonical_df.groupBy(_digest(F.col("form")).alias("digest"))
    long_texts_df = canonical_df.filter(F.length("form") >= _MIN_RUN)
    by_prefix = long_texts_df.groupBy(F.substring("form", 1, _OPENING).alias("opening"))
    return (
        stage(by_digest.agg(F.collect_set("license_id").alias("license_ids"))),
        stage(by_prefix.agg(F.collect_set(F.length("form")).alias("lengths"))),
    )


def _extract_candidate_passages(
    canonical_df: DataFrame, prefixes_df: DataFrame
) -> DataFrame:
    """Explode documents into candidates with a `digest`, or a `run` and its prefix (`opening`)."""

    def hash_prefix(prefix: Column) -> Column:
        return F.pmod(F.hash(prefix), F.lit(_OPENING_FLAGS))

    agg_exprs = F.collect_set(hash_prefix(F.col("opening"))), F.max(
        F.array_max("lengths")
    )
    prefix_hashes, max_length = prefixes_df.agg(*agg_exprs).first()
    prefix_hashes, run_limit = set(prefix_hashes), F.lit(max_length or 0)
    bitmap = array_literal(
        (bit in prefix_hashes for bit in range(_OPENING_FLAGS)), "boolean"
    )

    def extract_runs(col_name: str) -> Column:
        prefixes = F.regexp_extract_all(
            col_name, F.lit(rf"\n(?=((?:.\n*+){{{_OPENING}}}+))")
        )
        start_lines = F.transform(
            prefixes,
            lambda prefix, i: F.when(
                bitmap[hash_prefix(F.replace(prefix, F.lit("\n")))], i + 1
            ),
        )

        def slice_runs(lines: Column) -> Column:
            return F.transform(
                F.array_compact(start_lines),
                lambda start: F.left(
                    F.array_join(F.slice(lines, start, run_limit), ""), run_limit
                ),
            )

        # Bind the lines to a lambda variable so Spark splits the text once, not once per run.
        lines = F.array_remove(F.split(col_name, "\n"), "")
        return F.coalesce(F.transform(F.array(lines), slice_runs)[0], F.array())

    paragraphs = F.split("lines", "\n\n")
    paragraph_candidates = F.when(F.size(paragraphs) > 1, paragraphs).otherwise(
        F.array()
    )
    passages_by_kind = F.create_map(
        *(F.lit("whole"), F.array_compact(F.array("lines", "verbatim"))),
        *(
            F.lit("part"),
            F.array_remove(F.concat(paragraph_candidates, F.split("lines", "\n")), ""),
        ),
        *(F.lit("run"), F.concat(extract_runs("lines"), extract_runs("verbatim"))),
    )
    is_run = F.col("kind") == "run"
    text = F.col("text")
    return (
        canonical_df.withColumn("whole", _digest(F.col("lines")))
        .select("doc_id", "whole", F.explode(passages_by_kind).alias("kind", "texts"))
        .select("doc_id", "whole", "kind", F.explode("texts").alias("text"))
        .select(
            "doc_id",
            "whole",
            (F.col("kind") == "whole").alias("is_whole"),
            F.when(~is_run, _digest(text)).alias("digest"),
            F.when(is_run, text).alias("run"),
            F.when(is_run, F.substring(text, 1, _OPENING))
            .otherwise("")
            .alias("opening"),
        )
    )


def _with_canonical_forms(texts_df: DataFrame) -> DataFrame:
    """Replace `text` with its canonical forms, `lines` and `verbatim`.

    `lines` omits copyright notices. `verbatim` retains them and is null if the text has none.
    """
    text, stripped = F.col("text"), F.col("stripped")
    canonical_columns = {
        "lines": _canonical_lines(stripped),
        "verbatim": F.when(stripped != text, _canonical_lines(text)),
    }
    stripped_df = texts_df.withColumn(
        "stripped", F.regexp_replace(text, _COPYRIGHT_NOTICE, "\n")
    )
    return stripped_df.withColumns(canonical_columns).drop("text", "stripped")


def _canonical_lines(text: Column) -> Column:
    """Canonicalise `text`, keeping only letters, digits and line breaks."""
    text = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), _LIST_MARKER, "$1")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Most removed characters are spaces, and a literal replace strips them faster than the regex.
    text = F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    return F.regexp_replace(text, "copyright(\n*)owner", "copyright$1holder")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)
