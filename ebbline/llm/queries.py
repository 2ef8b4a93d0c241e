"""Queries that run the corpus operators with production settings on one data directory.

The directory contains the Parquet tables `documents`, `labels`, `embeddings`, `conversations` and
`benchmark`. Tokenizer files are read from the directory set in the TOKENIZER_DIR environment
variable. Queries return checksums in place of large operator outputs, so that two runs can be
compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import language_model, licenses, packing, token_store, toxicity
from ebbline.llm.byte_bpe import ByteBpe
from ebbline.llm.collocations import mine_collocations
from ebbline.llm.decontamination import compute_contamination
from ebbline.llm.embedding_dedup import find_near_duplicate_vectors
from ebbline.llm.exact_dedup import mark_exact_duplicates
from ebbline.llm.frames import text_or_empty
from ebbline.llm.ngram_counts import count_ngrams
from ebbline.llm.positional_index import write_index
from ebbline.llm.prefix_trie import PrefixRewrite, build_prefix_trie
from ebbline.llm.sharding import assign_shards
from ebbline.llm.simhash import find_near_duplicate_groups
from ebbline.llm.tokens import get_tokenizer_path
from ebbline.workspace import create_scratch_dir

SEQUENCE_TOKENS = 4096
NUM_SHARDS = 8

# Each conversation starts with up to three turns from the first conversation in its 20-id group.
SHARED_PREFIX_REWRITE = PrefixRewrite(
    base=lambda conv_id: conv_id - conv_id % 20,
    head=lambda conv_id: F.crc32(conv_id.cast("string")) % 4,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labeled documents outside the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train_toxicity(
        documents(spark, data_dir), labels.filter(~_is_held_out(2, of=4))
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, with a checksum per chunk."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks = packing.chunk_documents(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=1)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out(fold: int, *, of: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A quarter are held out for evaluation."""
    score = toxicity_model(spark, data_dir).score("text")
    scored = documents(spark, data_dir).select(
        "doc_id", _is_held_out(2, of=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    checksum = F.sha2(text_or_empty("text"), 256).alias("text_sha256")
    marked = mark_exact_duplicates(
        documents(spark, data_dir).select("doc_id", "text", checksum)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, read it back and summarize each document."""
    path = create_scratch_dir(spark, "token-store")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    token_store.write_token_store(
        documents(spark, data_dir), path, tokenizer_path, end_id=0
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    corpus = count_ngrams(documents(spark, data_dir), training=~_is_held_out(0, of=10))
    return language_model.score_documents(corpus, language_model.fit_weights(corpus))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standard licenses and notices that match a whole document, paragraph or line."""
    return licenses.scan_licenses(
        documents(spark, data_dir), licenses.standard_licenses(spark)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = build_training_pieces(documents(spark, data_dir))
    return packing.pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and checksum both results."""
    bpe = ByteBpe(spark, get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, data_dir).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    text = text_or_empty("text")
    manifest = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(text).alias("text_key"),
    )
    assigned = assign_shards(manifest, NUM_SHARDS, key_col="text_key").drop("text_key")
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and group near-duplicate vectors within each label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_near_duplicate_vectors(vectors, label_col="label")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation prefix trie after rewriting each group to share its opening turns."""
    return build_prefix_trie(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), SHARED_PREFIX_REWRITE
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return mine_collocations(documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the items they match."""
    index = write_index(documents(spark, data_dir), create_scratch_dir(spark, "index"))
    report = compute_contamination(
        index, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
