"""Build a trie of conversation prefixes and count the tokens that prefix sharing would save.

Each stored turn is hashed on read and passed by reference from then on. A running product of the
hashes gives the fingerprint of every prefix. To replace a conversation's head with another's, its
own head is divided out and the other's product is prepended, so rewritten text is never
materialized. Prefixes with equal fingerprints form a node.

Each node is then checked for hash collisions: the last turns that its prefixes reference must all
have the same content. Given that, equal fingerprints imply the same parent node, so by induction
the full prefixes are equal. On a collision, the trie is rebuilt with wider fingerprints.

A node is owned by the member conversation with the smallest id, and the nodes that a conversation
owns form a branch that runs to its end. A subtree consists of the rest of the owner's branch and
the full branches of the other members. Subtree sums therefore take one pass at any depth, and every
aggregation is combined map-side before its shuffle.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.llm.arrays import to_bytes_array
from ebbline.llm.fingerprints import Fingerprints
from ebbline.llm.frames import text_or_empty
from ebbline.operators.sieve import Sieve
from ebbline.operators.skew import join_salted, lookup_salted
from ebbline.workspace import stage

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S++"
TURNS_PER_BLOCK = 1 << 16

# Member ids are sorted and serialized in chunks of 2 ** _CHUNK_BITS consecutive values.
_CHUNK_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixRewrite:
    """Replaces the first `head` turns of each conversation with those of its `base` conversation.

    Both are functions of the id column. A base with fewer than `head` turns contributes all of
    them, and a missing or null base contributes none. A null or negative head is treated as 0.
    """

    base: Callable[[Column], Column]
    head: Callable[[Column], Column]


NO_REWRITE = PrefixRewrite(base=lambda conv_id: conv_id, head=lambda _: F.lit(0))


class _SubtreeSums:
    """Monoid that sums leaf counts and saved tokens over a set of nodes."""

    FIELDS = ("n_leaves", "saved_tokens")

    def joined(self, left: Column, right: Column) -> Column:
        return F.struct(
            *((left[name] + right[name]).alias(name) for name in self.FIELDS)
        )

    def running(self, value: Column, window: WindowSpec) -> Column:
        return F.struct(
            *(F.sum(value[name]).over(window).alias(name) for name in self.FIELDS)
        )


def build_prefix_trie(
    turns: DataFrame,
    rewrite: PrefixRewrite = NO_REWRITE,
    *,
    fingerprints: Fingerprints = Fingerprints(),
    block_turns: int = TURNS_PER_BLOCK,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct prefix of (role, text) turns in the rewritten conversations.

    A node's members are the conversations that start with its prefix. Each row has the smallest
    member's `conv_id`, `depth` (0 for the root), `parent_conv_id`, `n_convs` and `n_children`, plus
    the subtree totals `n_leaves` and `saved_tokens`. A node saves the word count of its last turn
    times (`n_convs` - 1). `ends_sha256` is the digest of the sorted, comma-joined ids of the members
    that end at the node. `source_conv_id` and `source_turn` locate its last turn in the input.

    Turns are ordered by number, nulls first, with ties broken by role and then text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and long texts are compared in
    full. Rows with a null id are dropped, and other columns are ignored. Empty input produces no
    rows, not even a root.

    Long conversations are processed in blocks of `block_turns` turn numbers, and skewed nodes are
    split across tasks. Only SHA-256 cannot be parallelized: one task hashes all of a node's ids.
    """
    source_turns = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv_id"),
        F.col(turn_col).cast("bigint").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    while not (
        trie := _Trie(source_turns, rewrite, fingerprints, block_turns)
    ).is_exact():
        fingerprints = replace(fingerprints, lanes=2 * fingerprints.lanes)
    return trie.describe()


class _Trie:
    """Intermediate tables for one build attempt. `node` is a fingerprint, `last` a turn reference."""

    def __init__(
        self,
        source_turns: DataFrame,
        rewrite: PrefixRewrite,
        fingerprints: Fingerprints,
        block_turns: int,
    ) -> None:
        self._monoid = fingerprints
        self._block_turns = block_turns
        # The item hash distinguishes turns that have the same turn number.
        reference = F.struct(
            "conv_id", "turn", fingerprints.of_item("role", "text").alias("item")
        )
        self._stored = source_turns.withColumn("last", reference)
        self._prefixes = stage(self._rebuilt(self._original_prefixes(), rewrite))
        self._nodes = self._nodes_on_branches()
        self._branches = stage(
            self._nodes.groupBy("conv_id").agg(
                F.min(F.struct("node", "last.item", "below")).alias("top"),
                F.max(_depth()).alias("max_depth"),
            )
        )
        # Non-owner members: above its own branch, a conversation is in nodes owned by smaller ids.
        self._guests = stage(
            self._with_conversation(self._prefixes, self._branches)
            .filter(F.col("top").isNull() | (_depth() < F.col("top.node.length")))
            .select("node", "last", "top.below")
        )

    def _original_prefixes(self) -> DataFrame:
        """Return every stored turn with the fingerprint of the prefix that ends at it."""
        key_cols = "conv_id", "turn"
        duplicate_keys = (
            self._stored.groupBy(*key_cols).count().filter(F.col("count") > 1)
        )
        flagged = Sieve(duplicate_keys, *key_cols, reused=False).flag(
            self._stored, "tied", *key_cols
        )
        # Shuffle the text only for duplicate turn numbers, where it is needed as a tiebreaker.
        rows = flagged.select(
            *key_cols,
            "last",
            F.col("last.item").alias("node"),
            F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words"),
            F.when(F.col("tied"), F.struct("role", "text")).alias("tie"),
            F.coalesce(self._block(F.col("turn")), F.lit(-(2**63))).alias("block"),
        )
        return _prefix_scan(rows, "node", self._monoid, ["turn", "tie"])

    def _rebuilt(self, originals: DataFrame, rewrite: PrefixRewrite) -> DataFrame:
        """Return all prefixes of each rewritten conversation, from empty to full (`is_end`)."""
        monoid, conv_id = self._monoid, F.col("conv_id")
        head_length = F.greatest(rewrite.head(conv_id).cast("bigint"), F.lit(0))
        conversations = stage(
            originals.groupBy("conv_id").agg(
                F.max(_depth()).alias("n_turns"),
                F.max(F.when(_depth() <= head_length, F.col("node"))).alias("own_head"),
            )
        )
        (max_head_length,) = conversations.agg(F.max(head_length)).first()
        base_prefixes = originals.filter(_depth() <= max_head_length).withColumnRenamed(
            "conv_id", "base_id"
        )
        base_ids = conversations.select(
            "conv_id", rewrite.base(conv_id).alias("base_id")
        )
        inherited = join_salted(base_ids, base_prefixes, ["base_id"], "conv_id").filter(
            _depth() <= head_length
        )
        roots = conversations.select("conv_id", monoid.empty().alias("node"))
        head_prefixes = stage(
            inherited.drop("base_id").unionByName(roots, allowMissingColumns=True)
        )
        splice_points = (
            conversations.withColumn("own_head", F.coalesce("own_head", monoid.empty()))
            .join(
                head_prefixes.groupBy("conv_id").agg(F.max("node").alias("base_head")),
                "conv_id",
            )
            .withColumn("max_depth", F.greatest("n_turns", "base_head.length"))
        )
        tail_prefixes = originals.filter(_depth() > head_length).withColumnRenamed(
            "node", "original"
        )
        rows = self._with_conversation(
            head_prefixes.unionByName(tail_prefixes, allowMissingColumns=True),
            splice_points,
        )
        rewritten_length = (
            F.col("base_head.length") + F.col("n_turns") - F.col("own_head.length")
        )
        return (
            rows.withColumn(
                "suffix", monoid.without_head(F.col("original"), F.col("own_head"))
            )
            .withColumn("joined", monoid.joined(F.col("base_head"), F.col("suffix")))
            .withColumn("node", F.coalesce("node", "joined"))
            .select(
                "conv_id",
                "node",
                "last",
                "n_words",
                (_depth() == rewritten_length).alias("is_end"),
            )
        )

    def _nodes_on_branches(self) -> DataFrame:
        """Return every node, with `below` summing it and its descendants on the same branch."""
        nodes = self._prefixes.groupBy("node").agg(
            F.min(F.struct("conv_id", "is_end", "last", "n_words")).alias("owner"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_end").alias("is_leaf"),
        )
        saved_tokens = (F.col("n_convs") - 1) * F.coalesce("owner.n_words", F.lit(0))
        node_metrics = F.col("is_leaf").cast("bigint").alias(
            "n_leaves"
        ), saved_tokens.alias("saved_tokens")
        rows = nodes.select(
            "node",
            "owner.*",
            "n_convs",
            F.struct(*node_metrics).alias("below"),
            (-_depth()).alias("height"),
            (-self._block(_depth())).alias("block"),
        )
        return _prefix_scan(rows, "below", _SubtreeSums(), ["height"])

    def is_exact(self) -> bool:
        """Return whether every shared node resolves to a single role and text (no collisions)."""
        owners = self._nodes.filter(F.col("n_convs") > 1).select("node", "last")
        members = self._guests.select("node", "last").union(owners).filter(_depth() > 0)
        references = stage(members.distinct())
        key_cols = "last.conv_id", "last.turn"
        contents = (
            Sieve(references, *key_cols, reused=False)
            .keep(self._stored, *key_cols)
            .groupBy("last")
            .agg(F.collect_set(F.struct("role", "text")).alias("contents"))
        )
        variants = references.join(contents, "last").select(
            "node", F.explode("contents")
        )
        return (
            variants.distinct()
            .groupBy("node")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        )

    def describe(self) -> DataFrame:
        """Return one row per node, as documented in `build_prefix_trie`."""
        parent = self._monoid.without_tail(F.col("node"), F.col("item")).alias("parent")
        forks = (
            self._branches.select("top.*").filter(_depth() > 0).select("node", parent)
        )
        shared_nodes = self._nodes.filter(F.col("n_convs") > 1).select(
            "node", "conv_id"
        )
        non_owner_sums = (
            F.sum(f"below.{name}").alias(name) for name in _SubtreeSums.FIELDS
        )
        nodes = self._nodes
        for node_attributes in (
            lookup_salted(
                forks, shared_nodes.toDF("parent", "forked_from"), ["parent"], "node"
            ),
            forks.groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("n_forks")
            ),
            self._guests.groupBy("node").agg(*non_owner_sums),
            _member_digests(self._prefixes.filter("is_end")),
        ):
            nodes = nodes.join(node_attributes, "node", "left")
        return nodes.fillna(0, ["n_forks", *_SubtreeSums.FIELDS]).select(
            "conv_id",
            _depth().alias("depth"),
            F.when(_depth() > 0, F.coalesce("forked_from", "conv_id")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            (F.col("n_forks") + (~F.col("is_end")).cast("bigint")).alias("n_children"),
            *(
                (F.col(name) + F.col(f"below.{name}")).alias(name)
                for name in _SubtreeSums.FIELDS
            ),
            F.coalesce(F.lower(F.hex("digest")), F.sha2(F.lit(""), 256)).alias(
                "ends_sha256"
            ),
            F.col("last.conv_id").alias("source_conv_id"),
            F.col("last.turn").alias("source_turn"),
        )

    def _block(self, position: Column) -> Column:
        return F.call_function("div", position, F.lit(self._block_turns))

    def _with_conversation(
        self, prefixes: DataFrame, conversations: DataFrame
    ) -> DataFrame:
        """Left-join each conversation's row to its prefixes up to `max_depth`, salted by block."""
        depth_cols = [
            f"{name}.length"
            for name in ("node", "original")
            if name in prefixes.columns
        ]
        blocks = F.explode(F.sequence(F.lit(0), self._block(F.col("max_depth"))))
        salted_prefixes = prefixes.withColumn(
            "block", self._block(F.coalesce(*depth_cols))
        )
        return salted_prefixes.join(
            conversations.withColumn("block", blocks), ["conv_id", "block"], "left"
        )


def _depth() -> Column:
    return F.col("node.length")


def _prefix_scan(
    rows: DataFrame,
    value_col: str,
    monoid: Fingerprints | _SubtreeSums,
    order_cols: Sequence[str],
) -> DataFrame:
    """Replace `value_col` with its running monoid product within each conversation.

    Rows are ordered by `block` and then `order_cols`, all of which are dropped from the result.
    Each block is scanned independently, then the product of the preceding blocks is prepended.
    A product never sorts before one of its prefixes, so a block's maximum is its total product.
    """

    def running_product(partition_by: list[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return monoid.running(F.col(value_col), window)

    block_keys = ["conv_id", "block"]
    carry = F.col("earlier")
    rows = stage(
        rows.withColumn(value_col, running_product(block_keys, order_cols)).drop(
            *order_cols
        )
    )
    block_carries = stage(
        rows.groupBy(*block_keys)
        .agg(F.max(value_col).alias(value_col))
        .withColumn(value_col, running_product(["conv_id"], ["block"]))
        .withColumn(
            "earlier",
            F.lag(value_col).over(Window.partitionBy("conv_id").orderBy("block")),
        )
        .filter(carry.isNotNull())
        .drop(value_col)
    )
    combined = F.when(carry.isNull(), F.col(value_col)).otherwise(
        monoid.joined(carry, F.col(value_col))
    )
    return (
        rows.join(block_carries, block_keys, "left")
        .withColumn(value_col, combined)
        .drop("block", "earlier")
    )


def _member_digests(members: DataFrame) -> DataFrame:
    """Compute the SHA-256 `digest` of each `node`'s member ids, sorted and joined by commas."""
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = (
        members.groupBy("node", F.shiftright("conv_id", _CHUNK_BITS).alias("chunk"))
        .agg(ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
        .select("ids", "node.*")
    )
    node_fields = chunks.columns[1:]

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
        for batch in batches:
            nodes = zip(*(batch[name].to_numpy().tolist() for name in node_fields))
            yield from zip(nodes, to_bytes_array(batch["ids"]))

    def hash_node(node: tuple, node_chunks: Iterator[tuple[tuple, bytes]]) -> tuple:
        hasher = hashlib.sha256(next(node_chunks)[1])
        for _, chunk in node_chunks:
            hasher.update(b"," + chunk)
        return hasher.digest(), *node

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            hash_node(*group) for group in groupby(iter_chunks(batches), itemgetter(0))
        )
        for batch_rows in batched(rows, _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                [*map(pa.array, zip(*batch_rows))], ["digest", *node_fields]
            )

    schema = chunks.withColumnRenamed("ids", "digest").schema
    return chunks.mapInArrow(hash_partition, schema).select(
        F.struct(*node_fields).alias("node"), "digest"
    )
