"""Byte-level BPE encoding and decoding using the merge ranks in a `.tiktoken` file.

A regex splits the text into pre-tokens. Those already in the vocabulary are looked up with a
minimal perfect hash. The rest are merged from their bytes using a heap and a linked list, which
takes O(n log n) time even for very long pre-tokens.
"""

import base64
import re
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.arrays import binary_array, split_into_spans, flatten
from ebbline.llm.perfect_hash import MinimalPerfectHash
from ebbline.llm.tokens import BATCH_BYTES, WorkerSingleton, WordCache

# Pre-tokenizer pattern. Matches contractions, then runs of letters, digits or symbols with an
# optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses for pre-tokenization.
_NEWER_CHARACTERS = re.compile(
    r"[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
_UNASSIGNED = "\uffff"
_NO_MERGE = -1
_LONG_RUN_BYTES = 1024


class ByteBpe:
    """Column functions for BPE encoding and decoding with one vocabulary and no special tokens.

    Token IDs are stored in binary columns as little-endian unsigned 32-bit integers. Null is
    treated as empty when encoding and decoding. Rows are processed independently, so document IDs,
    duplicates and other columns have no effect, and empty input gives empty output. Long texts are
    not truncated; a long pre-token needs about 25 bytes of memory per input byte. Executors do not
    need access to `ranks_path`.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        ranks = read_ranks(ranks_path)
        self._encoder = WorkerSingleton(
            spark, lambda: WordCache(TwoTierEncoder(ranks, pattern))
        )
        self._vocabulary = WorkerSingleton(spark, lambda: _build_token_lookup(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token IDs."""
        encoder = self._encoder

        @F.arrow_udf("binary")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for span in split_into_spans(flatten(texts)[1], BATCH_BYTES):
                    yield encoder.get()(texts[span])

        # Mark the UDF nondeterministic so Spark does not rerun it for each expression using the IDs.
        return bpe_encode.asNondeterministic()(
            F.coalesce(text, F.lit("")).cast("binary")
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. An out-of-vocabulary ID fails the job."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for span in split_into_spans(flatten(batch)[1], BATCH_BYTES):
                    flat_ids, id_bounds = flatten(batch[span], np.uint32)
                    tokens = vocabulary.get().take(flat_ids)
                    if tokens.null_count:
                        raise ValueError("an id is not in the vocabulary")
                    token_bytes, byte_bounds = flatten(tokens)
                    yield binary_array(token_bytes, byte_bounds[id_bounds])

        return bpe_decode(F.coalesce(token_ids, F.lit(b"")))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from `<base64> <rank>` lines. All 256 single-byte tokens are required."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks some single bytes, so it cannot encode every text"
        )
    return ranks


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )


class TwoTierEncoder:
    """Encodes a list of texts within one task, by vocabulary lookup with a BPE merge fallback."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        tokens = list(ranks)
        self._hash = MinimalPerfectHash(tokens)
        self._tokens = [tokens[index] for index in np.argsort(self._hash.slots(tokens))]
        self._ids = [(ranks[token],) for token in self._tokens]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        matches_by_text = [*map(self._split, texts)]
        pieces = [match.encode() for match in chain.from_iterable(matches_by_text)]
        encoded = (
            (
                self._ids[slot]
                if self._tokens[slot] == piece
                else merge_bytes(piece, self._ranks)
            )
            for piece, slot in zip(pieces, self._hash.slots(pieces).tolist())
        )
        return [
            [*chain.from_iterable(islice(encoded, len(matches)))]
            for matches in matches_by_text
        ]

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHARACTERS.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEWER_CHARACTERS.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to `piece`, lowest rank first and leftmost on ties, and return token IDs.

    Tokens are identified by start offset and form a doubly linked list via `next_pos` and
    `prev_pos`. The heap holds candidate merges. A candidate is stale, and is skipped, if its byte
    range no longer spans exactly two tokens.
    """
    size, get_rank = len(piece), ranks.get
    if size > _LONG_RUN_BYTES:
        return merge_long_run(piece, ranks)
    next_pos = [*range(1, size + 1), 0]
    prev_pos = [*range(-1, size)]
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != stop:
            continue
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
        if start and (rank := get_rank(piece[prev_pos[start] : stop])) is not None:
            heappush(heap, (rank, prev_pos[start], stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : next_pos[stop]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(next_pos) if stop]


def merge_long_run(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as `merge_bytes`, trading speed for memory: no Python object per byte.

    The heap holds each rank once. Each rank's candidates are bucketed in a compact array of start
    offsets, negated so that the leftmost sorts last. A candidate whose pair rank has since changed
    is stale and is skipped.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = array("i", range(1, size + 1))
    prev_pos = array("i", range(-1, size))
    pair_ranks = array("i", [_NO_MERGE]) * size
    heap = []
    buckets = {}
    unsorted_ranks = set()

    def add_candidate(start: int, stop: int) -> None:
        pair_ranks[start] = rank = get_rank(piece[start:stop], _NO_MERGE)
        if rank in buckets:
            buckets[rank].append(-start)
            unsorted_ranks.add(rank)
        elif rank != _NO_MERGE:
            buckets[rank] = array("i", [-start])
            heappush(heap, rank)

    for start in range(size - 1):
        add_candidate(start, start + 2)
    while heap:
        rank = heap[0]
        if rank in unsorted_ranks:
            unsorted_ranks.remove(rank)
            np.frombuffer(buckets[rank], np.intc).sort()
        start = -buckets[rank].pop()
        if not buckets[rank]:
            del buckets[heappop(heap)]
        if pair_ranks[start] != rank:
            continue
        stop = next_pos[middle := next_pos[start]]
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
        pair_ranks[start] = pair_ranks[middle] = _NO_MERGE
        if start:
            add_candidate(prev_pos[start], stop)
        if stop < size:
            add_candidate(start, next_pos[stop])
    return [ranks[piece[start:stop]] for start, stop in enumerate(next_pos) if stop]
