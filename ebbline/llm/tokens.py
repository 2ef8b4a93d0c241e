"""Tokenization inside Spark tasks, with a per-worker cache to avoid re-encoding words.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers. Read them with
`np.frombuffer(ids, "<u4")`.
"""

import os
import pickle
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, product
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ebbline.llm.arrays import (
    to_bytes_array,
    binary_array,
    lengths_to_bounds,
    split_into_spans,
    flatten,
    split_batches_by_size,
)

T = TypeVar("T")
Encode = Callable[[list[str]], Sequence[Sequence[int]]]

BATCH_BYTES = 4 << 20
CACHE_BYTES = 64 << 20
_ENCODE_BYTES = 64 << 10
_SLOT_BITS = 23

# Byte class flags. _SOLID marks the first byte of a character that is not whitespace in any script.
_SPACE, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _SPACE * (chr(byte) in " \n")
    + _SOLID * (0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _STOP * (chr(byte) in ".,")
    for byte in range(256)
)
# All triples of these strings are used to check that a tokenizer respects word boundaries.
_PROBE_STRINGS = (
    "the",
    " of",
    "A",
    "é",
    "7",
    "'s",
    ".",
    ",",
    "com",
    ")",
    " ",
    "  ",
    "\n",
    "\xa0",
)

# Words made of these Latin, Greek and Cyrillic letters may bypass the full tokenizer pipeline.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x180), *range(0x391, 0x3CF), *range(0x400, 0x460)]),
    )
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WorkerSingleton(Generic[T]):
    """An object that is lazily built once per Python worker and reused across the job's tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "object" not in state:
            state["object"] = pickle.loads(state["build"])()
        return state["object"]


class _BinaryBuffer:
    """A growable, append-only array of binary values. Index 0 holds an empty value."""

    def __init__(self) -> None:
        self._data = np.empty(0, np.uint8)
        self._bounds = np.zeros(2, np.int32)
        self.count, self.nbytes = 1, 0

    def extend(self, values: pa.Array) -> None:
        data, bounds = flatten(values)
        self._data = _write_to_buffer(self._data, self.nbytes, data)
        self._bounds = _write_to_buffer(self._bounds, self.count, bounds + self.nbytes)
        self.count, self.nbytes = self.count + len(values), self.nbytes + len(data)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    stop = start + len(values)
    if stop > len(buffer):
        buffer = np.pad(buffer, (0, 2 * stop - len(buffer)))
    buffer[start:stop] = values
    return buffer


class WordCache:
    """Encodes texts word by word, caching up to `max_bytes` of words and their token ids.

    Texts are split before the last space preceding a word, on both sides of a newline in that
    position, and between a letter and a period or comma. A special token terminates the preceding
    text, so `special_tokens` are never split or separated from their leading whitespace. If a probe
    shows that the tokenizer merges across these boundaries, whole texts are encoded instead.
    """

    def __init__(
        self,
        encode: Encode,
        special_tokens: Sequence[str] = (),
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)))
        self._forget()
        samples = [*map("".join, product(_PROBE_STRINGS, repeat=3))]
        token_separator_pairs = product(special_tokens, ("  ", "\n\n", " \n", "\n "))
        samples += [
            f"a{sep}{token}{sep}b{token}." for token, sep in token_separator_pairs
        ]
        probe = pa.array([sample.encode() for sample in samples], pa.binary())
        self.by_words = self._encode_by_words(probe).equals(self._encode_whole(probe))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text. Invalid bytes are replaced with U+FFFD."""
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for span in split_into_spans(flatten(texts)[1], _ENCODE_BYTES):
            token_ids = self._encode(
                [text.decode(errors="replace") for text in to_bytes_array(texts[span])]
            )
            flat_ids = np.fromiter(chain.from_iterable(token_ids), np.uint32)
            chunks.append(
                binary_array(flat_ids, lengths_to_bounds([*map(len, token_ids)]))
            )
        return pa.concat_arrays(chunks)

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        data, text_bounds = flatten(texts)
        word_bounds = _word_bounds(data, text_bounds, self._special)
        words = binary_array(data, word_bounds)
        slots = _hash_to_slots(data, word_bounds)
        entries = self._entries[slots]
        misses = self._mismatches(words, entries)
        entries[misses] = self._entries[slots[misses] ^ 1]
        misses = misses[self._mismatches(words.take(misses), entries[misses])]

        new_words = words.take(misses).dictionary_encode()
        slots = slots[misses]
        entries[misses] = self._words.count + new_words.indices.to_numpy()
        self._entries[slots ^ (self._entries[slots] > 0)] = entries[misses]
        self._ids.extend(self._encode_whole(new_words.dictionary))
        self._words.extend(new_words.dictionary)
        token_ids, token_bounds = flatten(self._ids.take(entries), np.uint32)
        return binary_array(
            token_ids, token_bounds[np.searchsorted(word_bounds, text_bounds)]
        )

    def _mismatches(self, words: pa.Array, entries: np.ndarray) -> np.ndarray:
        return pc.indices_nonzero(
            pc.not_equal(words, self._words.take(entries))
        ).to_numpy()

    def _forget(self) -> None:
        """Clear the cache. Entries go in a word's hash slot, or the adjacent slot on collision."""
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = _BinaryBuffer(), _BinaryBuffer()


def _hash_to_slots(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first and last eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    starts, lengths = bounds[:-1], np.diff(bounds)
    hashes = uint64_windows[starts] * np.uint64(0x9E3779B97F4A7C16)
    hashes += uint64_windows[np.maximum(bounds[1:] - 8, starts)]
    # Shift out bytes read past the end of a short word; they cannot have affected the lower bytes.
    hashes <<= (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes += lengths.view(np.uint64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes >>= np.uint64(64 - _SLOT_BITS)
    return hashes.view(np.int64)


def _word_bounds(
    data: np.ndarray, text_bounds: np.ndarray, special_regex: re.Pattern
) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (before & _SPACE > 0) & (after & _SOLID > 0)
    is_boundary[text_bounds - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n"))
    is_boundary[1:-1] |= (before & _LETTER > 0) & (after & _STOP > 0)
    for match in special_regex.finditer(data.data) if special_regex.pattern else ():
        is_boundary[max(match.start() - 1, 0) : match.end()] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def load_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton[WordCache]:
    """Broadcast a `tokenizers` JSON file to the workers. Only the driver needs access to `path`."""
    return WorkerSingleton(
        spark, partial(cached_tokenizer, Path(path).read_text(encoding="utf-8"))
    )


def cached_tokenizer(definition: str) -> WordCache:
    """Build a caching tokenizer from JSON. It does not add special tokens, pad or truncate."""
    # Disable tokenizer parallelism because each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    special_tokens = [*map(str, tokenizer.get_added_tokens_decoder().values())]
    fast_encode = _with_fast_path(tokenizer, encode)
    probe = [
        word
        for char in _PLAIN_LETTERS
        for word in (f"{char}e", f" {char}", f" in{char}", f" a{char}{char}s")
    ]
    probe += special_tokens
    return WordCache(
        fast_encode if fast_encode(probe) == encode(probe) else encode, special_tokens
    )


def _with_fast_path(tokenizer: Tokenizer, encode: Encode) -> Encode:
    """Wrap `encode` to pass plain words directly to the tokenizer model, which is about 3x faster.

    This is valid if the normalizer and pre-tokenizer keep such words whole and map each character
    independently.
    """

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is not None:
            text = "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    translation_table = [
        preprocess(chr(codepoint)) for codepoint in range(ord(_PLAIN_LETTERS[-1]) + 1)
    ]
    match_plain = re.compile(f" ?[{_PLAIN_LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def fast_encode(texts: list[str]) -> list[Sequence[int]]:
        plain_mask = [match_plain(text) is not None for text in texts]
        fallback_ids = iter(
            encode([text for text, is_plain in zip(texts, plain_mask) if not is_plain])
        )
        return [
            (
                [token.id for token in tokenize(text.translate(translation_table))]
                if is_plain
                else next(fallback_ids)
            )
            for text, is_plain in zip(texts, plain_mask)
        ]

    return fast_encode


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: WordCache, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches from `select_text_rows`, appending `end_id` to each document.

    Yields tuples of document ids, flattened token ids and document boundary offsets.
    """
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        token_ids, bounds = flatten(tokenizer(batch["text"]), np.uint32)
        yield batch["doc_id"], np.insert(
            token_ids, bounds[1:], end_id
        ), bounds + np.arange(len(bounds))
