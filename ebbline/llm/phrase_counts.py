"""Exact n-gram counts for phrases of up to three words, using HAT-tries that spill sorted runs.

Each task counts its texts in a HAT-trie of word ids. A full trie is spilled as sorted runs,
partitioned by two-word prefix so that each prefix's subtree stays in one partition. Spark shuffles
the runs of a partition to one task, which merges them. Rare phrases are dropped only after that.

A partition that exceeds the per-task key limit is split, much like a HAT-trie container bursts.
Groups of its runs are merged in parallel and repartitioned by the longer prefix. This bounds task
memory regardless of corpus size or skew towards one language, word or word pair.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import binary_array, lengths_to_bounds, flatten, iter_rows
from ebbline.llm.frames import freeing_shuffles, stage_blobs, text_or_empty
from ebbline.llm.hat_trie import KEY_WORDS, WORD_BITS, HatTrie, to_ids, to_keys
from ebbline.llm.phrase_runs import RUN_COLUMNS, Run
from ebbline.workspace import stage

MIN_COUNT = 10
MAX_KEYS_PER_TASK = 1 << 21
WINDOW_BYTES = 2 << 20
UNKNOWN_LANGUAGE = "und"

# Phrases never span a break character. Blanks only separate words.
_BREAKS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_LETTER, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK * (byte in _BREAKS) + _BLANK * (byte in _BLANKS) for byte in range(256)
)
_REST_OF_WORD = re.compile(b"[^%b]*" % (_BREAKS + _BLANKS))
_REST_OF_PHRASE = re.compile(b"(?:[%b]++[^%b]++){0,2}" % (_BLANKS, _BREAKS + _BLANKS))

# Maximum number of partitions per spill or split, capped to avoid many small runs.
_FAN_OUT = 128
# Each merge group has at least this many runs, which balances the group sizes.
_RUNS_PER_MERGE = 16
_RUNS_SCHEMA = f"partition bigint, {RUN_COLUMNS}"
_COUNTS_SCHEMA = "lang binary, phrase binary, n_words int, count bigint"
_NO_WORDS = pa.array([b""])


def count_phrases(
    docs: DataFrame,
    *,
    min_count: int = MIN_COUNT,
    task_keys: int = MAX_KEYS_PER_TASK,
    window_bytes: int = WINDOW_BYTES,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return `lang`, `phrase`, `n_words` and `count` for phrases seen at least `min_count` times.

    ASCII letters are lowercased. Texts are split into segments at `.,;:!?` and line breaks, and
    segments into words at spaces and tabs. A phrase is one to three adjacent words of a segment,
    joined by spaces. Overlapping occurrences all count. Each language with at least one word also
    gets a row for the empty phrase, which holds its total word count.

    The language is 'und' if it is null or there is no `lang_col`. Null and empty texts have no
    words, and rows are not deduplicated. Long texts are processed in full, `window_bytes` at a
    time. A task holds about `task_keys` phrases. Neither limit affects the counts. Other columns
    are ignored, and empty input produces empty output.
    """
    if task_keys < _RUNS_PER_MERGE or not 0 < window_bytes <= WINDOW_BYTES:
        raise ValueError(
            f"{task_keys} keys or windows of {window_bytes} bytes don't suit a task"
        )
    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None)
    texts = docs.select(
        F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang"),
        F.concat(text_or_empty(text_col), F.lit("\n")).cast("binary").alias("text"),
    )
    runs = texts.mapInArrow(
        partial(_count_partition, task_keys=task_keys, window_bytes=window_bytes),
        _RUNS_SCHEMA,
    )
    results, n_groups = [], F.col("teams")
    while True:
        runs = stage_blobs(runs.withColumn("run", F.monotonically_increasing_id()))
        required_groups = F.ceil(F.sum("n_keys") / task_keys).alias("teams")
        partitions = stage(runs.groupBy("partition").agg(required_groups))
        min_groups, max_groups = partitions.agg(
            F.min(n_groups), F.max(n_groups)
        ).first()
        runs = runs.join(partitions, "partition")
        if min_groups in (None, 1):
            mergeable = runs.filter(n_groups == 1).groupBy("partition")
            counts = mergeable.applyInArrow(
                lambda rows: _select_frequent_phrases(_merge_runs(rows), min_count),
                _COUNTS_SCHEMA,
            )
            string_casts = {
                name: F.col(name).cast("string") for name in ("lang", "phrase")
            }
            with freeing_shuffles(docs.sparkSession):
                results.append(stage(counts.withColumns(string_casts)))
        if max_groups in (None, 1):
            break
        oversized = runs.filter(n_groups > 1).groupBy(
            "partition", F.pmod(F.xxhash64("run"), n_groups)
        )
        runs = oversized.applyInArrow(
            lambda rows: _burst(rows, task_keys), _RUNS_SCHEMA
        )

    counts = reduce(DataFrame.union, results)
    is_total = F.col("n_words") == 0
    totals = (
        counts.filter(is_total).groupBy("lang", "phrase", "n_words").agg(F.sum("count"))
    )
    return counts.filter(~is_total).union(totals)


def _count_partition(
    batches: Iterator[pa.RecordBatch], task_keys: int, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    counter = _PhraseCounter(task_keys)
    for batch in batches:
        for words, word_indices, has_next, n_starts in _iter_windows(
            batch, window_bytes
        ):
            if not counter.has_room(len(words)):
                yield from counter.spill()
            counter.add(words, word_indices, has_next, n_starts)
    yield from counter.spill()


class _PhraseCounter:
    """Per-task phrase counter, backed by a trie of word ids and its vocabulary."""

    def __init__(self, task_keys: int) -> None:
        self._task_keys = task_keys
        self._trie = HatTrie()
        self._words = _NO_WORDS

    def has_room(self, n_new_words: int) -> bool:
        return (
            len(self._trie) < self._task_keys
            and len(self._words) + n_new_words < 1 << WORD_BITS
        )

    def add(
        self,
        words: pa.Array,
        word_indices: np.ndarray,
        has_next: np.ndarray,
        n_starts: int,
    ) -> None:
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = encoded.indices.to_numpy()[len(self._words) :].take(word_indices)
        self._words = encoded.dictionary
        starts, keys = np.arange(n_starts), []
        for size in range(1, KEY_WORDS + 1):
            keys.append(to_keys(*(ids[offset:].take(starts) for offset in range(size))))
            starts = starts[has_next[size - 1 :].take(starts)]
        self._trie.add(np.concatenate(keys))

    def spill(self) -> list[pa.RecordBatch]:
        if not len(self._trie):
            return []
        return _partition_run(
            self._drained(), 0, 2, _FAN_OUT, self._task_keys
        ).to_batches(_RUNS_PER_MERGE)

    def _drained(self) -> Run:
        (keys, counts), words = self._trie.items(), self._words
        self._trie, self._words = HatTrie(), _NO_WORDS
        return Run.merged([Run(words, to_ids(keys), counts)])


def _iter_windows(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """Tokenize a batch in windows of about `size` bytes, each with two words of lookahead.

    Yields the distinct words, each prefixed with its language and a space; each token's index into
    those words; whether each token has a successor in its segment; and the number of tokens
    excluding the lookahead.
    """
    data, text_bounds = flatten(batch["text"])
    langs, stop = batch["lang"].dictionary_encode(), 0
    lang_codes = langs.indices.to_numpy().astype(np.int64)
    while (start := stop) < len(data):
        stop = _REST_OF_WORD.match(data.data, start + size).end()
        window = (
            data[start : _REST_OF_PHRASE.match(data.data, stop).end()].tobytes().lower()
        )
        byte_classes = np.frombuffer(window.translate(_BYTE_CLASSES), np.uint8)
        is_letter = byte_classes == _LETTER
        word_bounds = np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
        word_starts = word_bounds[0::2]
        word_ends = word_bounds[1::2]
        if not len(word_starts):
            continue
        has_next = np.append(np.ones(len(word_starts) - 1, bool), False)
        has_next[
            np.searchsorted(word_starts, np.flatnonzero(byte_classes == _BREAK)) - 1
        ] = False

        letters = np.frombuffer(window, np.uint8)[is_letter]
        tokens = binary_array(
            letters, lengths_to_bounds(word_ends - word_starts)
        ).dictionary_encode()
        lang_ids = np.repeat(
            lang_codes, np.diff(np.searchsorted(word_starts, text_bounds - start))
        )
        pairs = pa.array(lang_ids << 32 | tokens.indices.to_numpy()).dictionary_encode()
        lang_ids, token_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        parts = langs.dictionary.take(lang_ids), tokens.dictionary.take(token_ids)
        words = pc.binary_join_element_wise(
            *(part.cast(pa.binary()) for part in parts), b" "
        )
        yield words, pairs.indices.to_numpy(), has_next, np.searchsorted(
            word_starts, stop - start
        )


def _merge_runs(rows: pa.Table) -> Run:
    return Run.merged([*map(Run.from_row, iter_rows(rows.to_batches()))])


def _burst(group: pa.Table, task_keys: int) -> pa.Table:
    partition = group["partition"][0].as_py()
    n_groups = group["teams"][0].as_py()
    return _partition_run(
        _merge_runs(group), partition, KEY_WORDS, min(2 * n_groups, _FAN_OUT), task_keys
    )


def _partition_run(
    run: Run, partition: int, prefix_words: int, n_partitions: int, task_keys: int
) -> pa.Table:
    """Split a run of `partition` into `n_partitions` subpartitions and serialize it to rows."""
    subruns = run.cut(
        prefix_words, n_partitions, partition, task_keys // _RUNS_PER_MERGE
    )
    return pa.Table.from_pylist(
        [
            {
                "partition": xxhash.xxh64_intdigest(bytes([subpartition]), partition)
                >> 1,
                **subrun.to_row(),
            }
            for subpartition, subrun in subruns
        ]
    )


def _select_frequent_phrases(run: Run, min_count: int) -> pa.Table:
    """Return a fully merged run's phrases that reach `min_count`, plus word totals per language."""
    lang_token_pairs = pc.split_pattern(run.words[1:], " ", max_splits=1, reverse=True)
    langs = pc.list_element(lang_token_pairs, 0)
    tokens = pc.list_element(lang_token_pairs, 1)
    is_frequent = run.counts >= min_count
    ids = run.ids[:, is_frequent] - 1
    words = [tokens.take(pa.array(word_ids, mask=word_ids < 0)) for word_ids in ids]
    phrases = {
        "lang": langs.take(ids[0]),
        "phrase": pc.binary_join_element_wise(*words, b" ", null_handling="skip"),
        "n_words": (ids >= 0).sum(axis=0, dtype=np.int32),
        "count": run.counts[is_frequent],
    }
    is_unigram = run.ids[1] == 0
    unigrams = pa.table(
        {"lang": langs.take(run.ids[0, is_unigram] - 1), "n": run.counts[is_unigram]}
    )
    sums = unigrams.group_by("lang", use_threads=False).aggregate([("n", "sum")])
    totals = {
        "lang": sums["lang"],
        "phrase": pa.repeat(b"", len(sums)),
        "n_words": np.zeros(len(sums), np.int32),
        "count": sums["n_sum"],
    }
    return pa.concat_tables([pa.table(phrases), pa.table(totals)])
