"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum search over the remaining
lengths selects the pieces that leave the least unused capacity, and those pieces are removed
(Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the search runs on a length histogram with at most
`capacity` entries regardless of corpus size. Each packing pattern is reused while enough pieces
remain. Spark then indexes the pieces of each length and maps each index to a sequence and offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.functions.names import unique_column_name
from ebbline.llm.arrays import binary_array, lengths_to_bounds
from ebbline.llm.frames import count_below, select_text_rows
from ebbline.llm.tokens import encode_documents, load_tokenizer
from ebbline.workspace import stage

# Frequent lengths are salted into window partitions of about this many pieces for numbering.
PIECES_PER_CELL = 512


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. Every piece except a document's last is full. Null or empty text produces one piece
    containing only `end_id`. Rows with null or duplicate ids are chunked normally, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_bounds in encode_documents(
            batches, tokenizer.get(), end_id
        ):
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_bounds(piece_counts)[doc_indices]
            )
            piece_bounds = np.append(
                doc_bounds[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": binary_array(token_ids, piece_bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_text_rows(docs, id_col, text_col).mapInArrow(chunk_batches, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, *, cell_pieces: int = PIECES_PER_CELL
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Pieces in a sequence are contiguous from offset 0 and total at most `capacity` tokens. Packing
    patterns depend only on the lengths, but ties between equal-length pieces depend on the input's
    partitioning and order. Duplicate rows are packed separately. Existing `sequence_id` and
    `offset` columns are overwritten, and other columns are preserved. Empty input returns an empty
    DataFrame. A null or out-of-range length raises `ValueError`.
    """
    # Start with one sequence per piece. Staging keeps the generated ids stable across task retries.
    initial_positions = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("bigint"),
    }
    pieces_df = stage(pieces_df.withColumns(initial_positions))
    length = F.col("length")
    length_counts = dict(
        pieces_df.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    length_counts.pop(capacity, None)
    if not length_counts:
        return pieces_df
    patterns = [*minimum_slack_patterns(length_counts, capacity)]
    index_col = unique_column_name(pieces_df, "number")
    indexed_df = _number_pieces(
        pieces_df.filter(length < capacity), length_counts, cell_pieces, index_col
    )
    n_packed_sequences = sum(repeats for _, repeats in patterns)
    full_pieces_df = pieces_df.filter(length == capacity)
    full_pieces_df = full_pieces_df.withColumn(
        "sequence_id", F.col("sequence_id") + n_packed_sequences
    )
    return full_pieces_df.unionByName(
        _assign_positions(indexed_df, patterns, index_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id` with `doc_ids`, `offsets`, `ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _number_pieces(
    pieces_df: DataFrame,
    length_counts: Mapping[int, int],
    cell_pieces: int,
    index_col: str,
) -> DataFrame:
    """Assign each piece a consecutive zero-based index, ordered by ascending length."""
    salt_col = unique_column_name(pieces_df, "cell")
    length = F.col("length").cast("int")
    histogram = [length_counts.get(size, 0) for size in range(max(length_counts) + 1)]
    n_salts = array_literal(
        (count // cell_pieces + 1 for count in histogram), "bigint"
    )[length]
    n_shorter = array_literal(lengths_to_bounds(histogram).tolist(), "bigint")[length]
    salted_df = pieces_df.withColumn(
        salt_col, F.pmod(F.xxhash64("sequence_id"), n_salts)
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    group_sizes_df = salted_df.groupBy("length", salt_col).count()
    start_indices_df = stage(
        group_sizes_df.select(
            "length", salt_col, (n_shorter + n_preceding).alias(index_col)
        )
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy("sequence_id")
        )
        - 1
    )
    joined_df = salted_df.join(start_indices_df, ["length", salt_col])
    return joined_df.withColumn(index_col, F.col(index_col) + local_index).drop(
        salt_col
    )


def _assign_positions(
    indexed_df: DataFrame, patterns: list[tuple[list[int], int]], index_col: str
) -> DataFrame:
    """Map each piece's index to a `sequence_id` and `offset`.

    A segment is the set of slots for one piece length across all sequences of one pattern. Segments
    cover consecutive index ranges, ordered by piece length.
    """
    segments, sequence_id = [], 0
    for lengths, repeats in patterns:
        offset = 0
        for length, slots_per_sequence in Counter(lengths).items():
            segments.append(
                (
                    length,
                    sequence_id,
                    offset,
                    slots_per_sequence,
                    slots_per_sequence * repeats,
                )
            )
            offset += slots_per_sequence * length
        sequence_id += repeats
    _, *fields, sizes = zip(*sorted(segments))
    segment_starts = lengths_to_bounds(sizes).tolist()
    segment_col = unique_column_name(indexed_df, "stretch")
    segment_start, sequence_id, offset, slots_per_sequence = (
        array_literal(values, "bigint")[F.col(segment_col)]
        for values in (segment_starts, *fields)
    )
    slot = F.col(index_col) - segment_start
    position_columns = {
        "sequence_id": sequence_id + F.call_function("div", slot, slots_per_sequence),
        "offset": offset + slot % slots_per_sequence * F.col("length"),
    }
    segmented_df = indexed_df.withColumn(
        segment_col, count_below(segment_starts, F.col(index_col) + 1) - 1
    )
    return segmented_df.withColumns(position_columns).drop(index_col, segment_col)


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern's piece lengths and the number of consecutive bins using it."""
    remaining_counts = dict(length_counts)
    available_lengths = sorted(length_counts)
    while available_lengths:
        longest = available_lengths[-1]
        remaining_counts[longest] -= 1
        lengths = [
            longest,
            *_find_best_fit(capacity - longest, available_lengths, remaining_counts),
        ]
        remaining_counts[longest] += 1
        pattern_counts = Counter(lengths)
        repeats = min(
            remaining_counts[length] // count
            for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining_counts[length] -= repeats * count
            if not remaining_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        yield lengths, repeats


def _find_best_fit(
    free_capacity: int,
    available_lengths: list[int],
    remaining_counts: Mapping[int, int],
) -> list[int]:
    """Return the combination of lengths with the largest sum not exceeding `free_capacity`.

    Bit `n` of `slack_mask` is set if some combination leaves `n` tokens of capacity unused. Longer
    pieces are tried first, saving shorter, easier-to-fit pieces for later bins.
    """
    slack_mask = 1 << free_capacity
    steps = []
    for index in reversed(range(bisect_right(available_lengths, free_capacity))):
        length = available_lengths[index]
        for _ in range(remaining_counts[length]):
            next_mask = slack_mask | slack_mask >> length
            if next_mask == slack_mask:
                break
            steps.append((length, slack_mask))
            slack_mask = next_mask
        if slack_mask & 1:
            break
    target_bit = slack_mask & -slack_mask
    selected_lengths = []
    for length, previous_mask in reversed(steps):
        if not previous_mask & target_bit:
            selected_lengths.append(length)
            target_bit <<= length
    return selected_lengths
