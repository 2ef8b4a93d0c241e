"""Global row numbering with a bounded number of rows per task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal
from ebbline.functions.numeric import TOLERANCE
from ebbline.workspace import materialize, stage

# Inputs up to this size use a single partition, so no range bounds need sampling or reconciling.
MAX_RANGE_ROWS = 50_000

# `monotonically_increasing_id` stores the row index within a partition in this many low bits, and
# the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def with_global_row_number(
    frame: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number in ascending `order`.

    Rows are range-sorted and numbered within each partition, and only the partition sizes are
    collected. The checkpoint keeps those numbers valid if an executor is lost in between.
    """
    numbered = _range_sort_with_ids(frame, order, name)
    return _add_partition_offsets(
        numbered,
        name,
        dict(numbered.groupBy(_extract_partition_id(name)).count().collect()),
    )


def with_tied_position(
    frame: DataFrame,
    order: Sequence[str],
    inexact: Sequence[str],
    name: str,
    max_range_rows: int = MAX_RANGE_ROWS,
) -> DataFrame:
    """Like `with_global_row_number`, but treat near-equal values in `inexact` columns as ties.

    Among rows that tie in all earlier `order` columns, a new tie group starts only where the gap to
    the previous value exceeds the tolerance. If a sort reveals unequal values in one group, they are
    all set to the group's minimum and sorted again. This happens at most once per column.

    The input is staged and counted first. Up to `max_range_rows` rows get the same numbers from
    plain window functions, which saves three shuffles and a checkpoint in a daily run or micro-batch.
    """
    frame = stage(frame)
    if frame.count() <= max_range_rows:
        return _number_in_single_partition(frame, order, inexact, name)
    tie_keys = {column: f"_tied_{column}" for column in inexact}
    order = [tie_keys.get(column, column) for column in order]
    tie_states = {
        key: _tie_state(order[: order.index(key)], key, name)
        for key in tie_keys.values()
    }
    frame = frame.withColumns({key: F.col(column) for column, key in tie_keys.items()})
    boundary_aggs = [
        F.struct(
            F.min_by(key, name), F.max_by(key, name), F.bool_or(f"{key}.blurred")
        ).alias(key)
        for key in tie_states
    ]
    while True:
        frame = _range_sort_with_ids(frame, order, name).withColumn(
            "_range", _extract_partition_id(name)
        )
        by_partition = frame.withColumns(tie_states).groupBy("_range")
        partition_stats = sorted(
            by_partition.agg(F.count("*"), *boundary_aggs).collect()
        )
        for key, state in tie_states.items():
            if tie_starts := _get_partition_tie_starts(
                {row[0]: row[key] for row in partition_stats}
            ):
                tie_start = array_literal(tie_starts, "double")[F.col("_range")]
                frame = frame.withColumn(key, F.coalesce(state["smallest"], tie_start))
                break
        else:
            sizes = {row[0]: row[1] for row in partition_stats}
            return _add_partition_offsets(frame, name, sizes).drop(
                "_range", *tie_states
            )


def _number_in_single_partition(
    frame: DataFrame, order: Sequence[str], inexact: Sequence[str], name: str
) -> DataFrame:
    df = frame.coalesce(1).withColumn("_range", F.spark_partition_id())
    sort_keys = []
    for key in order:
        if key in inexact:
            window = Window.partitionBy("_range", *sort_keys).orderBy(key)
            value = F.col(key)
            is_group_start = F.coalesce(
                value - F.lag(value).over(window) > TOLERANCE, value.isNotNull()
            )
            key = f"_tied_{key}"
            df = df.withColumn(key, is_group_start).withColumn(
                key, F.count_if(key).over(window)
            )
        sort_keys.append(key)
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*sort_keys))
    return df.select(*frame.columns, row_number.cast("bigint").alias(name))


def _range_sort_with_ids(
    frame: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    # A range sort reads its input twice. Shuffling first ensures the input is computed only once.
    sorted_df = frame.hint("rebalance").orderBy(*order)
    return materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))


def _extract_partition_id(name: str) -> Column:
    return F.shiftright(name, _ROW_INDEX_BITS).cast("int")


def _add_partition_offsets(
    numbered: DataFrame, name: str, sizes: Mapping[int, int]
) -> DataFrame:
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    local_index = F.col(name).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return numbered.withColumn(
        name,
        array_literal(offsets, "bigint")[_extract_partition_id(name)] + local_index,
    )


def _tie_state(prefix_keys: Sequence[str], key: str, name: str) -> Column:
    """Build a row's tie group state. `smallest` is null for the first group in each partition."""
    window = Window.partitionBy("_range").orderBy(name)
    prefix = F.struct(F.lit(0), *prefix_keys)
    value = F.col(key)
    gap = value - F.lag(value).over(window)
    is_group_start = (prefix != F.lag(prefix).over(window)) | (gap > TOLERANCE)
    return F.struct(
        prefix.alias("prefix"),
        value.alias("value"),
        F.last(F.when(is_group_start, value), ignorenulls=True)
        .over(window)
        .alias("smallest"),
        (~is_group_start & (gap > 0)).alias("blurred"),
    )


def _get_partition_tie_starts(boundaries: Mapping[int, Row]) -> list[float | None]:
    """Return the minimum of each partition's first tie group, or an empty list if all ties are exact."""
    tie_starts = {}
    any_inexact = False
    prev_last = None
    group_min = None
    for index, (first, last, has_inexact) in boundaries.items():
        same_group = (
            prev_last
            and prev_last.prefix == first.prefix
            and first.value - prev_last.value <= TOLERANCE
        )
        tie_starts[index] = group_min if same_group else first.value
        any_inexact = (
            any_inexact or has_inexact or (same_group and first.value > prev_last.value)
        )
        prev_last = last
        group_min = tie_starts[index] if last.smallest is None else last.smallest
    return [*map(tie_starts.get, range(max(tie_starts) + 1))] if any_inexact else []
