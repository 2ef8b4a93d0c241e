"""Moving averages and rolling minima over time series, using only window functions."""

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import truncated_mean, to_wide_decimal
from ebbline.operators.series import BY_TICKER, Series

# Weights within a block range from e**-600 to 1, leaving headroom against underflow and overflow.
_BLOCK_LOG_RANGE = 600
# A weight below e**-70 (4e-31) is too small to affect a mean.
_NEGLIGIBLE_LOG_WEIGHT = 70


def rolling_mean(
    value: Column | str, window_size: int, series: Series = BY_TICKER
) -> Column:
    """Return the mean of the last `window_size` values, or null if any of them is missing."""
    window = series.ordered.rowsBetween(1 - window_size, Window.currentRow)
    # Unlike null, NaN propagates through a sum, which avoids a separate count per window frame.
    total = F.sum(F.coalesce(value, F.lit(math.nan))).over(window)
    return F.when(
        F.row_number().over(series.ordered) >= window_size,
        F.nanvl(total / window_size, F.lit(None)),
    )


def with_ewma(
    frame: DataFrame,
    value: str,
    decays: Mapping[str, float],
    series: Series = BY_TICKER,
    *,
    nulls_age: bool = False,
) -> DataFrame:
    """Add an exponentially weighted mean of `value` for each (column name, decay) in `decays`.

    A value k rows back has weight decay**k, and the result is normalized by the sum of the weights.
    Null rows forward-fill the previous mean and count towards k only if `nulls_age` is set.
    """
    running_window = series.running
    helper_columns = {
        "_clock": F.count("*" if nulls_age else value).over(running_window),
        "_least": F.min(value).over(running_window),
        "_most": F.max(value).over(running_window),
    }
    means_df, series = with_decaying_means(
        frame.withColumns(helper_columns), value, decays, "_clock", series
    )

    def finalize_mean(name: str) -> Column:
        # Clamp to the running min and max so rounding error can't shift a constant series' mean.
        mean = F.least(F.greatest(name, "_least"), "_most")
        if nulls_age:
            return F.last(F.when(F.isnotnull(value), mean), ignorenulls=True).over(
                series.running
            )
        return mean

    means_df = means_df.withColumns({name: finalize_mean(name) for name in decays})
    return means_df.drop(*helper_columns, *series.blocks)


def with_decaying_means(
    frame: DataFrame,
    value: str,
    decays: Mapping[str, float],
    counter_col: str,
    series: Series,
) -> tuple[DataFrame, Series]:
    """Add weighted means of `value` whose weights decay each time `counter_col` increments.

    This is the core of `with_ewma`, for callers that already have a running count. The means are
    valid on non-null rows, and on later rows until the counter increments. The returned `Series`
    describes the new sort order for further windows; the caller drops its `blocks` afterwards.

    A weighted mean is invariant to scaling all weights, so each row gets a fixed weight that grows
    with the counter, and the mean is a ratio of two running sums. Those weights would exceed the
    range of a double after a few thousand rows, so longer series are summed in blocks.
    """
    if not all(0 < decay < 1 for decay in decays.values()):
        raise ValueError(
            f"decays must lie strictly between 0 and 1, got {dict(decays)}"
        )
    rates = {name: -math.log(decay) for name, decay in decays.items()}
    block_size = int(_BLOCK_LOG_RANGE / max(rates.values()))
    if len(rates) > 1 and block_size * min(rates.values()) < _NEGLIGIBLE_LOG_WEIGHT:
        # No block size suits both the fastest and the slowest decay, so compute each separately.
        for name, decay in decays.items():
            frame, series = with_decaying_means(
                frame, value, {name: decay}, counter_col, series
            )
        return frame, series

    observation = F.col(value)
    remaining_rows = F.when(
        observation.isNotNull(), block_size - F.col(counter_col) % block_size
    )
    terms = {}
    for name, rate in rates.items():
        weight = F.exp(-rate * remaining_rows)
        block_decay = math.exp(-rate * block_size)
        terms[f"_weight_{name}"] = weight, block_decay
        terms[f"_total_{name}"] = weight * observation, block_decay
    means = {name: F.try_divide(f"_total_{name}", f"_weight_{name}") for name in rates}
    sums_df, series = _with_decayed_sums(frame, terms, counter_col, block_size, series)
    return sums_df.withColumns(means).drop(*terms), series


def _with_decayed_sums(
    frame: DataFrame,
    terms: Mapping[str, tuple[Column, float]],
    counter_col: str,
    block_size: int,
    series: Series,
) -> tuple[DataFrame, Series]:
    """Add the running sum of each term, scaled by the term's decay factor at each block boundary.

    Only the previous block's total is carried over, since earlier blocks are negligible.
    """
    if series.max_rows is not None and series.max_rows < block_size:
        sums = {
            name: F.sum(term).over(series.running) for name, (term, _) in terms.items()
        }
        return frame.withColumns(sums), series

    block_window = Series((*series.keys, "_block"), series.order).running
    ordered_by_block = Series(series.keys, "_block").ordered
    prior_blocks_window = ordered_by_block.rangeBetween(Window.unboundedPreceding, -1)
    is_block_end = F.col(counter_col) % block_size == block_size - 1
    zero = F.lit(0.0)
    block_sums, total_sums = {}, {}
    for name, (term, block_decay) in terms.items():
        block_sums[name] = F.sum(F.coalesce(term, zero)).over(block_window)
        block_sum = F.col(name)
        carry = F.last(F.when(is_block_end, block_sum), ignorenulls=True).over(
            prior_blocks_window
        )
        total_sums[name] = block_sum + F.coalesce(carry * block_decay, zero)
    blocks_df = frame.withColumn("_block", F.floor(F.col(counter_col) / block_size))
    return blocks_df.withColumns(block_sums).withColumns(total_sums), replace(
        series, blocks=("_block",)
    )


def with_trailing_integer_mean(
    frame: DataFrame, value: str, days: int, name: str, series: Series = BY_TICKER
) -> DataFrame:
    """Add the truncated mean of an integer column from `days` days ago through each row's date.

    The trailing sum is the difference of two exact running sums. A sliding window frame would make
    Spark re-aggregate the whole period for every row.
    """
    ordered_by_day = Window.partitionBy(*series.keys).orderBy("_day")
    running_window = ordered_by_day.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = ordered_by_day.rangeBetween(Window.unboundedPreceding, -days - 1)

    def trailing_total(aggregate: Column) -> Column:
        return aggregate.over(running_window) - F.coalesce(
            aggregate.over(expired_window), F.lit(0)
        )

    mean = truncated_mean(
        trailing_total(F.sum("_wide")), trailing_total(F.count(value))
    )
    return (
        frame.withColumns(
            {"_day": F.unix_date(series.order), "_wide": to_wide_decimal(F.col(value))}
        )
        .withColumn(name, mean)
        .drop("_day", "_wide")
    )


def with_trailing_min(
    frame: DataFrame, value: str, days: int, name: str, series: Series = BY_TICKER
) -> DataFrame:
    """Add the minimum `value` from `days` days ago through each row's date, in linear time.

    Dates are bucketed into blocks as long as the trailing period. Each period is then a prefix of
    the current block plus a suffix of the previous one, so two running minima cover it.
    """
    daily_series = Series(series.keys, "_day")
    block_series = daily_series.split_by("_block")
    reverse_window = Window.partitionBy(*block_series.keys).orderBy(F.desc("_day"))
    expired_window = daily_series.ordered.rangeBetween(
        Window.unboundedPreceding, -days - 1
    )
    suffix_min = F.struct("_block", F.min(value).over(reverse_window).alias("least"))
    # A period starts after the last expired row, or at the first row if none has expired.
    period_start = F.coalesce(
        F.last("_next_tail").over(expired_window),
        F.first("_tail").over(daily_series.running),
    )
    prev_block_min = F.when(
        F.col("_start._block") < F.col("_block"), F.col("_start.least")
    )
    return (
        frame.withColumn("_day", F.unix_date(series.order))
        .withColumn("_block", F.floor(F.col("_day") / (days + 1)))
        .withColumn("_head", F.min(value).over(block_series.running))
        .withColumn("_tail", suffix_min)
        .withColumn("_next_tail", daily_series.following("_tail"))
        .withColumn("_start", period_start)
        .withColumn(name, F.least("_head", prev_block_min))
        .drop("_day", "_block", "_head", "_tail", "_next_tail", "_start")
    )
