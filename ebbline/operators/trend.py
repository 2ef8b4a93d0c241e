"""Linear price trends. Closes are regressed on the bar index `n`, never on the date."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.series import BY_TICKER, Series

# The robust slope search converges once it can move the line's endpoint by less than this.
_ROBUST_FIT_TOLERANCE = 1e-9


def numbered_closes(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Drop bars with a null close and add a consecutive zero-based index `n`."""
    return bars.filter(F.col("close").isNotNull()).withColumn("n", series.ordinal())


def with_trend(
    closes: DataFrame, series: Series = BY_TICKER, fit_on: Column | None = None
) -> DataFrame:
    """Add the least-squares `slope` and `intercept`, the fitted `trend` and `detrended_price`.

    The line is fitted on the rows matching `fit_on` (all by default) and extrapolated to the rest.
    A single close gives a slope of zero.
    """
    train_close = F.col("close") if fit_on is None else F.when(fit_on, F.col("close"))
    slope = F.regr_slope(train_close, "n").over(series.whole)
    intercept = F.regr_intercept(train_close, "n").over(series.whole)
    coefficients = {
        "slope": F.coalesce(slope, F.lit(0.0)),
        "intercept": F.coalesce(intercept, F.avg(train_close).over(series.whole)),
    }
    return (
        closes.withColumns(coefficients)
        .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("n"))
        .withColumn("detrended_price", F.col("close") - F.col("trend"))
    )


def detrend(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Subtract each series' linear trend, and add `detrended_price_adj` shifted to a minimum of 0.

    The fit uses the whole series, so early rows depend on later bars.
    """
    min_residual = F.min("detrended_price").over(series.whole)
    return with_trend(numbered_closes(bars, series), series).withColumn(
        "detrended_price_adj", F.col("detrended_price") + F.abs(min_residual)
    )


def detrend_causally(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Detrend without look-ahead, subtracting the slope fitted to date from each price change."""
    running_slope = F.regr_slope("close", "n").over(series.running)
    excess_change = F.coalesce(series.change("close") - running_slope, F.lit(0.0))
    return (
        numbered_closes(bars, series)
        .withColumn("_excess", excess_change)
        .withColumn("detrended_price_adj", F.sum("_excess").over(series.running))
        .drop("_excess")
    )


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def fit_linear_trend(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Return one row per series with its bar count, date range, trend coefficients and `rmse`."""
    return (
        with_trend(numbered_closes(bars, series), series)
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("bars"),
            F.min(series.order).alias("first_date"),
            F.max(series.order).alias("last_date"),
            F.any_value("slope").alias("slope"),
            F.any_value("intercept").alias("intercept"),
            _root_mean_square(F.col("detrended_price")).alias("rmse"),
        )
    )


def trend_holdout(
    bars: DataFrame, holdout_bars: int = 20, series: Series = BY_TICKER
) -> DataFrame:
    """Compare the trend with a naive last-close forecast over the last `holdout_bars` closes.

    Series with fewer training closes than holdout closes are dropped.
    """
    n, train_bars = F.col("n"), F.col("train_bars")
    closes = (
        numbered_closes(bars, series)
        .withColumn("train_bars", F.count("*").over(series.whole) - holdout_bars)
        .filter(train_bars >= holdout_bars)
    )
    last_train_close = F.max(F.when(n == train_bars - 1, F.col("close"))).over(
        series.whole
    )
    return (
        with_trend(closes, series, fit_on=n < train_bars)
        .withColumn("naive_error", F.col("close") - last_train_close)
        .filter(n >= train_bars)
        .groupBy(*series.keys, "train_bars", "slope", "intercept")
        .agg(
            _root_mean_square(F.col("detrended_price")).alias("trend_rmse"),
            _root_mean_square(F.col("naive_error")).alias("naive_rmse"),
        )
    )


def rolling_detrend(
    bars: DataFrame, width: int = 250, series: Series = BY_TICKER
) -> DataFrame:
    """Detrend each bar by a rolling regression on the last `width` closes, dropping partial windows.

    The series is split into blocks of `width` rows, so each window is a prefix of one block plus a
    suffix of the previous one. The cost is independent of the width, and since no sum extends
    beyond a block, rounding error doesn't accumulate along the series.
    """
    if width < 2:
        raise ValueError(f"a line needs at least 2 closes, got a width of {width}")
    close, offset = F.col("close"), F.col("n") % width
    block_series = series.split_by("_block")
    terms = {"sum": close, "moment": close * offset}
    prefix_sums = {
        f"_head_{name}": F.sum(term).over(block_series.running)
        for name, term in terms.items()
    }
    suffix_sums = {
        f"_tail_{name}": F.sum(term).over(block_series.whole)
        - prefix_sums[f"_head_{name}"]
        for name, term in terms.items()
    }
    suffix_sum, suffix_moment = (
        F.coalesce(series.previous(name, width), F.lit(0.0)) for name in suffix_sums
    )

    # Positions are relative to the start of the current block, so those in the suffix are negative.
    total = F.col("_head_sum") + suffix_sum
    moment = F.col("_head_moment") + suffix_moment - width * suffix_sum
    half_width = (width - 1) / 2
    slope = (moment - (offset - half_width) * total) / (width * (width**2 - 1) / 12)
    return (
        numbered_closes(bars, series)
        .withColumn("_block", F.floor(F.col("n") / width))
        .withColumns({**prefix_sums, **suffix_sums})
        .withColumns({"slope": slope, "trend": total / width + slope * half_width})
        .filter(F.col("n") >= width - 1)
        .select(*series.keys, series.order, "close", "slope", "trend")
        .withColumn("detrended_price", close - F.col("trend"))
    )


def robust_trend(bars: DataFrame, series: Series = BY_TICKER) -> DataFrame:
    """Return one row per series with its least absolute deviations line, which is robust to outliers.

    The fit is iterative, so it runs in NumPy, vectorized across equal-length series in a batch.
    """

    @F.arrow_udf("slope double, intercept double, mean_abs_error double")
    def fit_batch(closes: pa.Array) -> pa.Array:
        values = closes.values.to_numpy()
        offsets = closes.offsets.to_numpy()
        sizes = np.diff(offsets)
        results = np.empty((3, len(closes)))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            results[:, rows] = _fit_least_absolute_deviations(
                values[offsets[rows, None] + np.arange(size)]
            )
        return pa.StructArray.from_arrays(
            [*results], ["slope", "intercept", "mean_abs_error"]
        )

    bar_count = F.size("closes").cast("bigint")
    return (
        series.as_arrays(bars.filter(F.col("close").isNotNull()), "closes", "close")
        .select(
            *series.keys,
            bar_count.alias("bars"),
            fit_batch("closes.close").alias("line"),
        )
        .select(*series.keys, "bars", "line.*")
    )


def _fit_least_absolute_deviations(
    closes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slope, intercept and mean absolute error of the best-fit line for each row.

    Bisects on the slope; for any slope, the optimal intercept is the median residual. The error is
    convex in the slope, and decreases as the slope increases while the positions of the closes
    above the line sum to more than the positions of those below it.
    """
    size = closes.shape[1]
    positions, half = np.arange(size), size // 2
    changes = np.diff(closes) if half else np.zeros_like(closes)
    low = changes.min(axis=1)
    high = changes.max(axis=1)
    while True:
        slope = (low + high) / 2
        is_active = (
            (low < slope)
            & (slope < high)
            & ((high - low) * size > _ROBUST_FIT_TOLERANCE)
        )
        if not is_active.any():
            break
        partition_idx = np.argpartition(
            closes[is_active] - slope[is_active, None] * positions, half
        )
        slope_too_low = partition_idx[:, -half:].sum(axis=1) > partition_idx[
            :, :half
        ].sum(axis=1)
        low[is_active] = np.where(slope_too_low, slope[is_active], low[is_active])
        high[is_active] = np.where(slope_too_low, high[is_active], slope[is_active])
    residuals = closes - slope[:, None] * positions
    intercept = np.median(residuals, axis=1)
    return slope, intercept, np.abs(residuals - intercept[:, None]).mean(axis=1)
