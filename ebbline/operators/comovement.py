"""Groups of stocks within an industry whose daily returns are correlated."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import simple_return
from ebbline.operators.components import connected_components, find_component_roots
from ebbline.operators.series import BY_TICKER
from ebbline.operators.skew import join_skewed
from ebbline.workspace import materialize

BLOCK_TICKERS = 1024

# A variance below this fraction of the mean square is treated as rounding error and counts as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def find_comovement_groups(
    history: DataFrame,
    min_correlation: float = 0.5,
    min_common_days: int = 60,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return each ticker's degree (`links`) and connected component for one lookback's `history`.

    Two tickers in the same `industry` are linked if their return correlation exceeds
    `min_correlation` over at least `min_common_days` common days. Exact link counts require all
    pairwise correlations. To avoid a row per pair, each industry is split into blocks, and each
    block pair is processed by matrix multiplication in one task that emits one row per ticker.
    """
    daily_return = simple_return(BY_TICKER.previous("close"), F.col("close"))
    return_struct = F.struct(F.unix_date("date").alias("day"), "gain")
    ticker_returns = materialize(
        history.withColumn("gain", daily_return)
        .groupBy("ticker", "industry")
        .agg(
            F.collect_list(F.when(F.col("gain").isNotNull(), return_struct)).alias(
                "returns"
            )
        )
    )

    def correlate_block_pair(key: tuple, block_pair: pa.Table) -> pa.Table:
        stocks = pa.Table.from_struct_array(pc.list_flatten(block_pair["members"]))
        block_ids = stocks["block"].to_numpy()
        tickers = stocks["ticker"]
        x_idx, y_idx = (
            np.flatnonzero(block_ids == block_id.as_py()) for block_id in key[1:]
        )
        returns = _build_return_matrix(stocks["day"], stocks["gain"])
        adjacency = (
            _pairwise_correlations(returns[x_idx], returns[y_idx], min_common_days)
            > min_correlation
        )
        row_idx, col_idx = np.nonzero(
            np.triu(adjacency, 1) if key[1] == key[2] else adjacency
        )
        left, right = x_idx[row_idx], y_idx[col_idx]
        return pa.table(
            {
                "left": tickers,
                "right": tickers.take(find_component_roots(len(stocks), left, right)),
                "links": np.bincount(
                    np.concatenate([left, right]), minlength=len(stocks)
                ),
            }
        )

    has_variance = F.array_min("returns.gain") < F.array_max("returns.gain")
    is_eligible = (F.size("returns") >= min_common_days) & has_variance
    edges = materialize(
        _build_block_pairs(ticker_returns.filter(is_eligible), block_tickers)
        .groupBy("industry", "first_block", "second_block")
        .applyInArrow(correlate_block_pair, "left string, right string, links bigint")
    )
    link_counts = edges.groupBy(F.col("left").alias("ticker")).agg(
        F.sum("links").alias("links")
    )
    labels = connected_components(edges).withColumnRenamed("node", "ticker")
    members = materialize(
        ticker_returns.select("ticker", "industry")
        .join(link_counts, "ticker", "left")
        .fillna({"links": 0})
        .join(labels, "ticker", "left")
        .withColumn("component", F.coalesce("component", "ticker"))
    )
    groups = members.groupBy("component").agg(
        F.min("ticker").alias("group_ticker"), F.count("*").alias("group_size")
    )
    return join_skewed(members, materialize(groups), ["component"], "ticker").drop(
        "component"
    )


def _build_block_pairs(ticker_returns: DataFrame, block_tickers: int) -> DataFrame:
    """Hash tickers into blocks and emit each block's `members` once per block in its industry."""
    block_counts = ticker_returns.groupBy("industry").agg(
        F.ceil(F.count("*") / block_tickers).alias("blocks")
    )
    member = F.struct(
        "block",
        "ticker",
        *(F.col("returns")[field].alias(field) for field in ("day", "gain"))
    )
    return (
        join_skewed(ticker_returns, materialize(block_counts), ["industry"], "ticker")
        .withColumn("block", F.pmod(F.xxhash64("ticker"), F.col("blocks")))
        .groupBy("industry", "blocks", "block")
        .agg(F.collect_list(member).alias("members"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "industry",
            F.least("block", "partner").alias("first_block"),
            F.greatest("block", "partner").alias("second_block"),
            "members",
        )
    )


def _build_return_matrix(
    days: pa.ChunkedArray, daily_returns: pa.ChunkedArray
) -> np.ndarray:
    """Build a matrix with one row per stock and one column per day, using NaN for missing returns."""
    unique_days, col_idx = np.unique(
        pc.list_flatten(days).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
    matrix = np.full((len(days), len(unique_days)), np.nan)
    matrix[row_idx, col_idx] = pc.list_flatten(daily_returns).to_numpy()
    return matrix


def _pairwise_correlations(
    x_returns: np.ndarray, y_returns: np.ndarray, min_common_days: int
) -> np.ndarray:
    """Compute Pearson correlations between two matrices' rows on common days; NaN if undefined."""
    mask_x = np.isfinite(x_returns).astype(float)
    mask_y = np.isfinite(y_returns).astype(float).T
    x = np.where(mask_x, x_returns, 0)
    y = np.where(mask_y, y_returns.T, 0)
    common_days = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    scaled_sq_x = common_days * (x**2 @ mask_y)
    scaled_sq_y = common_days * (mask_x @ y**2)
    scaled_var_x = scaled_sq_x - sum_x**2
    scaled_var_y = scaled_sq_y - sum_y**2
    has_variance = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * scaled_sq_x) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * scaled_sq_y
    )
    denominator = np.sqrt(
        np.where(
            has_variance & (common_days >= min_common_days),
            scaled_var_x * scaled_var_y,
            np.nan,
        )
    )
    return (common_days * (x @ y) - sum_x * sum_y) / denominator
