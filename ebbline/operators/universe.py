"""The listings dimension table: symbol eligibility for the screen, and company attributes.

The table grows with the market, so no join here uses a broadcast hint. Spark chooses a broadcast
join automatically whenever the measured size allows it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.settings import ScreenSettings

UNKNOWN_INDUSTRY = "Unknown"


def is_screened(settings: ScreenSettings) -> Column:
    """Check whether a listing is outside the excluded industry. A null industry counts as outside."""
    return ~F.col("industry").eqNullSafe(settings.excluded_industry)


def get_eligible_tickers(listings: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return the distinct symbols with a screened listing, as `ticker` to match the price tables."""
    screened_df = listings.filter(is_screened(settings) & F.col("symbol").isNotNull())
    return screened_df.select(F.col("symbol").alias("ticker")).distinct()


def filter_eligible(
    df: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Keep the rows of `df` whose ticker is an eligible symbol."""
    return df.join(get_eligible_tickers(listings, settings), "ticker", "left_semi")


def get_invalid_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that have no symbol to request prices for, with a `reason` column."""
    return listings.filter(F.col("symbol").isNull()).withColumn(
        "reason", F.lit("no_symbol")
    )


def deduplicate_symbols(listings: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Return one row per symbol, from its first screened listing or, failing that, its first listing."""
    sort_key = F.struct(
        (~is_screened(settings)).alias("excluded"),
        "listing_id",
        "company_name",
        "industry",
    )
    return (
        listings.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min(sort_key).alias("chosen"), F.count("*").alias("listing_rows"))
        .select(
            "symbol",
            "chosen.company_name",
            F.coalesce("chosen.industry", F.lit(UNKNOWN_INDUSTRY)).alias("industry"),
            (~F.col("chosen.excluded")).alias("eligible"),
            "listing_rows",
        )
    )


def build_universe(listings: DataFrame, settings: ScreenSettings) -> DataFrame:
    """Deduplicate symbols and add `ticker_matches`, the number of listings an alert would join to.

    With no match, the symbol's alerts lack company details. With several, they are duplicated.
    """
    match_counts_df = listings.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count("*").alias("ticker_matches")
    )
    return (
        deduplicate_symbols(listings, settings)
        .join(match_counts_df, "symbol", "left")
        .fillna({"ticker_matches": 0})
    )


def with_industry(
    df: DataFrame, listings: DataFrame, settings: ScreenSettings
) -> DataFrame:
    """Add the `industry` of each row's ticker, defaulting to 'Unknown'."""
    industries_df = deduplicate_symbols(listings, settings).select(
        F.col("symbol").alias("ticker"), "industry"
    )
    return df.join(industries_df, "ticker", "left").fillna(
        {"industry": UNKNOWN_INDUSTRY}
    )


def with_company(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `listing_id`, `company_name` and `industry` from every listing with the row's ticker.

    The join key is the listings' `ticker` column, not `symbol`, and excluded listings also match.
    """
    companies_df = listings.select("ticker", "listing_id", "company_name", "industry")
    return df.join(companies_df, "ticker", "left")
