"""Entity resolution: group listings by company using shared codes and chains of symbol renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.components import connected_components
from ebbline.operators.skew import join_skewed
from ebbline.workspace import materialize


def find_identity_groups(listings: DataFrame) -> DataFrame:
    """Return each listing's group ID (its minimum `listing_id`) and the group's row and code counts.

    Listings are linked if they share a code, as either symbol or ticker. Codes are the graph's
    nodes and listings are its edges, which avoids a pairwise self-join on frequent codes.
    Skew-aware joins keep a frequent code or a large group from being shuffled to a single task.
    """
    symbol, ticker = (F.nullif(F.col(name), F.lit("")) for name in ("symbol", "ticker"))
    listing_codes = listings.select(
        "listing_id",
        F.coalesce(symbol, ticker).alias("left"),
        F.coalesce(ticker, symbol).alias("right"),
    )
    edges = listing_codes.filter(F.col("left").isNotNull())
    labels = materialize(connected_components(edges)).withColumnRenamed("node", "left")
    members = join_skewed(edges, labels, ["left"], "listing_id", "left").select(
        "listing_id", F.coalesce("component", "left").alias("component")
    )
    code_counts = labels.groupBy("component").agg(F.count("*").alias("group_codes"))
    groups = materialize(
        members.groupBy("component")
        .agg(F.min("listing_id").alias("group_id"), F.count("*").alias("group_rows"))
        .join(code_counts, "component", "left")
        .fillna({"group_codes": 1})
    )
    listings_without_codes = listing_codes.filter(F.col("left").isNull()).select(
        "listing_id",
        F.col("listing_id").alias("group_id"),
        F.lit(1).alias("group_rows"),
        F.lit(0).alias("group_codes"),
    )
    grouped_listings = join_skewed(members, groups, ["component"], "listing_id")
    return grouped_listings.drop("component").unionByName(listings_without_codes)
