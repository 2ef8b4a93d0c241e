"""Readers for the five raw inputs.

A path is read as a Parquet table unless it has the extension of a text format that the input also
supports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.newest import get_latest_per_key
from ebbline.sources import schemas
from ebbline.sources.landed import LandedFiles
from ebbline.sources.responses import open_responses
from ebbline.sources.tables import check_schema, repartition_scan, read_table

# Maps the headers of the manually maintained listing sheet to column names.
_SHEET_COLUMN_MAPPING = {
    "Symbol2": "symbol",
    "Ticker": "ticker",
    "Company Name": "company_name",
    "Industry": "industry",
}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the vendor's raw price records."""
    return read_table(spark, path, schemas.PRICE_FEED)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the log of daily runs."""
    return read_table(spark, path, schemas.SCREEN_RUNS)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the listing sheet from a Parquet table or a `.csv` export.

    An export may use the sheet's original headers, in any order. If it has no `listing_id` column,
    rows are assigned increasing IDs in file order.
    """
    if not path.lower().endswith(".csv"):
        return read_table(spark, path, schemas.LISTINGS)
    sheet = spark.read.csv(path, header=True, multiLine=True, escape='"')
    sheet = sheet.withColumnsRenamed(_SHEET_COLUMN_MAPPING)
    has_id = "listing_id" in sheet.columns
    listing_id = (
        F.col("listing_id").cast("bigint")
        if has_id
        else F.monotonically_increasing_id()
    )
    sheet = sheet.withColumn("listing_id", listing_id)
    check_schema(sheet, schemas.LISTINGS, path)
    return sheet.select(*schemas.LISTINGS.names)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all vendor responses from a Parquet table or landed files such as `landing/*.json`.

    Use `open_responses` to read only a subset.
    """
    return open_responses(spark, path).read()


def read_research_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded price histories from a Parquet table or files such as `downloads/*.csv`.

    Returns one row per file, because layouts differ and each file must be parsed by its own header.
    Table rows are repartitioned by file name while still compact text, so the parsed lines need no
    shuffle. Landed files are opened once each, or not at all if only their names are used. Files
    with the same name in several directories, as in `downloads/*/*.csv`, are deduplicated to the
    most recently modified one.
    """
    if not path.lower().endswith(".csv"):
        return repartition_scan(
            read_table(spark, path, schemas.RESEARCH_FILES), "file_name"
        )
    files = LandedFiles(spark, path)
    file_listing = files.listing.withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )
    latest_files = get_latest_per_key(
        file_listing, ["file_name"], ["modified_at", "path"]
    )
    return files.with_bodies(latest_files).select(*schemas.RESEARCH_FILES.names)
