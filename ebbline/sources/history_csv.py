"""Lossless export and import of the signal history as a directory of CSV files with headers."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.schemas import SIGNAL_HISTORY
from ebbline.sources.tables import check_schema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_history_csv(history: DataFrame, path: str) -> None:
    """Overwrite the CSV export at `path`. An empty history still writes a header-only file."""
    check_schema(history, SIGNAL_HISTORY, "signal history")
    history.select(*SIGNAL_HISTORY.names).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, failing on a mismatched header or a malformed record."""
    reader = spark.read.schema(SIGNAL_HISTORY).options(**_CSV_OPTIONS)
    history = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    # The CSV reader parses empty strings as null, but a ticker is never null.
    return history.fillna({"ticker": ""})
