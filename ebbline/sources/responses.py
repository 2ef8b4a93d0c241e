"""Two-phase readers for vendor responses in a Parquet table or landed files.

Most responses are superseded, and their bodies account for nearly all of the data volume. A job
therefore first filters the `headers` (`payload_id`, `ticker`, `fetched_at`), then summarizes only
the selected bodies, in the same task that reads them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.parsing import percent_decode
from ebbline.operators.sieve import Sieve
from ebbline.sources.landed import LandedFiles
from ebbline.sources.schemas import PRICE_PAYLOADS
from ebbline.sources.tables import read_table, ensure_parallelism

# Transforms each response into rows independently, preserving its `payload_id` and `ticker`.
SummaryFn = Callable[[DataFrame], DataFrame]

_RESPONSE_KEY = ["ticker", "payload_id"]


class StoredResponses:
    """Reader for a Parquet table with one response per row."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = read_table(spark, path, PRICE_PAYLOADS)
        self.headers = self._table.drop("body")

    def read(self) -> DataFrame:
        """Read all responses, including their bodies."""
        return ensure_parallelism(self._table, "payload_id")

    def summarize(
        self, selected_headers: DataFrame, summary_fn: SummaryFn
    ) -> DataFrame:
        """Apply `summary_fn` to the responses in `selected_headers`, each selected at most once.

        A runtime filter on the IDs drops other responses during the scan. Its few false positives
        are removed after summarizing, so bodies never enter a join, however many are selected.
        """
        selected_keys = selected_headers.select(*_RESPONSE_KEY)
        candidates = Sieve(selected_keys, *_RESPONSE_KEY, reused=False).keep(
            self._table, *_RESPONSE_KEY
        )
        return summary_fn(
            ensure_parallelism(candidates, "payload_id", scan=self._table)
        ).join(selected_keys, _RESPONSE_KEY)


class LandedResponses:
    """Reader for one-response files matching a glob like `landing/*.json` in `ticker=SYMBOL` directories.

    `fetched_at` is the file's modification time, and an empty file represents a failed response.
    The ID is parsed from file names like `payload_id=17.json` and otherwise defaults to a hash of
    the path. The headers also include each file's `path` and `length`.
    """

    def __init__(self, spark: SparkSession, pattern: str) -> None:
        self._files = LandedFiles(spark, pattern, recursive=True)
        parsed_id = F.regexp_extract(
            "path", r"/payload_id=(-?\d+)\.[^/.]*\z", 1
        ).try_cast("bigint")
        self.headers = self._files.listing.filter(
            F.col("path").rlike("/ticker=[^/]*/")
        ).select(
            F.coalesce(parsed_id, F.xxhash64("path")).alias("payload_id"),
            percent_decode(F.regexp_extract("path", "(?s).*/ticker=([^/]*)/", 1)).alias(
                "ticker"
            ),
            F.col("modified_at").alias("fetched_at"),
            "path",
            "length",
        )

    def read(self) -> DataFrame:
        """Read all responses, including their bodies."""
        return self._with_bodies(self.headers)

    def summarize(
        self, selected_headers: DataFrame, summary_fn: SummaryFn
    ) -> DataFrame:
        """Apply `summary_fn` to the responses in `selected_headers`, opening only those files."""
        return summary_fn(self._with_bodies(selected_headers))

    def _with_bodies(self, headers: DataFrame) -> DataFrame:
        return self._files.with_bodies(headers).select(*PRICE_PAYLOADS.names)


def open_responses(spark: SparkSession, path: str) -> StoredResponses | LandedResponses:
    """Return a landed-file reader if `path` ends in `.json`, otherwise a Parquet table reader."""
    is_json = path.lower().endswith(".json")
    return LandedResponses(spark, path) if is_json else StoredResponses(spark, path)
