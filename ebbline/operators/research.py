"""Parse downloaded price history CSV files whose column order varies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.parsing import (
    DECIMAL_NUMBER,
    split_csv_line,
    finite_number,
    parse_first_field_date,
    unquote,
    whole_number,
)
from ebbline.operators.series import Series

BY_FILE = Series(keys=("file_name",))

# Required column headers. The date is always the first column, regardless of its header.
CLOSE_HEADING, VOLUME_HEADING = "Close", "Volume"


def _ticker_from_file_name() -> Column:
    return F.regexp_replace("file_name", r"\.csv\z", "").alias("ticker")


def get_file_tickers(files: DataFrame) -> DataFrame:
    """Return each file name and the ticker derived from it."""
    return files.select("file_name", _ticker_from_file_name())


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add the 1-based positions of each file's close and volume columns, or 0 if missing."""
    header = F.regexp_replace(F.substring_index("body", "\n", 1), r"^\x{FEFF}|\r\z", "")
    column_names = F.transform(split_csv_line(header), unquote)
    return files.withColumns(
        {
            "close_at": F.array_position(column_names, CLOSE_HEADING).cast("int"),
            "volume_at": F.array_position(column_names, VOLUME_HEADING).cast("int"),
        }
    )


def parse_research_lines(files: DataFrame) -> DataFrame:
    """Parse each file in one pass into a row per line, with typed values or a reject `reason`.

    Blank lines and the header are skipped. A file that is rejected as a whole yields one row with
    its reason and a null `line_no`. The raw `line` text is retained only for rejected lines.
    """
    has_required_columns = (F.col("close_at") > 0) & (F.col("volume_at") > 0)
    file_reject_reason = (
        F.when(F.col("body").isNull(), "unreadable_file")
        .when(F.col("body") == "", "empty_file")
        .when(~has_required_columns, "missing_column")
        .when(~F.col("body").rlike(r"\n[^\r\n]"), "no_lines")
    )
    lines = F.when(F.col("reason").isNull(), F.split("body", r"\r?\n"))
    parsers = {"close": finite_number, "volume": whole_number}
    is_date_null = F.col("date").isNull()
    return (
        _with_column_positions(files)
        .withColumn("reason", file_reject_reason)
        .select("*", F.posexplode_outer(lines).alias("index", "line"))
        .filter(
            F.col("index").isNull() | ((F.col("index") > 0) & (F.col("line") != ""))
        )
        .withColumns(
            {
                "date": parse_first_field_date(F.col("line")),
                "fields": split_csv_line(F.col("line")),
            }
        )
        .withColumns(
            {name: F.get("fields", F.col(f"{name}_at") - 1) for name in parsers}
        )
        .withColumns({name: unquote(F.col(name)) for name in parsers})
        .select(
            "file_name",
            F.coalesce("reason", F.when(is_date_null, "bad_date")).alias("reason"),
            (F.col("index") + 1).alias("line_no"),
            F.when(is_date_null, F.col("line")).alias("line"),
            "date",
            *(
                parse(F.col(name), DECIMAL_NUMBER).alias(name)
                for name, parse in parsers.items()
            ),
        )
    )


def get_research_prices(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_research_lines` by file and date, keeping the last line."""
    return (
        parsed_lines.filter(F.col("date").isNotNull())
        .groupBy("file_name", "date")
        .agg(*(F.max_by(name, "line_no").alias(name) for name in ("close", "volume")))
        .select("file_name", _ticker_from_file_name(), "date", "close", "volume")
    )


def research_rejects(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines and files. `line_no` is 1-based and counts the header."""
    return parsed_lines.filter(F.col("date").isNull()).select(
        "file_name", "reason", "line_no", "line"
    )


def parse_research_files(files: DataFrame) -> DataFrame:
    """Parse files directly into prices, for callers that don't need the rejects."""
    return get_research_prices(parse_research_lines(files))
