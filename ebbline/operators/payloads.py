"""Parsing and validation of vendor responses, each a JSON array of one ticker's daily records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.parsing import (
    JSON_NUMBER,
    finite_number,
    leading_day,
    whole_number,
)
from ebbline.functions.readings import evaluate_once
from ebbline.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from ebbline.operators.newest import get_latest_per_key
from ebbline.sources.schemas import PAYLOAD_RECORD, SPLIT_RECORD

PAYLOAD_PRECEDENCE = ("fetched_at", "payload_id")
RECORD_PRECEDENCE = (*PAYLOAD_PRECEDENCE, "record_no")

# An unquoted volume with a fraction or exponent. Spark would parse it as a double and lose precision.
_DECIMAL_VOLUME_PATTERN = (
    r'("volume"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_json_records(
    body: Column, record_schema: StructType = PAYLOAD_RECORD
) -> Column:
    """Parse `body` as exactly one complete JSON array of objects, or return null if it is not.

    On its own, `from_json` would accept a single object as a one-element array, ignore trailing
    text and skip over some syntax errors. Wrapping the body in an envelope that ends in a sentinel
    detects all three. The sentinel is the body's hash, so the body cannot spoof it.
    """
    sentinel = F.xxhash64(body).cast("string")
    normalized_body = F.regexp_replace(body, _DECIMAL_VOLUME_PATTERN, '$1"$2"')
    wrapped = F.concat(
        F.lit('{"parts":['),
        normalized_body,
        F.lit(',[{"date":"'),
        sentinel,
        F.lit('"}]]}'),
    )
    schema = f"parts array<array<{record_schema.simpleString()}>>, damage string"

    def extract_records(envelope: Column) -> Column:
        records = F.get(envelope["parts"], 0)
        trailer = F.get(F.get(envelope["parts"], 1), 0)
        is_complete = envelope["damage"].isNull() & (trailer["date"] == sentinel)
        return F.when(
            is_complete & F.forall(records, lambda record: record.isNotNull()), records
        )

    # Using a lambda makes Spark parse the body once, however often `extract_records` references it.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_records
    )[0]


def _cast_record_fields(raw: Column) -> dict[str, Column]:
    return {
        "date": leading_day(raw["date"]),
        **{name: finite_number(raw[name], JSON_NUMBER) for name in PRICE_COLUMNS},
        "volume": whole_number(raw["volume"], JSON_NUMBER),
    }


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one typed row per record, with a 0-based `record_no` and any `problem`.

    An invalid record's problem is 'bad_date' or 'bad_number' (in its close or volume). A response
    without records yields a single row with a null `record_no`, and the problem 'no_data' if it is
    an empty array or 'bad_payload' if it is malformed.
    """
    metadata_columns = ("payload_id", "ticker", "fetched_at")
    exploded = payloads.select(
        *metadata_columns, _parse_json_records(F.col("body")).alias("records")
    ).select(
        *metadata_columns,
        F.col("records").isNull().alias("unreadable"),
        F.posexplode_outer("records").alias("record_no", "raw"),
    )
    typed = exploded.withColumns(_cast_record_fields(F.col("raw")))

    def is_cast_failure(name: str) -> Column:
        return F.col("raw")[name].isNotNull() & F.col(name).isNull()

    problem = (
        F.when(F.col("unreadable"), "bad_payload")
        .when(F.col("record_no").isNull(), "no_data")
        .when(F.col("date").isNull(), "bad_date")
        .when(is_cast_failure("close") | is_cast_failure("volume"), "bad_number")
    )
    return typed.select(
        "payload_id",
        "record_no",
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        problem.alias("problem"),
        "fetched_at",
    )


def get_valid_payload_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed.filter(F.col("problem").isNull()).drop("problem")


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected records with their `reason`. A null `record_no` means the whole response."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "payload_id", "record_no", "ticker", F.col("problem").alias("reason")
    )


def get_payload_bars(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each ticker and day across all responses."""
    return get_latest_per_key(
        get_valid_payload_records(parsed), BAR_KEY, RECORD_PRECEDENCE
    )


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the header of each ticker's latest response."""
    return get_latest_per_key(headers, ["ticker"], PAYLOAD_PRECEDENCE)


def build_response_inventory(headers: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add a `status` to each response, indicating whether screening `tickers` would read it.

    The status is 'superseded' if the ticker has a newer response, 'unscreened' if the ticker is not
    in `tickers`, and 'current' otherwise.
    """
    screened = tickers.withColumn("status", F.lit("current"))
    latest = get_latest_headers(headers.select("ticker", *PAYLOAD_PRECEDENCE))
    latest = latest.join(screened, "ticker", "left").fillna({"status": "unscreened"})
    inventory = headers.join(latest, ["ticker", *PAYLOAD_PRECEDENCE], "left")
    return inventory.select(*headers.columns, "status").fillna({"status": "superseded"})


def judge_responses(payloads: DataFrame, *, with_splits: bool = False) -> DataFrame:
    """Validate each response, returning its `bars` in date order and the first rejection `reason`.

    Each response is validated within its own row, so its records are never shuffled. `with_splits`
    adds a `split_factor` to each bar, which defaults to 1 unless the record has a positive one.
    """
    record_schema = SPLIT_RECORD if with_splits else PAYLOAD_RECORD

    def parse_bar(raw: Column) -> Column:
        typed = _cast_record_fields(raw)
        fields = [typed[name].alias(name) for name in ("date", "close", "volume")]
        if with_splits:
            factor = finite_number(raw["splitFactor"], JSON_NUMBER)
            fields.append(
                F.when(factor > 0, factor).otherwise(1.0).alias("split_factor")
            )
        return F.struct(*fields)

    def count_non_null(array_column: str) -> Column:
        return F.size(F.array_compact(array_column))

    def has_cast_failures(name: str) -> Column:
        return count_non_null(f"bars.{name}") < count_non_null(f"records.{name}")

    reason = (
        F.when(F.col("records").isNull(), "bad_payload")
        .when(F.size("bars") == 0, "no_data")
        .when(count_non_null("bars.date") < F.size("bars"), "bad_date")
        .when(has_cast_failures("close") | has_cast_failures("volume"), "bad_number")
        .when(count_non_null("bars.volume") == 0, "no_volume")
        .when(F.size(F.array_distinct("bars.date")) < F.size("bars"), "duplicate_date")
    )
    return (
        payloads.withColumn(
            "records", evaluate_once(_parse_json_records(F.col("body"), record_schema))
        )
        .withColumn("bars", evaluate_once(F.transform("records", parse_bar)))
        .select(
            "ticker",
            "payload_id",
            F.sort_array("bars").alias("bars"),
            reason.alias("reason"),
        )
    )


def get_quarantined_tickers(
    validated_responses: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Return the `tickers` whose response is missing or invalid, with the rejection `reason`."""
    reason = F.when(F.col("payload_id").isNull(), "no_data").otherwise(F.col("reason"))
    return (
        tickers.join(validated_responses, "ticker", "left")
        .select("ticker", reason.alias("reason"), "payload_id")
        .filter(F.col("reason").isNotNull())
    )
