"""Strict parsing of strings into dates and numbers. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, partial dates, hexadecimal and type suffixes, so strings are
# validated against one of these patterns before casting.
JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
DECIMAL_NUMBER = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_SHORT_INTEGER = r"^[1-9]\d{0,17}\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PREFIX_PATTERN = f"^{_DATE_PATTERN}"
_DATE_FIELD_PATTERN = rf'^("?)({_DATE_PATTERN})\1(?:,|\z)'

_CSV_FIELD = r'\G("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)(?:,|\z)'
_BIGINT_DIGITS = 19
_DATE_LENGTH = len("YYYY-MM-DD")


def leading_day(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date at the start of `text`, ignoring any time or time zone."""
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), parse_validated_date(text))


def parse_validated_date(text: Column) -> Column:
    """Like `leading_day`, but skip the regex check for already validated text, halving the cost."""
    return F.substring(text, 1, _DATE_LENGTH).try_cast("date")


def parse_first_field_date(line: Column) -> Column:
    """Parse the first field of a CSV line, which must be exactly a valid YYYY-MM-DD date."""
    return F.regexp_extract(line, _DATE_FIELD_PATTERN, 2).try_cast("date")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on infinity times 0 being NaN."""
    return F.nanvl(value + value * 0.0, F.lit(None))


def finite_number(text: Column, pattern: str) -> Column:
    """Parse `text` as a double if it matches `pattern` and the value is finite."""
    return finite_or_null(F.when(text.rlike(pattern), text.try_cast("double")))


def whole_number(text: Column, pattern: str) -> Column:
    """Parse `text` as a 64-bit integer if it matches `pattern`. Accepts forms like 7.0 and 7e3."""
    mantissa = F.regexp_replace(text, r"[eE].*|\D", "")
    significant_digits = F.length(F.btrim(mantissa, F.lit("0")))
    in_range = F.abs(text.try_cast("double")).between(1, 10.0**_BIGINT_DIGITS)
    decimal_value = text.try_cast(f"decimal(38,{_BIGINT_DIGITS})")
    return (
        F.when(text.rlike(_SHORT_INTEGER), text.try_cast("bigint"))
        .when(~text.rlike(pattern), None)
        .when(significant_digits == 0, 0)
        .when(
            (significant_digits <= _BIGINT_DIGITS) & in_range,
            F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint")),
        )
    )


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes. Quotes are preserved in the fields."""
    quote_aware_fields = F.regexp_extract_all(line, F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    content = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), content).otherwise(field)


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded path or partition directory name, preserving plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
