"""Shared test data builders and assertion helpers."""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from ebbline.settings import ScreenSettings
from ebbline.sources import schemas

AS_OF = date(2025, 6, 30)
SETTINGS = ScreenSettings(as_of=AS_OF)

SCHEMAS = {
    "price_feed": schemas.PRICE_FEED,
    "price_payloads": schemas.PRICE_PAYLOADS,
    "listings": schemas.LISTINGS,
    "research_files": schemas.RESEARCH_FILES,
    "screen_runs": schemas.SCREEN_RUNS,
}

# Closing price series that end in a Buy signal and a Sell signal, respectively.
FALLING_CLOSES = [100 - day * day / 32 for day in range(30)]
PLATEAU_CLOSES = [100 - min(day, 26) ** 2 / 32 for day in range(30)]

_record_ids = count(10**12)


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples, using the schema of the named input."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_input_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def save(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def make_date_range(last_day, length):
    return [last_day - timedelta(days=offset) for offset in reversed(range(length))]


def make_evening_timestamp(day):
    return datetime.combine(day, time(22))


def make_price_record(ticker, day, close, volume=600_000, fetched_at=None):
    """Build a single price feed row."""
    high, low = (None, None) if close is None else (close + 0.5, close - 0.25)
    fetched_at = fetched_at or make_evening_timestamp(day)
    return (
        next(_record_ids),
        ticker,
        f"{day}T00:00:00.000Z",
        high,
        low,
        close,
        volume,
        fetched_at,
    )


def make_price_records(ticker, closes, last_day=AS_OF, volume=600_000):
    """Build price feed rows for consecutive days ending on `last_day`."""
    days = make_date_range(last_day, len(closes))
    return [
        make_price_record(ticker, day, close, volume)
        for day, close in zip(days, closes)
    ]


def make_listing_rows(*tickers):
    """Build one listings row per ticker."""
    return [
        (i, ticker, ticker, f"{ticker} Inc", "Banks")
        for i, ticker in enumerate(tickers)
    ]


def make_closes_df(spark, **closes_by_ticker):
    """Build a DataFrame of close-only price bars on consecutive days."""
    rows = [
        {"ticker": ticker, "date": day, "close": close}
        for ticker, closes in closes_by_ticker.items()
        for day, close in zip(make_date_range(AS_OF, len(closes)), closes)
    ]
    schema = pa.schema(
        {"ticker": pa.string(), "date": pa.date32(), "close": pa.float64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_columns_by_date(df):
    return df.toArrow().sort_by("date").to_pydict()


def group_rows_by_key(table, *keys, order=None):
    """Group the rows of an Arrow table by key, returning a list of dicts per key."""
    groups = defaultdict(list)
    for row in (table.sort_by(order) if order else table).to_pylist():
        key = tuple(row[name] for name in keys)
        groups[key if len(keys) > 1 else key[0]].append(row)
    return dict(groups)


def _get_spark_type_name(field):
    return from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()


def assert_same_rows(actual, expected, tolerances=None):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order.

    Doubles use rtol=1e-9 and atol=1e-7. `tolerances` overrides atol per column.
    """
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert _get_spark_type_name(left) == _get_spark_type_name(right), left.name
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(sortable_fields, key=lambda field: field.type == pa.float64())
    order = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type == pa.float64():
            tolerance = (tolerances or {}).get(name, 1e-7)
            is_equal = np.isclose(
                left.fill_null(0), right.fill_null(0), rtol=1e-9, atol=tolerance
            )
            is_equal &= np.equal(left.is_null(), right.is_null())
        else:
            is_equal = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
