"""Edge-case rows for all five input tables. All data, including malformed text, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import (
    AS_OF,
    FALLING_CLOSES,
    PLATEAU_CLOSES,
    make_date_range,
    make_evening_timestamp,
    make_price_record,
    make_price_records,
    make_arrow_table,
)

# Distinct tickers that expose bugs in trimming, case folding, quoting or path escaping.
EDGE_CASE_TICKERS = [
    "TWIN",
    "twin",
    " TWIN",
    "TWIN ",
    "",
    "007",
    'A,"B"',
    "A/B=%2F+",
    "A\nB",
    "ÜÑ株𝒜",
]


def generate_random_walk(seed, length, start=60.0):
    log_returns = np.random.default_rng(seed).normal(0, 0.015, length)
    return np.round(start * np.exp(np.cumsum(log_returns)), 2).tolist()


def _generate_selloff_closes(*seeds):
    """Average the random walks generated from `seeds` and append a steep decline."""
    mean_closes = (
        np.mean([generate_random_walk(seed, 200) for seed in seeds], axis=0)
        .round(2)
        .tolist()
    )
    return mean_closes + [
        round(mean_closes[-1] - day * day / 100, 2) for day in range(1, 17)
    ]


def _make_closes_by_ticker():
    closes_with_gaps = generate_random_walk(2, 3300)
    closes_with_gaps[:5], closes_with_gaps[300:3000] = [None] * 5, [None] * 2700
    return {
        **dict.fromkeys(EDGE_CASE_TICKERS, FALLING_CLOSES),
        "SHIFTED": [close + 7.77 for close in PLATEAU_CLOSES],
        "LEVEL": PLATEAU_CLOSES,
        "ONE": [12.0],
        "TWO": [12.0, 15.0],
        "FLAT": [20.1] * 300,
        "DEAR": [612_345.67] * 80,
        "RISING": [10 + 0.1 * day for day in range(300)],
        "FROZEN": generate_random_walk(3, 40)
        + [31.4] * 400
        + generate_random_walk(4, 40, 31.4)
        + [9.9] * 15
        + [None]
        + [9.9] * 14,
        "BLANK": [None] * 40,
        "JUNK": [
            *generate_random_walk(5, 40),
            math.nan,
            math.inf,
            0.0,
            -1.0,
            *generate_random_walk(6, 40),
            6000.0,
            *generate_random_walk(7, 40),
        ],
        "LONG": generate_random_walk(1, 7500),
        "GAPPY": closes_with_gaps,
        "AT10": [close - FALLING_CLOSES[-1] + 10 for close in FALLING_CLOSES],
        "RSI30": [50.0] * 20 + [50.1, 50.2, 50.3] + [50.3] * 8 + [50.2, 50.0, 49.6],
        "PIT": FALLING_CLOSES,
        "UNLISTED": FALLING_CLOSES,
        "LINK1": _generate_selloff_closes(11),
        "LINK2": _generate_selloff_closes(11, 12),
        "LINK3": _generate_selloff_closes(12),
        "LONER": _generate_selloff_closes(13),
    }


def _make_price_feed_rows():
    rows = [
        row
        for ticker, closes in _make_closes_by_ticker().items()
        for row in make_price_records(ticker, closes)
    ]
    rows += make_price_records("STALE", FALLING_CLOSES, last_day=date(2024, 7, 20))
    rows += make_price_records(
        "ANCIENT", generate_random_walk(8, 40), last_day=date(1582, 10, 25)
    )
    rows += make_price_records("FUTURE", FALLING_CLOSES, last_day=date(2025, 7, 2))
    rows += make_price_records(
        "HALTED", generate_random_walk(9, 30), last_day=date(2025, 1, 31)
    ) + make_price_records("HALTED", FALLING_CLOSES)
    rows += make_price_records("NOVOL", FALLING_CLOSES, volume=None)
    rows += make_price_records("HUGEVOL", FALLING_CLOSES, volume=2**60 + 1)
    for ticker, base_volume, last_volume in (
        ("THIN", 500_001, 499_998),
        ("NEGVOL", -3, -4),
    ):
        rows += make_price_records(
            ticker, FALLING_CLOSES[:-1], AS_OF - timedelta(days=1), base_volume
        )
        rows += make_price_records(ticker, FALLING_CLOSES[-1:], volume=last_volume)

    # The last close is revised, nulled and restored. One fetch arrives late; two tie on fetched_at.
    rows += make_price_records("REVISED", FALLING_CLOSES, last_day=date(2025, 6, 16))
    revisions = [
        (17, 74.0),
        (18, 78.0),
        (20, None),
        (23, 73.0),
        (24, 73.0),
        (24, 73.5),
        (19, 99.0),
    ]
    for day, close in revisions:
        fetched_at = datetime(2025, 6, day, 9)
        rows.append(
            make_price_record(
                "REVISED", date(2025, 6, 16), close, fetched_at=fetched_at
            )
        )

    invalid_dates = [None, "", " 2025-06-27", "2025-02-30", "2025-6-3", "2025-06"]
    invalid_dates += ["0000-01-01", "２０２５-06-27"]
    for ticker in ("BADDATES", "LEVEL"):
        for raw_date in invalid_dates:
            row = make_price_record(ticker, AS_OF, 1.0)
            rows.append((*row[:2], raw_date, *row[3:]))
    return rows + rows[::7]


def make_payload_body(closes, volume=600_000, last_day=AS_OF):
    days = make_date_range(last_day, len(closes))
    return json.dumps(
        [
            {"date": f"{day}T00:00:00Z", "close": close, "volume": volume}
            for day, close in zip(days, closes)
        ]
    )


def _make_payload_bodies():
    valid_body = make_payload_body(FALLING_CLOSES)
    return {
        **dict.fromkeys(EDGE_CASE_TICKERS, valid_body),
        "LEVEL": json.dumps(
            json.loads(make_payload_body(PLATEAU_CLOSES))[::-1], indent=2
        ),
        "SHIFTED": make_payload_body(
            [str(close) for close in PLATEAU_CLOSES], volume="7e5"
        ),
        "FUTURE": make_payload_body(FALLING_CLOSES, last_day=date(2025, 7, 2)),
        "ANCIENT": make_payload_body(FALLING_CLOSES, last_day=date(2020, 1, 1)),
        "BLANK": make_payload_body([None] * 20),
        "PIT": "<html>",
        "ONE": None,
        "TWO": " [ ] ",
        "FLAT": valid_body[:-1],
        "DEAR": valid_body + " trailing",
        "RISING": valid_body[1:].partition("}")[0] + "}",
        "FROZEN": valid_body[:-1] + ", null]",
        "GAPPY": valid_body[:-1] + ", 7]",
        "JUNK": make_payload_body(
            [*FALLING_CLOSES, True, "12,50", "NaN", " 1", [1], {"a": 1}, "1e999"]
        ),
        "THIN": make_payload_body(FALLING_CLOSES, volume=7.5),
        "HUGEVOL": make_payload_body(FALLING_CLOSES, volume=2**63),
        "NEGVOL": make_payload_body(FALLING_CLOSES, volume=-(2**63)),
        "NOVOL": make_payload_body(FALLING_CLOSES, volume=None),
        "BADDATES": valid_body[:-1]
        + ', {}, {"date": 20250627}, {"Date": "2025-06-27", "close": "x"}]',
        "REVISED": valid_body[:-1]
        + ', {"date": "2025-06-30", "close": 1, "high": "n/a"}]',
    }


def _make_payload_rows():
    latest_timestamp = make_evening_timestamp(AS_OF) + timedelta(hours=1)
    rows = [
        (ticker, latest_timestamp, body)
        for ticker, body in _make_payload_bodies().items()
    ]
    rows += [
        ("TWIN", make_evening_timestamp(AS_OF), "oops"),
        ("ONE", make_evening_timestamp(AS_OF), make_payload_body(FALLING_CLOSES)),
    ]
    rows += [
        ("STALE", latest_timestamp, "oops"),
        ("STALE", latest_timestamp, make_payload_body(PLATEAU_CLOSES)),
    ]
    return [(10**9 + index, *row) for index, row in enumerate(rows)]


def _make_listing_rows():
    tickers = dict.fromkeys(row[1] for row in _make_price_feed_rows())
    industries = {
        "PIT": "Mining",
        "RISING": "ALL",
        "FLAT": None,
        "LEVEL": "Mining ",
        "LONG": "",
    }
    rows = [
        (
            ticker,
            ticker,
            f' {ticker} & Söhne <"x">\r\n',
            industries.get(ticker, "Oddities"),
        )
        for ticker in tickers
        if ticker != "UNLISTED"
    ]
    rows += [
        ("TWIN", "TWIN", "Second listing", "Mining"),
        (None, "LEVEL", "No symbol", None),
        (None, None, None, None),
        ("NOPRICES", None, None, "mining"),
        *((f"OLD{n}", f"OLD{n + 1}", "Renamed", "Oddities") for n in range(25)),
        *((f"RING{n}", f"RING{(n + 1) % 3}", "Cycle", "Oddities") for n in range(3)),
    ]
    return [(10**9 + index, *row) for index, row in enumerate(rows)]


def _make_research_files():
    long_history = zip(
        make_date_range(AS_OF, 1400), generate_random_walk(1, 7500)[-1400:]
    )
    return [
        (
            "LONG.csv",
            "Day,Volume,Close\n"
            + "".join(f"{day},5,{close}\n" for day, close in long_history),
        ),
        ("LEVEL", "Date,Close,Volume\n2025-05-01,1,1\n2025-06-10,1,1"),
        (
            "LEVEL.csv",
            '\ufeff"Date, UTC",Close,"Volume",Close\r\n"2025-06-30","1.5",7.0,9\r\n',
        ),
        ("HALTED.csv", "Date,Close,Volume\n2025-03-03,1,1\n2025-06-29,,1\n"),
        (
            "twice.csv.csv",
            'Date,Note,Close,Volume\n2025-01-02,"a,""b"",c",2e1,"1,200"\n',
        ),
        (
            "L.csv",
            "Date,Close,Volume\n2025-01-02,1,1\n\n2025-01-02,null\n2025-01-03,inf,7.5,x\n",
        ),
        (
            "D.csv",
            "Date,Close,Volume\n2025-02-30,1,1\n2025-01-02T00:00,1,1\n1/2/2025,1,1\nEnd\n",
        ),
        ("EMPTY.csv", ""),
        ("HEADER.csv", "Date,Close,Volume\n"),
        ("CASE.csv", "Date,close,Volume\n2025-01-02,1,1\n"),
    ]


def _make_run_rows():
    return [
        (901, date(2025, 6, 24), datetime(2025, 6, 24, 9)),
        (902, date(2025, 6, 24), datetime(2025, 6, 24, 9)),
        (903, date(2025, 6, 14), datetime(2020, 3, 8, 2, 30)),
    ]


def write_samples_with_edge_cases(sample_dir, output_dir):
    """Write each sample table to `output_dir` with the edge-case rows appended."""
    edge_case_rows = {
        "price_feed": _make_price_feed_rows(),
        "price_payloads": _make_payload_rows(),
        "listings": _make_listing_rows(),
        "research_files": _make_research_files(),
        "screen_runs": _make_run_rows(),
    }
    for name, rows in edge_case_rows.items():
        edge_cases = make_arrow_table(name, rows)
        sample = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
            output_dir / f"{name}.parquet",
        )
