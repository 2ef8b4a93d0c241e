"""Tests that date, number, field and record parsing matches Python's standard parsers.

All malformed input in this module is synthetic.
"""

import csv
import json
from datetime import date

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbline.functions import parsing
from ebbline.functions.parsing import DECIMAL_NUMBER, JSON_NUMBER
from ebbline.operators import bars, payloads, research
from tests.helpers import (
    AS_OF,
    make_evening_timestamp,
    make_input_df,
    group_rows_by_key,
    make_price_record,
)


def apply_parsing_rule(spark, rule, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(df.select("text", rule(F.col("text"))).collect())


def test_date_is_parsed_from_first_ten_characters_ignoring_timezone(spark):
    expected = {
        "2025-06-30T23:59:00-11:00": date(2025, 6, 30),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-6-30 ", "2025", "+2025-6-30", "0000-01-01", "", None]
        ),
    }
    assert apply_parsing_rule(spark, parsing.leading_day, list(expected)) == expected


def test_price_must_be_finite_json_number(spark):
    invalid = [
        "1e999",
        "NaN",
        "Infinity",
        "+1",
        "01",
        ".5",
        "5.",
        "1d",
        "0x1p3",
        " 1",
        "1\n",
        "",
        None,
    ]
    expected = {"12.5": 12.5, "-0": 0.0, "1E+2": 100.0, **dict.fromkeys(invalid)}
    parsed = apply_parsing_rule(
        spark, lambda text: parsing.finite_number(text, JSON_NUMBER), list(expected)
    )
    assert parsed == expected


def test_volume_must_be_exact_64_bit_integer(spark):
    invalid = [
        "7.5",
        "7." + "0" * 30 + "1",
        str(2**63),
        "1e19",
        "1e-999999999",
        "1,200",
        "0.5",
        "-",
    ]
    expected = {
        "7": 7,
        "+007.000": 7,
        "1.25e2": 125,
        "1200e-2": 12,
        "-0.0e999": 0,
        f"{2**53 + 1}.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([*invalid, None]),
    }
    parsed = apply_parsing_rule(
        spark, lambda text: parsing.whole_number(text, DECIMAL_NUMBER), [*expected]
    )
    assert parsed == expected


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"é ', max_size=4), min_size=2, max_size=4), min_size=40
    )
)
def test_csv_field_parsing_matches_csv_module(spark, rows):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"é') else field
        )

    lines = [",".join(map(quote_field, row)) for row in rows]
    parsed = apply_parsing_rule(
        spark,
        lambda line: F.transform(parsing.split_csv_line(line), parsing.unquote),
        lines,
    )
    for line, fields in zip(lines, csv.reader(lines)):
        assert parsed[line] in (fields, [*fields, ""])


def test_only_valid_json_arrays_of_objects_produce_records(spark):
    valid_body = '[{"date":"2025-06-27","close":1.5,"note":"]},"},\n {"close":[{}],"date":"2025-06-30"}]'
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)]
    bodies += [
        valid_body[:index] + valid_body[index + 1 :] for index in range(len(valid_body))
    ]
    bodies += [
        valid_body + suffix
        for suffix in (" \n", "x", "]", ",[]", ",[]]", valid_body, ",", "//")
    ]
    bodies += [
        "[]",
        "[{}]",
        "{}",
        "null",
        "[null]",
        "[[]]",
        "[{},1]",
        '[{},""]',
        '""',
        "[{},]",
    ]
    bodies += [
        "[{'close':1}]",
        '[{"close":NaN}]',
        '[{"close":01}]',
        '[{"a":"\t"}]',
        "[[{}]]",
    ]
    bodies += [
        valid_body + ',[{"date":"end of the response body"}]',
        '[{"volume":7.0.1}]',
    ]

    def parse_expected_records(body):
        def reject_constant(constant):
            raise ValueError(constant)

        try:
            parsed = json.loads(body, parse_constant=reject_constant)
        except ValueError:
            return None
        is_valid = isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )
        return parsed if is_valid else None

    rows = [
        (payload_id, "A", make_evening_timestamp(AS_OF), body)
        for payload_id, body in enumerate(bodies)
    ]
    parsed = payloads.parse_payloads(make_input_df(spark, "price_payloads", rows))
    rows_by_payload = group_rows_by_key(parsed.toArrow(), "payload_id")
    for payload_id, body in enumerate(bodies):
        if expected := parse_expected_records(body):
            assert [row["record_no"] for row in rows_by_payload[payload_id]] == list(
                range(len(expected))
            ), body
        else:
            reason = "bad_payload" if expected is None else "no_data"
            assert [row["problem"] for row in rows_by_payload[payload_id]] == [
                reason
            ], body


def test_unquoted_decimal_volumes_are_parsed_without_precision_loss(spark):
    expected = {
        f"{2**53 + 1}.0": (2**53 + 1, None),
        f"{2**63 - 1}.0": (2**63 - 1, None),
        "9.007199254740993E15": (2**53 + 1, None),
        "7.00000000000000001": (None, "bad_number"),
        "1e-400": (None, "bad_number"),
    }
    rows = [
        (0, n, make_evening_timestamp(AS_OF), f'[{{"date":"{AS_OF}","volume" : {n}}}]')
        for n in expected
    ]
    parsed = payloads.parse_payloads(
        make_input_df(spark, "price_payloads", rows)
    ).collect()
    assert {row.ticker: (row.volume, row.problem) for row in parsed} == expected


def test_rejected_records_include_raw_text_and_reason(spark):
    valid_row = make_price_record("A", AS_OF, 1.0)
    rows = [
        valid_row,
        *((*valid_row[:2], text, *valid_row[3:]) for text in (None, "06/30/2025")),
    ]
    rejects = bars.rejected_records(make_input_df(spark, "price_feed", rows))
    reasons = dict(rejects.select("date_text", "reason").collect())
    assert reasons == {None: "missing_date", "06/30/2025": "bad_date"}


def test_rejected_files_and_lines_include_reason(spark):
    files = [
        ("EMPTY.csv", ""),
        ("HEADER.csv", "Date,Close,Volume\r\n"),
        ("LAST.csv", "Date,Last,Volume\n2025-01-02,1,1\n"),
        ("FOOTER.csv", "Date,Close,Volume\n2025-01-02,1,1\n\nEnd of export\n"),
    ]
    lines = research.parse_research_lines(make_input_df(spark, "research_files", files))
    rejects = research.research_rejects(lines)
    assert sorted(map(tuple, rejects.collect())) == [
        ("EMPTY.csv", "empty_file", None, None),
        ("FOOTER.csv", "bad_date", 4, "End of export"),
        ("HEADER.csv", "no_lines", None, None),
        ("LAST.csv", "missing_column", None, None),
    ]
