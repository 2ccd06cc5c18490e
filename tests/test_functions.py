"""Test column expressions against table-driven cases or Python reference implementations."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json, transform

from feedmill.functions import csv_text, numbers, text, times, variants
from feedmill.session import scoped_settings
from tests.support import make_df, collect_rows


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


def wrap_with_parse_json(function):
    return lambda json_col: function(parse_json(json_col))


NON_NUMERIC_CASES = dict.fromkeys(
    ["", " ", ".", "..", "NaN", "inf", "1d", "0x10", "0,78", "1 2", None]
)

CASES = {
    "decimal_number": (
        numbers.decimal_number,
        {"1": 1.0, " -2.50 ": -2.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01, "1e999": None}
        | NON_NUMERIC_CASES,
    ),
    "whole_number": (
        numbers.whole_number,
        {"2020": 2020, " 2020.0 ": 2020, "2.02e3": 2020, "2020.5": None, "-7": -7}
        | {str(2**63 - 1): 2**63 - 1, str(2**63): None, f"{2**53 + 1}.0": 2**53 + 1}
        | NON_NUMERIC_CASES,
    ),
    "rounded_int": (
        numbers.rounded_int,
        {
            "2.5": 3,
            "2.7": 3,
            "-1.5": -2,
            "0.4": 0,
            " 3 ": 3,
            "2.49999999999999999999": 2,
        }
        | {
            "2147483647.4": 2**31 - 1,
            "2147483647.5": None,
            "-2147483648": -(2**31),
            "1e50": None,
        }
        | NON_NUMERIC_CASES,
    ),
    "iso_date": (
        times.iso_date,
        {" 2024-02-29 ": date(2024, 2, 29)}
        | dict.fromkeys(
            ["2023-02-29", "2024-3-1", "2024", "2024-03-01 x", "0000-01-01", "", None]
        ),
    ),
    "normalize_key": (
        text.normalize_key,
        {
            " a bc ": "ABC",
            "\N{IDEOGRAPHIC SPACE}é\N{NO-BREAK SPACE}\t": "É",
            " ": "",
            None: None,
        },
    ),
    "trim_key": (text.trim_key, {" a bc\N{NO-BREAK SPACE}\n": "A BC", None: None}),
    "is_blank": (
        text.is_blank,
        {"": True, "\N{EM SPACE}\n": True, None: True, " x\n": False},
    ),
    "surrogate_key": (
        text.surrogate_key,
        {"1": "c4ca4238a0b923820dcc509a6f75849b", None: None},
    ),
    "contains_word": (
        lambda value: text.contains_word(value, "Café_%"),
        {"a CAFé_% b": True, "CAFÉ_%": False, "cafés": False, None: None},
    ),
    "json_number": (
        wrap_with_parse_json(variants.json_number),
        {"4": 4.0, "4.5": 4.5, "1e2": 100.0}
        | dict.fromkeys(['"4.5"', "true", "null", "[4]", "{}", None]),
    ),
    "json_whole_number": (
        wrap_with_parse_json(variants.json_whole_number),
        {"5": 5, "5.0": 5, "1e2": 100}
        | dict.fromkeys(["4.5", '"5"', "true", "1e30", None]),
    ),
    "is_truthy": (
        wrap_with_parse_json(variants.is_truthy),
        dict.fromkeys(
            ["0", "0.000", "-0.0", "0e0", "-0e0", "false", '""', "[ ]", "{}"], False
        )
        | dict.fromkeys(["null", None], False)
        | dict.fromkeys(
            ["0.1", "-1", '"0"', '"null"', "true", "[0]", '{"a": null}'], True
        ),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_column_functions_on_string_input(spark, name, ansi):
    function, cases = CASES[name]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_safe_ratio_returns_null_for_non_finite_results(spark):
    pairs = [(10.0, 0.5), (1.0, 0.0), (0.0, 0.0), (1e308, 0.1), (nan, 1.0), (-inf, 1.0)]
    df = make_df(spark, "a double, b double", pairs)
    ratios = collect_rows(df.select(numbers.safe_ratio(col("a"), col("b"))))
    assert ratios == [(20.0,), *[(None,)] * 5]


def test_list_text_preserves_order_and_skips_nulls(spark):
    arrays = [["B", None, "A"], [], [None], None]
    assert apply_column_function(spark, text.list_text, arrays, "array<string>") == [
        "B, A",
        "",
        "",
        None,
    ]


def test_mean_rounds_half_to_even_exactly(spark):
    near_tie = (Decimal("41250000000.000000000000000001"), 10**10)
    totals = [
        (Decimal(n) / 1000, count)
        for n in range(-4200, 4200, 35)
        for count in (1, 2, 3, 8)
    ]
    df = make_df(
        spark, "total decimal(38,18), n bigint", [*totals, near_tie, (Decimal(0), 0)]
    )
    means = collect_rows(df.select(numbers.mean_half_even(col("total"), col("n"))))
    expected = [(float(round(Fraction(total) / count, 2)),) for total, count in totals]
    assert means == [*expected, (4.13,), (None,)]


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 5, 120000)
    tz_aware_time = dst_gap_time.replace(hour=3, tzinfo=timezone(timedelta(hours=1)))
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.range(1).select(
            times.format_file_timestamp(times.timestamp_ntz_literal(dst_gap_time)),
            times.timestamp_ntz_literal(tz_aware_time),
            times.to_utc_ntz(lit(tz_aware_time)),
        )
        assert collect_rows(df) == [("20250309_023005", dst_gap_time, dst_gap_time)]


CSV_FIELD_STRATEGY = st.text(alphabet='a ,"\n\\é', max_size=5)
CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.lists(CSV_FIELD_STRATEGY, max_size=3), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
)


def split_csv(body):
    return transform(
        csv_text.split_csv_records(body),
        lambda record: transform(
            csv_text.split_raw_fields(record), csv_text.field_value
        ),
    )


@given(st.lists(CSV_FILE_STRATEGY, min_size=30, max_size=30))
def test_csv_text_round_trips_csv_writer_output(spark, files):
    bodies = []
    for records, line_terminator in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [["head", "er"], *records]
        )
        bodies.append(buffer.getvalue())
    expected = [
        [[field or None for field in row] for row in rows if row] for rows, _ in files
    ]
    assert apply_column_function(spark, split_csv, bodies) == expected


def test_csv_text_parses_very_large_field(spark):
    body = 'header\n"' + 'ab""\n' * 200_000 + '",5'
    assert apply_column_function(spark, split_csv, [body]) == [
        [['ab"\n' * 200_000, "5"]]
    ]
