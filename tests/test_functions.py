"""Edge case tests for column expressions."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, column, day, make_df
from tickframe.functions import dates, display, numbers, signals, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, data_type, cases):
        df = make_df(spark, f"n INT, value {data_type}", enumerate(cases))
        results = column(
            df.select("n", function(F.col("value")).alias("result")), "result", "n"
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_decimal_accepts_only_finite_decimal_literals(check):
    valid = {"-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1e2": 100.0}
    invalid = dict.fromkeys(
        ["", None, "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,000", "1\n"]
    )
    check(numbers.parse_decimal, "STRING", valid | invalid)


def test_integer_conversion_returns_null_on_overflow_or_invalid_input(check):
    check(
        numbers.parse_integer,
        "STRING",
        {"+007": 7, "1.0": None, str(2**63): None, "-1": -1},
    )
    check(numbers.whole_number, "DOUBLE", {-7.9: -7, 2.0**63: None, math.nan: None})


def test_extracts_first_number_from_cell(check):
    valid = {
        "4.35%": 4.35,
        "15.00 to 15.50": 15.0,
        "-0.10": -0.1,
        "−0.10": -0.1,
        "- 1": 1.0,
    }
    check(
        numbers.first_number,
        "STRING",
        valid | dict.fromkeys(["n/a", "1.2.3", "approx. 3"]),
    )
    check(
        lambda cell: numbers.first_number(cell, signed=False), "STRING", {"-0.10": 0.1}
    )


def test_parses_day_first_dates_in_mixed_formats(check):
    valid = [
        "6 Mar 2025",
        "06 MARCH 2025",
        "6-mar-2025",
        "6/3/2025",
        "06/03/2025",
        "2025-03-06",
    ]
    invalid = [
        "31/02/2025",
        "29 Feb 2025",
        "6/3/25",
        "2025-3-6",
        "6 Mar 2025*",
        "0000-01-01",
        None,
    ]
    cases = dict.fromkeys(valid, day("2025-03-06")) | dict.fromkeys(invalid)
    check(dates.parse_day_first, "STRING", cases)


def test_parses_abbreviated_and_full_month_names(check):
    days = [day(f"2026-{month:02}-05") for month in range(1, 13)]
    cases = {f"{date:{fmt}}": date for date in days for fmt in ("%d %b %Y", "%d %B %Y")}
    check(dates.parse_day_first, "STRING", cases)


def test_local_date_ignores_offset_and_utc_date_ignores_session_timezone(check):
    check(
        dates.local_date,
        "STRING",
        {"2026-03-04T00:00:00+11:00": day("2026-03-04"), "NaT": None},
    )
    days = ["2026-03-04", "1969-12-31"]
    check(dates.utc_date, "TIMESTAMP", {at(date, 23.99): day(date) for date in days})
    check(dates.utc_hour, "TIMESTAMP", {at(date, 23.99): at(date, 23) for date in days})


def test_lookback_includes_buffer_and_excludes_as_of_date(check):
    in_window = {
        "2026-03-03": False,
        "2026-03-04": True,
        "2026-06-11": True,
        "2026-06-12": False,
    }
    cases = {day(date): expected for date, expected in in_window.items()}
    check(
        lambda date: dates.is_in_lookback(date, F.lit(day("2026-06-12"))), "DATE", cases
    )


def test_split_fields_round_trips_csv_writer_output(check):
    rng, cases = random.Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"" \té\\', k=rng.randint(0, 5))) for _ in range(3)
        ]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        cases[line.getvalue()] = [field.strip() for field in fields]
    check(text.split_fields, "STRING", cases)


def test_very_long_fields_do_not_exhaust_the_regex_engine(check):
    cases = {'"' + 'a""' * 50_000 + '",b': 2, "a" + " " * 200_000 + "b,c": 2}
    check(lambda line: F.array_size(text.split_fields(line)), "STRING", cases)


def test_decode_utf8_strips_bom_and_returns_null_for_invalid_bytes(check):
    check(
        text.decode_utf8,
        "BINARY",
        {b"\xef\xbb\xbfd\xc3\xa9": "dé", b"\xd0\xcf\x11": None},
    )


def test_status_band_lower_bounds_are_inclusive(check):
    cases = {
        None: "NO_DATA",
        math.nan: "NO_DATA",
        0.1499: "GREEN",
        0.15: "AMBER",
        0.25: "RED",
    }
    check(signals.volatility_status, "DOUBLE", cases)


def test_25_bps_move_is_material_despite_floating_point_error(check):
    def is_material_vs_baseline(rate):
        return signals.is_material_move(numbers.change_in_bps(rate, F.lit(3.85)))

    check(
        is_material_vs_baseline,
        "DOUBLE",
        {4.10: True, 3.60: True, 4.09: False, None: None},
    )


def test_display_formatting_matches_python_rounding(check):
    values = [step / 1000 for step in range(-3000, 3000, 5)] + [
        8680.5,
        8681.5,
        1234567.891,
    ]
    values += [2.0**63, -(2.0**40) - 0.5, 2.0**41 + 1.5, 1e15 + 0.125, 2.0**42 - 0.001]
    values += [1e23, 1.7e308]
    check(
        display.price_text, "DOUBLE", {x: f"{x:,.0f}" for x in values} | {None: "nan"}
    )
    check(
        display.rate_text, "DOUBLE", {x: f"{x:.2f}%" for x in values} | {None: "nan%"}
    )
    moves = {-26.5: "R Cut 26bps", 1027.5: "R Hike 1028bps"}
    check(lambda change: display.format_rate_move(F.lit("R"), change), "DOUBLE", moves)
