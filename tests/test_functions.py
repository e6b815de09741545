"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import csv
import hashlib
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from lakemarts.functions import arithmetic, clock, parsing, urls, weather
from lakemarts.functions.delimited import DelimitedLayout
from lakemarts.functions.geo import haversine_distance
from lakemarts.functions.keys import NULL_MARKER, surrogate_key
from lakemarts.settings import overridden
from tests.support import parse_timestamp, make_df, to_epoch_micros, values


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over rows with a given schema. Single-column rows may be scalars."""

    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return values(make_df(spark, schema, rows), expression)

    return evaluate_expression


def assert_cases(evaluate, expression, schema, cases):
    assert dict(zip(cases, evaluate(expression, schema, cases))) == cases


def test_safe_add_and_subtract_treat_null_as_zero(evaluate):
    schema = "a int, b int, c int"
    rows = [(1, None, 3), (None, None, 2), (None, None, None)]
    assert evaluate(arithmetic.safe_add("a", "b", "c"), schema, rows) == [4, 2, 0]
    assert evaluate(arithmetic.safe_subtract("a", "b", "c"), schema, rows) == [
        -2,
        -2,
        0,
    ]


def test_safe_divide_returns_null_for_zero_divisor(evaluate):
    cases = {(6, 0): None, (0, 5): 0.0, (1, 4): 0.25, (None, 1): None, (1, None): None}
    assert_cases(evaluate, arithmetic.safe_divide("a", "b"), "a int, b int", cases)


def test_floor_divide_is_exact_across_bigint_range(evaluate):
    numbers = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    expected = [number // 60 for number in numbers]
    assert evaluate(arithmetic.floor_divide("n", 60), "n bigint", numbers) == expected


def test_width_bucket_lower_bounds_are_inclusive(evaluate):
    cases = {
        -0.01: 0,
        0.0: 1,
        4.99: 1,
        5.0: 2,
        99.99: 20,
        100.0: 21,
        math.inf: 21,
        math.nan: None,
    }
    assert_cases(evaluate, arithmetic.width_bucket("x", 0, 100, 20), "x double", cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, evaluate, zone):
    in_dst_gap = "2026-03-08 02:30:00.000001"
    before_epoch = "1969-12-31 23:59:59.5"
    timestamps = [parse_timestamp(in_dst_gap), parse_timestamp(before_epoch)]
    epoch_micros = [to_epoch_micros(in_dst_gap), to_epoch_micros(before_epoch)]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(clock.from_epoch_micros("m"), "m bigint", epoch_micros)
            == timestamps
        )
        assert (
            evaluate(clock.to_epoch_micros("t"), "t timestamp_ntz", timestamps)
            == epoch_micros
        )
        hours = evaluate(clock.hour_start("t"), "t timestamp_ntz", timestamps)
        days = evaluate(clock.day_start("t"), "t timestamp_ntz", timestamps)
        literals = evaluate(
            clock.timestamp_ntz_literal(timestamps[0]), "t timestamp_ntz", timestamps
        )
    assert hours == [
        parse_timestamp("2026-03-08 02:00"),
        parse_timestamp("1969-12-31 23:00"),
    ]
    assert days == [parse_timestamp("2026-03-08"), parse_timestamp("1969-12-31")]
    assert literals[0] == timestamps[0]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        clock.timestamp_ntz_literal(datetime(2026, 1, 1, tzinfo=UTC))


def test_weeks_start_on_monday(evaluate):
    cases = {date(2026, 1, 5): 1, date(2026, 1, 11): 7}
    assert_cases(evaluate, clock.iso_weekday("d"), "d date", cases)


def test_minute_difference_counts_boundaries_not_elapsed_time(evaluate):
    cases = {
        (
            to_epoch_micros("2026-01-05 10:00:50"),
            to_epoch_micros("2026-01-05 10:01:10"),
        ): 1,
        (
            to_epoch_micros("2026-01-05 10:00:01"),
            to_epoch_micros("2026-01-05 10:00:59"),
        ): 0,
        (-1, 1): 1,
    }
    assert_cases(
        evaluate, clock.count_minute_boundaries("a", "b"), "a bigint, b bigint", cases
    )


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {"-3.5": -3.5, ".5": 0.5, "5.": 5.0, " +2.6 ": 2.6, "1.2E1": 12.0}
    invalid = [
        "NaN",
        "inf",
        "12d",
        "1f",
        "3,5",
        "1e999",
        "0x1p3",
        "\t1",
        "1\n",
        "",
        ".",
        "٣",
        None,
    ]
    assert_cases(
        evaluate, parsing.parse_number("t"), "t string", valid | dict.fromkeys(invalid)
    )


def test_integers_must_fit_64_bits(evaluate):
    valid = ["0", " +7 ", str(2**63 - 1), str(-(2**63)), "0" * 30 + "1"]
    invalid = [str(2**63), "1.0", "1e3", "", "+", "1 2", "1\t"]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert_cases(evaluate, parsing.is_integer("t"), "t string", cases)


def test_timestamps_must_be_valid_and_in_strict_iso_format(evaluate):
    valid = ["2024-02-29T23:59:59", "2026-03-08T02:30:00", "0001-01-01T00:00:00"]
    invalid = [
        "2026-02-29T00:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01",
    ]
    invalid += ["2026-01-01 00:00:00", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00\n"]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert_cases(evaluate, parsing.is_time("t"), "t string", cases)


@pytest.mark.parametrize("delimiter", ["|", ",", "\t"])
def test_delimited_parsing_matches_strict_csv_reader(evaluate, delimiter):
    layout = DelimitedLayout(
        delimiter, 4, {"last": 4, "second": 2}, null_tokens=("", "M")
    )
    tokens = ["", " ", "a", "é", "M", 'a"b']
    tokens += ['""', '"M"', f'"a{delimiter}b"', '"a""b"', '"a', '"a"b']
    rng = random.Random(1)
    lines = [
        delimiter.join(rng.choices(tokens, k=rng.randint(3, 5))) for _ in range(3000)
    ]

    def parse_with_csv_reader(line):
        try:
            (fields,) = csv.reader([line], delimiter=delimiter, strict=True)
        except csv.Error:
            return {"closed": False, "fields": None}
        parsed = [None if field in layout.null_tokens else field for field in fields]
        return {
            "closed": True,
            "fields": [parsed[3], parsed[1]] if len(parsed) == 4 else None,
        }

    extracted_fields = layout.pick(F.col("line"))
    parse_result = F.struct(
        layout.quotes_are_closed(F.col("line")).alias("closed"),
        F.when(
            F.size(extracted_fields) > 0,
            F.array(*layout.values(extracted_fields).values()),
        ).alias("fields"),
    )
    assert evaluate(parse_result, "line string", lines) == [
        parse_with_csv_reader(line) for line in lines
    ]


def test_delimited_parsing_handles_very_long_lines(evaluate):
    layout = DelimitedLayout("|", 2, {"remark": 2})
    text = 'a|"' * 200_000
    remark = layout.values(layout.pick(F.col("line")))["remark"]
    assert evaluate(remark, "line string", ['x|"' + text.replace('"', '""') + '"']) == [
        text
    ]
    quotes_closed = layout.quotes_are_closed(F.col("line"))
    assert evaluate(quotes_closed, "line string", ["a|" * 200_000]) == [True]


@pytest.mark.parametrize(
    ("delimiter", "position"), [('"', 1), ("||", 1), ("|", 0), ("|", 3)]
)
def test_layout_rejects_invalid_delimiter_or_position(delimiter, position):
    with pytest.raises(ValueError):
        DelimitedLayout(delimiter, 2, {"field": position})


def test_surrogate_key_distinguishes_null_from_empty_string_by_default(evaluate):
    def md5(*texts):
        return [hashlib.md5(text.encode()).hexdigest() for text in texts]

    schema = "a string, b int"
    rows = [("é", 1), (None, 1), ("", 1)]
    keys = evaluate(surrogate_key(["a", "b"]), schema, rows)
    assert keys == md5("é-1", f"{NULL_MARKER}-1", "-1")
    assert evaluate(surrogate_key(["a", "b"], ""), schema, rows) == md5(
        "é-1", "-1", "-1"
    )
    with pytest.raises(ValueError):
        surrogate_key("a")


def test_haversine_distance(evaluate):
    schema = "a double, b double, c double, d double"
    columns = ("a", "b", "c", "d")
    rows = [
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (40.7, -74.0, 40.7, -74.0),
    ]
    miles = [3961 * math.pi / 2, 3961 * math.pi, 0.0]
    assert evaluate(haversine_distance(*columns), schema, rows) == pytest.approx(miles)
    kilometres = evaluate(haversine_distance(*columns, unit="km"), schema, rows)
    assert kilometres == pytest.approx([distance * 1.60934 for distance in miles])
    invalid_rows = [(None, 0.0, 0.0, 0.0), (0.0, math.nan, 0.0, 0.0)]
    assert evaluate(haversine_distance(*columns), schema, invalid_rows) == [None, None]
    with pytest.raises(ValueError, match="unit"):
        haversine_distance(*columns, unit="m")


def test_url_host(evaluate):
    cases = {
        "https://a.example/x?y": "a.example",
        "a.example?x/y": "a.example",
        "android-app://org.example.app/": "org.example.app",
        None: None,
    }
    assert_cases(evaluate, urls.url_host("u"), "u string", cases)


def test_url_path(evaluate):
    cases = {
        "https://a.example/x/y/?z": "x/y/",
        "http://a.example/x#top": "x#top",
        "a.example?z": "",
        "a.example": "a.example",
        None: None,
    }
    assert_cases(evaluate, urls.url_path("u"), "u string", cases)


def test_url_parameter(evaluate):
    cases = {
        "?id=1&id=2": "1",
        "?uid=7": "7",
        "?id=a%20b": "a%20b",
        "?id=&x": None,
        "?x": None,
    }
    assert_cases(evaluate, urls.url_parameter("u", "id"), "u string", cases)


def test_daily_category_thresholds(evaluate):
    cases = {
        (0.11, 10.0): "rainy",
        (0.1, 60.0): "mild",
        (0.0, 31.9): "freezing",
        (0.0, 32.0): "cold",
        (0.0, 50.0): "mild",
        (0.0, 85.0): "hot",
        (0.0, None): "mild",
    }
    assert_cases(
        evaluate, weather.daily_category("p", "t"), "p double, t double", cases
    )


def test_hourly_category_thresholds(evaluate):
    cases = {
        (0.001, 10.0): "rainy",
        (0.0, 31.9): "freezing",
        (None, 32.0): "cold",
        (0.0, 45.0): "mild",
        (0.0, 75.0): "mild",
        (0.0, 75.1): "hot",
        (None, None): "mild",
    }
    assert_cases(
        evaluate, weather.hourly_category("p", "t"), "p double, t double", cases
    )


def test_wind_chill_applies_only_to_cold_windy_weather(evaluate):
    rows = [
        (30.0, 10.0),
        (50.0, 10.0),
        (50.0, 3.0),
        (51.0, 20.0),
        (20.0, None),
        (None, 20.0),
    ]
    feels_like_temps = evaluate(
        weather.feels_like("t", "v"), "t double, v double", rows
    )
    assert feels_like_temps[:2] == pytest.approx([21.25, 46.04], abs=0.01)
    assert feels_like_temps[2:] == [50.0, 51.0, 20.0, None]
