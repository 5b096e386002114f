import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, struct

from cityloom.functions import dates, numbers, text, urls
from cityloom.runtime import create_local_df
from tests.support import as_tuples

FAST_SETTINGS = settings(max_examples=12, deadline=None, database=None)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
    return [value for (value,) in as_tuples(df.select(expression))]


def check(spark, expression, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(-(10**9), 10**9), min_size=1, max_size=4),
        min_size=40,
        max_size=60,
    )
)
def test_mean_rounding_matches_exact_decimal_arithmetic(spark, groups):
    # With multiples of 0.005, roughly half of the means are rounding ties.
    rows = [(key, number / 200) for key, group in enumerate(groups) for number in group]
    mean = numbers.exact_mean("v")
    result_df = (
        create_local_df(spark, rows, "k int, v double")
        .groupBy("k")
        .agg(F.round(mean, 2), bround(mean, 2))
    )
    for key, half_up, half_even in result_df.collect():
        cents = Fraction(sum(groups[key]), 2 * len(groups[key]))
        assert half_even == round(cents) / 100
        assert (
            half_up
            == math.copysign(math.floor(abs(cents) + Fraction(1, 2)), cents) / 100
        )


def test_aggregates_skip_non_finite_values_and_handle_large_magnitudes(spark):
    rows = [
        (1, math.nan),
        (1, math.inf),
        (1, None),
        (2, 1e300),
        (2, 3e300),
        (3, 0.1),
        (3, 0.2),
        (3, -math.inf),
    ]
    result_df = (
        create_local_df(spark, rows, "k int, v double")
        .groupBy("k")
        .agg(numbers.exact_sum("v"), numbers.exact_mean("v"))
    )
    assert sorted(as_tuples(result_df)) == [
        (1, None, None),
        (2, 4e300, 2e300),
        (3, 0.3, 0.15),
    ]


def test_quotients_round_half_even_despite_floating_point_error(spark):
    areas = [Fraction(tenths, 10) for tenths in range(301, 1200, 7)]
    cases = [
        (area * Fraction(1_000_005 + 10 * step, 1000), area)
        for step, area in enumerate(areas)
    ]
    df = create_local_df(
        spark,
        [(float(price), float(area)) for price, area in cases],
        "p double, a double",
    )
    actual = as_tuples(df.select(numbers.round_half_even(col("p") / col("a"), 2)))
    assert actual == [(float(round(price / area, 2)),) for price, area in cases]


def test_number_parsing_is_strict(spark):
    valid_cases = {"12": 12.0, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0}
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "1d", "NaN", "inf", "1e999", "0x10", "1,000", "١", None]
    )
    check(spark, numbers.parse_number("v"), valid_cases | invalid_cases)


def test_bands_include_upper_bound(spark):
    cases = {0.0: None, 1.0: "low", 400.0: "low", 400.5: "mid", 1e9: "high", None: None}
    check(spark, numbers.band("v", [400, 600], ["low", "mid", "high"]), cases, "double")


def test_parse_year_month_accepts_only_valid_months(spark):
    invalid_cases = dict.fromkeys(
        ["2021-13", "2020/07", "0000-01", "2020-7", "2020-07\n", "2020-07-01", "", None]
    )
    check(
        spark,
        dates.parse_year_month("v"),
        {"2024-02": date(2024, 2, 1), "0001-01": date(1, 1, 1)} | invalid_cases,
    )


def test_calendar_parts(spark):
    parts = struct(
        *(part.alias(name) for name, part in dates.calendar_parts("v").items())
    )
    (actual,) = evaluate(spark, parts, [date(2024, 9, 1)], "date")
    assert list(actual.values()) == [2024, 3, 9, "September", "Sunday", 1]


def test_timestamps_round_trip_in_dst_gap(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 5), datetime(1500, 1, 1)]
    assert (
        evaluate(
            spark, dates.as_utc_time(dates.as_instant("v")), timestamps, "timestamp_ntz"
        )
        == timestamps
    )


def test_letters_only_normalizes_text(spark):
    cases = {
        "Low-cost café, 24 h!": "lowcost caf h",
        " A\xa0\tb\n": "a b",
        "42": "",
        None: None,
    }
    check(spark, text.letters_only("v"), cases)


def test_abbreviation_expansion_matches_whole_words_only(spark):
    cases = {
        "ML, ml-ops: html ml2 ml_ éml": "machine learning machine learning-ops html ml2 ml_ éml",
        "USD 5 (10%) 🙂 北": "$ 5 10% 北",
    }
    check(
        spark,
        text.expand_abbreviations("v", {"ml": "machine learning", "usd": "$"}),
        cases,
    )


def test_tokenization_and_bigrams(spark):
    check(
        spark,
        text.words("v"),
        {"The red fox, a hen in it": ["red", "fox", "hen", "it"], "": []},
    )
    check(
        spark,
        text.word_bigrams(text.words("v")),
        {"red of fox hen": ["red fox", "fox hen"], "red": [], "": []},
    )


def test_url_domain_extraction_and_format_inference(spark):
    check(
        spark,
        urls.url_domain("v"),
        {"HTTP://Data.Example:80/a b?c": "data.example:80", "no address": ""},
    )
    formats = {
        "http://x/a.JSON#top": "json",
        "http://x/a.xls?v=1": "excel",
        "http://x/?f=a.json": "csv",
        None: "csv",
    }
    check(spark, urls.infer_download_format("v", lit(None).cast("string")), formats)


def test_non_bmp_letters_are_word_characters(spark):
    expanded = text.expand_abbreviations(
        "v", {"ml": "machine learning", "x": "10 times"}
    )
    assert evaluate(spark, expanded, ["𠮷田 ml 𝐀𝟏", "𠮷ml ml𠮷", "🙂ml🙂 ml,ml x"]) == [
        "𠮷田 machine learning 𝐀𝟏",
        "𠮷ml ml𠮷",
        "machine learning machine learningmachine learning 10 times",
    ]


def test_url_resolution_follows_rfc_3986(spark):
    expected = {
        "g": "http://a/b/c/g",
        "g:h": "g:h",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        "d//a.csv": "http://a/b/c/d//a.csv",
        "HTTPS://h.example/a/../b.csv": "HTTPS://h.example/b.csv",
        "c.csv?": "http://a/b/c/c.csv?",
        "c.csv#": "http://a/b/c/c.csv#",
        "//[::1]:80/x": "http://[::1]:80/x",
        "http://[broken/x": None,
    }
    links_df = create_local_df(spark, zip(expected), "v string")
    resolved_df = urls.with_resolved_url(
        links_df, "url", lit("http://a/b/c/d;p?q#f"), "v"
    )
    assert dict(resolved_df.collect()) == expected
