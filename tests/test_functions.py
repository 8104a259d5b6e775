"""Edge-case tests for column functions. All IDs, URLs and malformed strings are synthetic."""

from __future__ import annotations

import math
from datetime import timedelta
from urllib.parse import parse_qsl, quote

import pytest
from pyspark.sql import functions as F

from fibregrade import Cycle, Rules
from fibregrade.functions import dates, display, ids, json, names, scores, urls
from tests.support import TODAY, at, day, evaluate


@pytest.fixture
def check(spark):
    """Assert that a function of the columns in `schema` maps each key of `cases` to its value."""

    def check_cases(function, schema: str, cases: dict) -> None:
        columns = [F.col(column.split()[0]) for column in schema.split(",")]
        assert (
            dict(zip(cases, evaluate(spark, function(*columns), schema, cases)))
            == cases
        )

    return check_cases


def test_assign_track_uses_unrounded_in_range_rate(check):
    cases = {74.996: "A", 75.0: "B", 0.0: "A", 99.0: "B", None: "U"}
    check(scores.assign_track, "rate double", cases)


def test_custom_rules_override_band_thresholds(check):
    strict_rules = Rules(target_pct=90, track_split_pct=85)
    check(
        lambda v: scores.score_band(v, strict_rules),
        "v double",
        {84.0: "red", 89.0: "amber"},
    )


def test_score_band_and_gap_to_target(check):
    def compute_band_and_gap(numerator, denominator):
        score = scores.safe_percent(numerator, denominator)
        return F.struct(scores.score_band(score), scores.gap_to_target(score))

    cases = {
        (4, 5): ("green", 1),
        (199, 250): ("amber", 1),
        (3, 4): ("amber", 5),
        (57, 100): ("red", 24),
        (0, 0): ("idle", None),
        (None, 5): ("idle", None),
    }
    check(compute_band_and_gap, "part long, whole long", cases)


def test_progress_and_late_count_treat_null_as_zero(check):
    check(scores.progress, "score double", {None: 0.0, 42.5: 42.5, 140.0: 100.0})
    check(scores.late_count, "ok long, total long", {(1, 3): 2, (None, None): 0})


def test_metric_and_binary_rounding_differ_at_midpoints(check):
    check(
        lambda v: scores.round_metric(v, 1),
        "v double",
        {0.15: 0.2, 0.25: 0.3, -0.25: -0.3},
    )
    hundredths = [n / 100 for n in (*range(10_001), 123_445)]
    check(
        lambda v: scores.round_binary(v, 1),
        "v double",
        {v: round(v, 1) for v in hundredths},
    )


def test_billing_cycles_match_calendar_over_four_years(check):
    def build_cycle_struct(date):
        return F.struct(*dates.billing_cycle(date), dates.days_left(date))

    cases = {}
    for date in (day("2023-01-01") + timedelta(days=n) for n in range(1_462)):
        start = next(d for n in range(31) if (d := date - timedelta(days=n)).day == 16)
        end = next(d for n in range(31) if (d := date + timedelta(days=n)).day == 15)
        cycle = Cycle.holding(date)
        assert (cycle.start, cycle.end, cycle.days) == (
            start,
            end,
            (end - start).days + 1,
        )
        cases[date] = (start, end, (end - date).days)
    check(build_cycle_struct, "d date", cases)


def test_cycle_must_end_on_the_15th():
    with pytest.raises(ValueError, match="15th"):
        Cycle(day("2024-01-31"))


def test_grading_window_starts_5_or_15_days_before_cycle_end(check):
    cases = {
        ("A", day("2024-02-09")): False,
        ("A", day("2024-02-10")): True,
        ("B", day("2024-01-30")): False,
        ("U", day("2024-01-31")): True,
    }
    check(
        lambda t, d: scores.grading_window(t, dates.days_left(d))[1],
        "t string, d date",
        cases,
    )


def test_business_date_rolls_over_at_1830_utc(check):
    cases = {
        at("2024-01-15 18:29"): day("2024-01-15"),
        at("2024-01-15 18:30"): day("2024-01-16"),
    }
    check(lambda t: dates.business_time(t).cast("date"), "t timestamp_ntz", cases)
    assert Rules().business_date(at("2024-01-15 18:30+00:00")) == day("2024-01-16")


def test_age_days_counts_calendar_days(check):
    cases = {at("2024-01-29 23:59"): 1, at("2024-01-30 00:00"): 0, None: None}
    check(lambda t: dates.age_days(t, TODAY), "t timestamp_ntz", cases)


def test_ntz_timestamps_ignore_session_timezone_dst(check):
    check(
        dates.seconds_between,
        "a timestamp_ntz, b timestamp_ntz",
        {(at("2024-03-10 01:00"), at("2024-03-10 03:00:00.9")): 7_200},
    )
    check(
        lambda t: dates.hour_start(dates.time_slot(t, dates.SECONDS_PER_HOUR)),
        "t timestamp_ntz",
        {
            at(f"{hour}:59"): at(f"{hour}:00")
            for hour in ("2024-03-10 02", "1969-12-31 23")
        },
    )


def test_format_amount_uses_indian_digit_grouping(check):
    cases = {
        0: "0",
        323: "323",
        9_677: "9,677",
        1_234_567: "12,34,567",
        -123_456: "-1,23,456",
    }
    check(display.format_amount, "n long", {**cases, None: None})


def test_percentage_formatting(check):
    integer_cases = {168 / 194 * 100: "87", 79.6: "80", 0.5: "1", None: "—"}
    check(display.format_percent, "v double", integer_cases)
    cases = {
        (12, 13): "92.3",
        (4, 5): "80",
        (1, 1): "100",
        (1_601, 2_000): "80.1",
        (1, 0): None,
    }
    check(display.format_share, "part long, whole long", cases)


def test_cycle_label_spans_year_boundary(check):
    cases = {(day("2023-12-16"), day("2024-01-15")): "16 दिसंबर से 15 जनवरी तक"}
    check(display.cycle_label, "a date, b date", cases)


def test_ids_are_encoded_as_uri_components(check):
    inputs = [*map(chr, range(1, 128)), "é😀", "%21+ %7E"]
    check(
        display.encode_component,
        "t string",
        {t: quote(t, safe="!*'()") for t in inputs},
    )


def test_only_requested_ids_are_stripped_of_all_surrounding_whitespace(check):
    padded_id = "\t\N{NO-BREAK SPACE} Ab 12 \n"
    check(ids.normalize_requested_id, "t string", {padded_id: "ab 12", " \n": ""})
    check(ids.normalize_typed_id, "t string", {" Ab12\t ": "ab12\t"})
    check(ids.normalize_id, "t string", {" Ab12 ": " ab12 "})


def test_id_validation(check):
    valid = ["a1234", "abcdefghij"]
    invalid = ["a123", "abcdefghijk", "1abcde", "abcde\n", "abcdé", ""]
    check(
        ids.valid_id,
        "t string",
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_urls_split_at_first_delimiters(check):
    def parse_url(url):
        extractors = urls.url_host, urls.url_path, urls.url_query, urls.url_fragment
        return F.struct(*[extract(url) for extract in extractors])

    cases = {
        "https://h.example/a/b?x=1?y#f?z#g": ("h.example", "/a/b", "x=1?y", "f?z#g"),
        "https://h.example#f?z": ("h.example", "", "", "f?z"),
        "/a\n?u=https://h.example/": ("", "/a\n", "u=https://h.example/", ""),
        "about:blank": ("", "about:blank", "", ""),
    }
    check(parse_url, "url string", cases)


def test_query_parameters_are_parsed_as_form_urlencoded(check):
    queries = [
        "id=a+b%20c",
        "id=%zz%4",
        "id=%E0%A4%A8%ff",
        "id&id=x",
        "xid=1&id=a=b",
        "ID=1",
        "",
    ]
    cases = {
        q: dict(reversed(parse_qsl(q, keep_blank_values=True))).get("id", "")
        for q in queries
    }
    check(lambda q: urls.query_parameter(q, "id"), "q string", cases)


def test_extracts_id_at_end_of_long_query_string(check):
    def get_id_length(query):
        return F.length(ids.normalize_requested_id(urls.query_parameter(query, "id")))

    check(
        get_id_length,
        "query string",
        {f"{'trail=a&' * 50_000}id=a{'+' * 200_000}b+": 200_002},
    )


def test_json_field_requires_fully_valid_document(check):
    valid = {'{"a":"x"}': "x", ' {"a":110001}\n': "110001"}
    missing = ['{"a":null}', '{"b":{"a":1}}', '[{"a":1}]', '{"A":1}', "", None]
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1,}',
        "{'a':1}",
        '{"a":1,"a":2}',
    ]
    cases = {**valid, **dict.fromkeys([*missing, *malformed])}
    check(lambda t: json.json_field(json.parse_json_safe(t), "a"), "t string", cases)


def _make_field_reader(extract):
    return lambda value: extract(
        json.parse_json_safe(F.format_string('{"a":%s}', value)), "a"
    )


def test_json_number_parsing(check):
    integers = {"12": 12, "12.0": None, '"12"': None, "9" * 30: None}
    check(_make_field_reader(json.json_integer), "t string", integers)
    numbers = {"-37.9": -37, "100.0": 100, "1e2": 100, "0.00000001": 0, '"-4.5"': -4}
    invalid = dict.fromkeys(['"1e2"', '" 4"', "true", "[1]", "null", "1e40"])
    check(_make_field_reader(json.json_truncated), "t string", {**numbers, **invalid})


def test_devanagari_and_latin_names_normalize_to_same_key(check):
    cases = {
        "राम नगर": "ramnagar",
        "फ़िरोज़ कॉलोनी": "firozcolony",
        "\N{DEVANAGARI LETTER FA}िरो\N{DEVANAGARI LETTER ZA} बस्ती": "firozbasti",
        "आनंद विहार": "anandvihar",
        "\tRAM  Nagar.": "ramnagar",
    }
    check(names.name_key, "t string", cases)


def test_gap_to_target_rounds_up(check):
    values = [0.0, 56.99999999999999, 78.0, 79.999, 250.0]
    check(
        scores.gap_to_target, "v double", {v: max(1, math.ceil(80 - v)) for v in values}
    )
