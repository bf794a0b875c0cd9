import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from copydesk import Grain, Span
from copydesk.functions import criteria, dates, text
from copydesk.session import create_small_dataframe
from tests.portals import day, parse_timestamp


def evaluate_expression(spark, column_fn, values, data_type="STRING"):
    df = create_small_dataframe(
        spark, [[value] for value in values], f"value {data_type}"
    )
    return (
        df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def cleaned_by_pattern(html):
    return re.sub(" {2,}", " ", re.sub("<.*?>", "", html, flags=re.DOTALL))


def cleaned(html):
    return text.collapse_spaces(text.strip_tags(html))


def test_cleaning_matches_reference_regex_on_all_short_strings(spark):
    bodies = [
        "".join(chars)
        for length in range(9)
        for chars in product("<> é", repeat=length)
    ]
    assert evaluate_expression(spark, cleaned, bodies) == list(
        map(cleaned_by_pattern, bodies)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("<<>>   \n\tÿ") | st.characters(codec="utf-8"), max_size=60
        ),
        min_size=20,
    )
)
def test_text_length_counts_code_points(spark, bodies):
    assert evaluate_expression(spark, text.text_length, bodies) == [
        len(cleaned_by_pattern(body)) for body in bodies
    ]


def test_cleaning_does_not_decode_entities_or_trim_whitespace(spark):
    cases = {
        None: None,
        "1<2 and 3>2": "12",
        " a <b> \t&amp;\n<script>go()</script> ": " a \t&amp;\ngo() ",
        "<a\nhref=x>cut off  <img   src": "cut off <img src",
    }
    assert evaluate_expression(spark, cleaned, cases) == list(cases.values())


def test_text_length_includes_unclosed_tags(spark):
    assert evaluate_expression(spark, text.text_length, ["<b>" + "<x" * 500_000]) == [
        1_000_000
    ]


@pytest.mark.parametrize(
    ("criterion", "kind", "passing", "failing"),
    [
        (
            criteria.is_reasonable_length,
            "STRING",
            ["x" * 3000, "😀" * 15000, f"<p>{'x' * 15000}</p>"],
            [None, "", "é" * 2999, "x" * 15001, f"<p>{'x' * 2999}</p>", " " * 5000],
        ),
        (
            criteria.is_display_friendly_title,
            "STRING",
            [" ", "😀" * 120],
            [None, "", "x" * 121],
        ),
        (criteria.is_mobile_friendly, "INT", [0], [None, 1, 2]),
        (criteria.reader_rating_shown, "DOUBLE", [0.0, 4.5], [None]),
        (criteria.is_featured, "INT", [5], [None, 4, 6]),
    ],
    ids=criteria.VERSION_CRITERIA,
)
def test_version_criteria_boundary_values(spark, criterion, kind, passing, failing):
    assert evaluate_expression(spark, criterion, passing + failing, kind) == [1] * len(
        passing
    ) + [0] * len(failing)


def test_source_codes_must_match_exactly(spark):
    labels = evaluate_expression(
        spark, criteria.article_source, [None, "PC", "cr", "pc", "cr ", ""]
    )
    assert labels == ["unknown", "Premium Customer", "Crawled", None, None, None]


def test_duplicate_key_concatenates_without_separator_and_is_null_if_empty(spark):
    pairs = [
        ["ab", "c"],
        ["a", "bc"],
        [None, "abc"],
        [None, None],
        ["", ""],
        [" ", None],
    ]
    keys = evaluate_expression(
        spark, lambda pair: text.duplicate_key(pair[0], pair[1]), pairs, "ARRAY<STRING>"
    )
    assert keys == ["abc", "abc", "abc", None, None, " "]


def test_fingerprints_match_iff_rows_are_equal(spark):
    distinct_rows = [
        ("a", "b", 0.0),
        ("ab", "", 0.0),
        ("ab", None, 0.0),
        (None, "ab", 0.0),
        ("a|", "b", 0.0),
    ]
    df = create_small_dataframe(
        spark, [*distinct_rows, ("a", "b", -0.0)], "x STRING, y STRING, z DOUBLE"
    )
    assert df.select(text.fingerprint(df.schema.fields)).distinct().count() == len(
        distinct_rows
    )


def test_week_ids_use_iso_year(spark):
    days = map(day, ["2023-01-01", "2024-12-30", "2021-01-03"])
    assert evaluate_expression(spark, dates.week_id, days, "DATE") == [
        202252,
        202501,
        202053,
    ]


def test_hours_between_ignores_dst_transitions(spark):
    start = dates.timestamp_ntz_literal(parse_timestamp("2024-03-10 01:30"))
    end_times = map(
        parse_timestamp,
        ["2024-03-10 02:30", "2024-03-10 03:30", "2024-03-10 01:30:00.000036"],
    )
    assert evaluate_expression(
        spark, lambda end: dates.hours_between(start, end), end_times, "TIMESTAMP_NTZ"
    ) == [1, 2, 1e-8]


@pytest.mark.parametrize(
    ("grain", "as_of", "start", "end"),
    [
        ("month", "2025-02-01", "2025-01-01", "2025-01-31"),
        ("month", "2025-02-28", "2025-01-01", "2025-01-31"),
        ("month", "2024-03-31", "2024-02-01", "2024-02-29"),
        ("week", "2025-01-06", "2024-12-30", "2025-01-05"),
        ("week", "2025-01-12", "2024-12-30", "2025-01-05"),
        ("day", "2025-01-01", "2024-12-31", "2024-12-31"),
    ],
)
def test_previous_period(grain, as_of, start, end):
    assert Span.previous(grain, day(as_of)) == Span(grain, day(start), day(end))


def test_previous_period_defaults_to_today():
    assert 0 <= (date.today() - Span.previous(Grain.WEEK).end).days <= 8


def test_span_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Span(Grain.MONTH, day("2025-02-01"), day("2025-01-31"))
