"""Tests for the scoring report on a worked example, and for edge cases in the scoring rules."""

import pytest

from copydesk import Grain, Sources, Span
from copydesk.functions.criteria import CRITERIA
from copydesk.operators.calendar import period_bounds
from copydesk.operators.duplicates import duplicate_groups
from copydesk.operators.reports import compute_rates_and_scores, compute_score_summary
from copydesk.operators.scoring import evaluate_articles
from copydesk.plans.incremental import SCORE_SCHEMA
from copydesk.session import materialize, create_small_dataframe
from tests.compare import assert_rows, collect_sorted_rows
from tests.portals import CATEGORY, day, parse_timestamp, shown, version, write_portal

JANUARY = Span(Grain.MONTH, day("2024-01-01"), day("2024-01-31"))


@pytest.fixture(scope="module")
def example(spark, example_portal):
    return Sources.from_folder(spark, example_portal)


@pytest.fixture(scope="module")
def criteria(example):
    return materialize(evaluate_articles(example, JANUARY))


def test_example_duplicates(example):
    assert_rows(duplicate_groups(example, JANUARY), [(day("2024-01-10"), "BobBeta", 3)])


def test_example_uses_version_as_of_last_visible_day(criteria):
    assert collect_sorted_rows(
        criteria,
        "article_id",
        "last_visible_day_in_period",
        "date_last_status",
        "article_source",
    ) == [
        (
            1,
            day("2024-01-20"),
            parse_timestamp("2024-01-20 23:59:59"),
            "Premium Customer",
        ),
        (2, day("2024-01-15"), parse_timestamp("2023-11-30"), "Crawled"),
        (3, day("2024-01-10"), parse_timestamp("2024-01-09"), "unknown"),
        (4, day("2024-01-31"), parse_timestamp("2024-01-30"), None),
        (5, day("2024-01-01"), parse_timestamp("2024-01-01"), "Crawled"),
        (9, day("2024-01-10"), parse_timestamp("2024-01-08"), "Crawled"),
    ]


def test_example_flags(criteria):
    flags = {
        article_id: "".join(map(str, values))
        for article_id, *values in collect_sorted_rows(
            criteria, "article_id", *CRITERIA
        )
    }
    assert flags == {
        1: "11111111",
        2: "11010011",
        3: "01000100",
        4: "00000010",
        5: "01011110",
        9: "01010010",
    }


def test_example_report(example, criteria):
    def make_expected_row(segment, n_rows, flag_sums, mean, median):
        return (
            segment,
            202401,
            JANUARY.start,
            JANUARY.end,
            n_rows,
            *[n / n_rows for n in flag_sums],
            mean,
            median,
        )

    assert_rows(
        compute_rates_and_scores(criteria, period_bounds(example, Grain.MONTH)),
        [
            make_expected_row("ALL INVENTORY", 6, [2, 5, 1, 4, 2, 3, 5, 2], 0.5, 0.5),
            make_expected_row("NOT PAID", 3, [1, 3, 0, 2, 0, 1, 2, 1], 0.417, 0.375),
            make_expected_row("PAID", 2, [1, 1, 1, 1, 1, 1, 2, 1], 0.563, 0.563),
        ],
    )


def test_score_summary_rounds_half_up_and_omits_empty_segments(spark, example):
    scores_df = create_small_dataframe(
        spark,
        [(202401, article_id, 0, 4 if article_id else 5) for article_id in range(50)],
        SCORE_SCHEMA,
    )
    summary_df = compute_score_summary(scores_df, period_bounds(example, Grain.MONTH))
    assert collect_sorted_rows(
        summary_df, "inv_category", "mean_score", "median_score"
    ) == [
        ("ALL INVENTORY", 0.503, 0.5),
        ("NOT PAID", 0.503, 0.5),
    ]


@pytest.fixture(scope="module")
def odd_cases(spark, tmp_path_factory):
    texts = {
        1: ("ab", "c"),
        2: ("a", "bc"),
        3: (None, None),
        4: ("", ""),
        5: ("Ann", "Twice"),
        6: ("Ann", "Tied"),
    }
    articles = [(article_id, *text) for article_id, text in texts.items()]
    tables = {
        "articles": articles,
        "article_versions": [
            *[
                version(article_id, "2024-01-02", author_name=name, title=title)
                for article_id, name, title in articles
            ],
            version(6, "2024-01-02", title="Tied", visibility_aspects=1, prominence=5),
            version(7, "2024-01-02"),
            version(7, "2024-01-02", loaded_at=parse_timestamp("2024-02-02")),
        ],
        "article_visibility": [
            shown(article_id, "2024-01-09") for article_id in [1, 2, 3, 4, 5, 5, 6, 7]
        ],
        "article_types": [(article_id, 0) for article_id in range(8)],
        "tag_entities": [(7, CATEGORY)],
    }
    sources = Sources.from_folder(
        spark, write_portal(tmp_path_factory.mktemp("odd"), tables)
    )
    rows = evaluate_articles(sources, JANUARY).collect()
    return lambda column, *article_ids: sorted(
        row[column] for row in rows if row.article_id in article_ids
    )


def test_articles_with_same_concatenated_author_and_title_are_duplicates(odd_cases):
    assert odd_cases("no_duplicates", 1, 2) == [0, 0]


def test_articles_with_null_or_empty_text_are_not_duplicates(odd_cases):
    assert odd_cases("no_duplicates", 3, 4) == [1, 1]


def test_article_logged_twice_is_flagged_as_duplicate(odd_cases):
    assert odd_cases("no_duplicates", 5) == [0]


def test_hidden_version_tied_with_live_version_is_also_evaluated(odd_cases):
    assert odd_cases("is_featured", 6) == [0, 1]


def test_deleted_article_is_evaluated_once_without_category(odd_cases):
    assert odd_cases("article_category_detected", 7) == [0]
