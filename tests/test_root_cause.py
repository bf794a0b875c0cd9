"""Inject faults into an otherwise stable synthetic dataset and check that each ranks as the top root cause."""

from datetime import timedelta

import pytest

from copydesk import Grain, Sources, Span
from copydesk.analysis.root_cause import anomaly_root_cause
from copydesk.queries import breakdowns
from copydesk.queries.breakdowns_sql import WEEKLY_RATE_TREND_SQL
from copydesk.queries.defaults import WEEKLY_SPAN
from tests.compare import assert_rows, collect_sorted_rows, run_sql
from tests.portals import (
    CATEGORY,
    make_date_range,
    parse_timestamp,
    shown,
    version,
    write_portal,
)

DAYS = make_date_range("2024-11-04", 56)
ARTICLES = range(60)


@pytest.fixture(scope="module")
def first_suspects(spark, tmp_path_factory):
    def make_version_row(article_id, event_date, **overrides):
        defaults = {
            "author_id": article_id % 5,
            "source": "PC" if article_id % 3 else "cr",
            "rating": 4.0,
        }
        loaded_at = parse_timestamp(event_date) + timedelta(days=article_id % 7)
        return version(
            article_id, event_date, **(defaults | {"loaded_at": loaded_at} | overrides)
        )

    def make_visibility_row(article_id, event_date, hour="03"):
        return shown(
            article_id, str(event_date), f"{event_date + timedelta(1)} {hour}:00"
        )

    new_ids = range(100, 120)
    all_ids = [*ARTICLES, *new_ids]
    baseline_events = [
        (article_id, date)
        for article_id in ARTICLES
        for date in DAYS
        if date.weekday() == article_id % 7
    ]
    tables = {
        "articles": [
            (article_id, "Ann", f"Story {article_id}") for article_id in all_ids
        ],
        "article_types": [(article_id, None) for article_id in all_ids],
        "tag_entities": [(article_id, CATEGORY) for article_id in ARTICLES],
        "article_versions": [
            *[make_version_row(article_id, "2024-10-01") for article_id in all_ids],
            *[
                make_version_row(article_id, "2024-11-25", is_gframe=1)
                for article_id in ARTICLES[::3]
            ],
            *[
                make_version_row(article_id, "2024-12-02")
                for article_id in ARTICLES[::3]
            ],
            *[
                make_version_row(article_id, "2024-12-23", rating=None)
                for article_id in ARTICLES[2::5]
            ],
        ],
        "article_visibility": [
            *[make_visibility_row(*row) for row in baseline_events],
            *[
                make_visibility_row(*row, hour="08")
                for row in baseline_events
                if str(row[1]) == "2024-12-04"
            ],
            *[
                make_visibility_row(article_id, DAYS[42 + article_id % 7])
                for article_id in new_ids
            ],
        ],
    }
    portal = write_portal(tmp_path_factory.mktemp("faults"), tables)
    suspects_df = breakdowns.anomaly_root_cause(
        spark, portal, Span(Grain.WEEK, DAYS[0], DAYS[-1])
    )
    return {
        (row.period_id, row.criterion): row
        for row in suspects_df.where("suspect_rank = 1").collect()
    }


@pytest.mark.parametrize(
    ("week", "criterion", "dimension", "suspect", "table"),
    [
        (202448, "is_mobile_friendly", "source", "Crawled", "article_versions"),
        (
            202449,
            "no_duplicates",
            "visibility_load",
            "2024-12-05 08:00:00",
            "article_visibility",
        ),
        (
            202451,
            "article_category_detected",
            "first_shown_week",
            "2024-12-16",
            "title_entities,tag_entities",
        ),
        (202452, "reader_rating_shown", "author", "2", "article_versions"),
    ],
)
def test_injected_fault_is_top_ranked_suspect(
    first_suspects, week, criterion, dimension, suspect, table
):
    top_suspect = first_suspects[week, criterion]
    assert (top_suspect.dimension, top_suspect.suspect, top_suspect.upstream_table) == (
        dimension,
        suspect,
        table,
    )
    assert (top_suspect.suspect_rate, top_suspect.share_of_change) == pytest.approx(
        (0, 1)
    )


def test_stable_metrics_do_not_alert_and_double_loaded_day_is_flagged(first_suspects):
    assert len(first_suspects) == 4
    assert first_suspects[202449, "no_duplicates"].odd_load_days == "2024-12-04 high"


def test_share_of_change_sums_to_one_per_alert_and_dimension(spark, messy_portal):
    alert_keys = ["inv_category", "period_id", "criterion"]
    suspects_df = anomaly_root_cause(
        Sources.from_folder(spark, messy_portal), WEEKLY_SPAN, n_suspects=10**6
    )
    totals_df = (
        suspects_df.groupBy(*alert_keys, "dimension")
        .sum("share_of_change")
        .drop("dimension")
    )
    alerts = collect_sorted_rows(
        run_sql(messy_portal, f"FROM ({WEEKLY_RATE_TREND_SQL}) WHERE is_alert"),
        *alert_keys,
    )
    assert alerts
    assert_rows(totals_df, [(*row, 1.0) for row in alerts] * 6)
