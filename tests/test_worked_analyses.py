"""Test analyses on small inputs against hand-calculated results."""

from pyspark.sql import functions as F

from copydesk import Grain, Span
from copydesk.analysis.loads import scheduled_run_coverage
from copydesk.engagement.features import monthly_engagement, repair_effects
from copydesk.functions.criteria import CRITERIA
from copydesk.operators.calendar import DAY_CYCLE, day_pruning_predicate
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.session import create_small_dataframe
from copydesk.sources.schemas import SCHEMAS
from tests.compare import assert_rows
from tests.portals import day, shown, version


def test_run_coverage_counts_full_period_when_span_overlaps_it(spark):
    version_rows = [version(1, "2024-10-27"), version(1, "2024-10-28")]
    visibility_rows = [
        shown(1, "2024-10-29", "2024-11-04 12:00:01"),
        shown(1, "2024-11-01", "2024-11-04 12:00"),
        shown(1, "2024-11-30", "2024-12-02"),
        shown(1, "2024-12-01"),
    ]
    coverage_df = scheduled_run_coverage(
        create_small_dataframe(spark, version_rows, SCHEMAS["article_versions"]),
        create_small_dataframe(spark, visibility_rows, SCHEMAS["article_visibility"]),
        Span(Grain.DAY, day("2024-11-01"), day("2024-11-02")),
    )
    assert_rows(
        coverage_df.select("grain", "run_day", "table_name", "n_rows", "n_missed"),
        [
            ("week", day("2024-11-04"), "article_versions", 1, 0),
            ("week", day("2024-11-04"), "article_visibility", 2, 1),
            ("month", day("2024-12-01"), "article_visibility", 2, 1),
        ],
    )


def test_repairs_are_compared_between_consecutive_months_only(spark):
    # Articles 1 and 2 are repaired and 3 is not; 4 skips a month and 5 never failed.
    monthly_rows = [
        *[(1, 202412, 0, 1.0), (1, 202501, 1, 3.0)],
        *[(2, 202411, 0, 2.0), (2, 202412, 1, 3.0)],
        *[(3, 202411, 0, 2.0), (3, 202412, 0, 2.25)],
        *[(4, 202411, 0, 0.0), (4, 202501, 1, 9.0)],
        *[(5, 202411, 1, 0.0), (5, 202412, 1, 9.0)],
    ]
    features_df = create_small_dataframe(
        spark,
        monthly_rows,
        "article_id BIGINT, period_id BIGINT, is_featured INT, log_views DOUBLE",
    )
    features_df = features_df.withColumns(
        {name: F.lit(1) for name in CRITERIA if name != "is_featured"}
    )
    assert_rows(repair_effects(features_df), [("is_featured", 2, 1, 1.5, 0.25, 1.25)])


def test_counts_distinct_days_when_calendar_period_exceeds_one_month(spark):
    days = [day("2024-11-02"), day("2024-12-02")]
    calendar_df = create_small_dataframe(
        spark, [(date, 1, 202411) for date in days], SCHEMAS["dim_day"]
    )
    engagement_rows = [
        (1, days[0], 5, 1, 0),
        (1, days[0], 6, 1, 0),
        (1, days[1], 5, 1, 0),
        (1, days[1], 5, 1, 0),
    ]
    engagement_df = create_small_dataframe(
        spark, engagement_rows, SCHEMAS["article_engagement"]
    )
    assert_rows(
        monthly_engagement(engagement_df, calendar_df, MONTHLY_SPAN),
        [(1, 202411, 2, 16, 3, 0)],
    )


def test_day_pruning_predicate_is_bounded_and_matches_all_outlier_dates(spark):
    dates_df = spark.range(-50_000, 50_000, 5).selectExpr(
        "date_from_unix_date(int(id)) AS day_date"
    )
    predicate = day_pruning_predicate(dates_df)
    assert str(predicate).count(",") <= DAY_CYCLE
    assert dates_df.where(predicate).count() == 20_000
