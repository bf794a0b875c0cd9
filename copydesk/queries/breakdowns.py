"""Queries for article completeness breakdowns and trends."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis import breakdowns, root_cause, trends
from copydesk.operators.calendar import period_bounds
from copydesk.operators.reports import compute_criteria_rates
from copydesk.operators.scoring import article_scores, evaluate_articles
from copydesk.periods import Span
from copydesk.queries.defaults import MONTHLY_SPAN, WEEKLY_SPAN
from copydesk.sources.tables import Sources


def _compute_criteria(spark: SparkSession, source_dir: str, span: Span) -> DataFrame:
    return evaluate_articles(Sources.from_folder(spark, source_dir), span)


def rates_by_source(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return pass rates by article source, to identify sources that deliver incomplete articles."""
    return breakdowns.rates_by_source(_compute_criteria(spark, source_dir, span))


def score_distribution(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return the distribution of articles across the nine possible scores, per period and segment."""
    return breakdowns.score_distribution(
        article_scores(_compute_criteria(spark, source_dir, span))
    )


def failure_patterns(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Rank the combinations of failed criteria within each period."""
    return breakdowns.failure_patterns(_compute_criteria(spark, source_dir, span))


def fix_order_plan(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return the order in which to fix the criteria so that each step completes the most articles."""
    return breakdowns.plan_fix_order(_compute_criteria(spark, source_dir, span))


def author_scorecard(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return each author's mean score, rank and weakest criterion per period."""
    return breakdowns.author_scorecard(_compute_criteria(spark, source_dir, span))


def threshold_sensitivity(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return the title and body pass rates under alternative length thresholds."""
    return breakdowns.threshold_sensitivity(
        Sources.from_folder(spark, source_dir), span
    )


def weekly_rate_trend(
    spark: SparkSession, source_dir: str, span: Span = WEEKLY_SPAN
) -> DataFrame:
    """Return the week-over-week trend of each pass rate, with alerts for anomalous changes."""
    sources = Sources.from_folder(spark, source_dir)
    rates = compute_criteria_rates(
        evaluate_articles(sources, span), period_bounds(sources, span.grain)
    )
    return trends.rate_trend(rates).drop("baseline_period_id")


def rate_change_breakdown(
    spark: SparkSession, source_dir: str, span: Span = WEEKLY_SPAN
) -> DataFrame:
    """Break down each week's change in passing articles into additions, removals, fixes and regressions."""
    return trends.rate_change_breakdown(_compute_criteria(spark, source_dir, span))


def score_transitions(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Count the articles for each score transition between consecutive periods."""
    return trends.score_transitions(_compute_criteria(spark, source_dir, span))


def anomaly_root_cause(
    spark: SparkSession, source_dir: str, span: Span = WEEKLY_SPAN
) -> DataFrame:
    """Return each weekly alert's likely root causes (loads, days, sources or authors) and the table to investigate."""
    return root_cause.anomaly_root_cause(Sources.from_folder(spark, source_dir), span)
