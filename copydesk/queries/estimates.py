"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis import estimates
from copydesk.operators.scoring import evaluate_articles
from copydesk.periods import Span
from copydesk.queries.defaults import DAILY_SPAN, MONTHLY_SPAN
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources


def approx_visible_articles(
    spark: SparkSession,
    source_dir: str,
    span: Span = DAILY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Store daily sketches of visible articles and merge them to estimate distinct counts over longer periods."""
    sketches = estimates.daily_sketches(
        Sources.from_folder(spark, source_dir).article_visibility, span
    )
    return estimates.estimate_distinct_articles(
        Store(spark, store_dir).table("daily_sketches").replace(sketches), span
    )


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate title and body length percentiles per article source to help tune the length thresholds."""
    return estimates.estimate_length_quantiles(
        Sources.from_folder(spark, source_dir).article_versions
    )


def approx_frequent_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the author name and title combinations that each account for at least 0.2% of the visibility log."""
    sources = Sources.from_folder(spark, source_dir)
    return estimates.frequent_duplicate_keys(
        sources.articles, sources.article_visibility
    )


def sampled_criteria_rates(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN, seed: int = 0
) -> DataFrame:
    """Estimate pass rates from a 10% random sample of articles."""
    return estimates.sampled_criteria_rates(
        Sources.from_folder(spark, source_dir), span, seed=seed
    )


def review_sample(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of 20 articles per period and score for manual review."""
    return estimates.sample_for_review(
        evaluate_articles(Sources.from_folder(spark, source_dir), span), seed=seed
    )
