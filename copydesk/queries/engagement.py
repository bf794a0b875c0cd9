"""Queries relating the completeness criteria to views, clicks and shares."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.engagement import clicks, features, regression
from copydesk.periods import Span
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources


def _build_features(spark: SparkSession, source_dir: str, span: Span) -> DataFrame:
    """Build the features lazily for single-pass queries. Multi-pass queries read the stored table instead."""
    return features.engagement_features(Sources.from_folder(spark, source_dir), span)


def engagement_features(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Write a feature table of each article's monthly criteria, views, clicks and shares."""
    return (
        Store(spark, store_dir)
        .table("engagement_features")
        .replace(_build_features(spark, source_dir, span))
    )


def engagement_by_score(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Aggregate view, click and share metrics by paid status and completeness score."""
    return features.engagement_by_score(engagement_features(spark, source_dir, span))


def view_weighted_rates(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Compute pass rates with each article weighted by its views."""
    return features.view_weighted_rates(_build_features(spark, source_dir, span))


def paid_fix_list(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """List each month's 100 most viewed paid articles that fail a criterion, with their failed criteria."""
    return features.paid_fix_list(_build_features(spark, source_dir, span))


def repair_effects(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Compare the month-over-month change in log views between fixed and unfixed articles for each criterion."""
    return features.repair_effects(_build_features(spark, source_dir, span))


def criteria_correlations(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Compute pairwise correlations among the criteria and log views."""
    return regression.criteria_correlations(_build_features(spark, source_dir, span))


def engagement_regression(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit and save linear models of views, clicks and shares, and report their explained variance."""
    return regression.engagement_regression(
        _build_features(spark, source_dir, span), Store(spark, store_dir)
    )


def permutation_importance(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Measure the increase in the view model's error when each criterion is permuted."""
    return regression.permutation_importance(_build_features(spark, source_dir, span))


def partial_dependence(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Predict engagement with each criterion in turn set to failed or passed for all articles."""
    return regression.partial_dependence(_build_features(spark, source_dir, span))


def criteria_subset_fit(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Fit a view model on every subset of the criteria to identify those with little predictive value."""
    return regression.criteria_subset_fit(_build_features(spark, source_dir, span))


def engagement_cross_validation(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Evaluate the view model with leave-one-month-out cross-validation."""
    return regression.cross_validate(engagement_features(spark, source_dir, span))


def click_rate_model(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Estimate each criterion's effect on the odds that a view converts to a click."""
    return clicks.fit_click_rate_model(_build_features(spark, source_dir, span))


def engagement_forecast(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save a view model on the earlier months of the span, and store its predictions for the last month."""
    store = Store(spark, store_dir)
    last_month = span.end.year * 100 + span.end.month
    return regression.forecast_views(
        engagement_features(spark, source_dir, span, store.root), store, last_month
    )


def fix_value_ranking(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Rank criteria by the estimated views gained from fixing them, to prioritize editorial work."""
    return regression.fix_value_ranking(engagement_features(spark, source_dir, span))
