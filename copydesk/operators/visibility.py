"""Aggregations over the visibility log.

A live ticker is logged at every refresh, so every step here aggregates before it shuffles. The output has
at most one row per article and day, which avoids skew in downstream joins and windows by article.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.calendar import calendar_days
from copydesk.periods import Span

LAST_VISIBLE_DAY_COLUMN = "last_visible_day_in_period"


def get_visibility_events(visibility: DataFrame, span: Span) -> DataFrame:
    """Return `article_id` and `day_date` for log rows within the span that have a non-null article ID."""
    return visibility.where(span.holds() & F.col("article_id").isNotNull()).select(
        "article_id", "day_date"
    )


def count_visibility_events(visibility: DataFrame) -> DataFrame:
    """Count log rows per `article_id` and `day_date` as `n_rows`, summing the counts of pre-aggregated input."""
    n_rows = F.sum("n_rows") if "n_rows" in visibility.columns else F.count("*")
    return visibility.groupBy("article_id", "day_date").agg(n_rows.alias("n_rows"))


def visible_days(visibility: DataFrame, span: Span) -> DataFrame:
    """Return the distinct (article, day) pairs logged within the span."""
    return get_visibility_events(visibility, span).distinct()


def visible_articles(
    articles: DataFrame, visibility: DataFrame, span: Span
) -> DataFrame:
    """Return the `id` of each current article that was visible on at least one day of the span."""
    visible_ids = (
        get_visibility_events(visibility, span)
        .select(F.col("article_id").alias("id"))
        .distinct()
    )
    return articles.select("id").join(visible_ids, "id", "left_semi")


def last_visible_day(visibility: DataFrame, period_days: DataFrame) -> DataFrame:
    """Return each article's last visible day per period. Supports both batch and streaming input."""
    return (
        visibility.join(F.broadcast(period_days), "day_date")
        .groupBy("article_id", "period_id")
        .agg(F.max("day_date").alias(LAST_VISIBLE_DAY_COLUMN))
    )


def compute_source_readiness(
    visibility: DataFrame, dim_day: DataFrame, span: Span
) -> DataFrame:
    """Return the loaded log row count and an `is_loaded` flag for each calendar day of the span."""
    daily_counts = visibility.where(span.holds()).groupBy("day_date").count()
    return (
        calendar_days(dim_day, span)
        .join(F.broadcast(daily_counts), "day_date", "left")
        .select(
            "day_date",
            F.zeroifnull("count").alias("row_count"),
            F.col("count").isNotNull().alias("is_loaded"),
        )
    )
