"""Detect duplicate articles: those visible on the same day with the same byline and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.functions.text import duplicate_key
from copydesk.operators.calendar import filter_to_calendar_days
from copydesk.operators.joins import likely_matches
from copydesk.operators.visibility import count_visibility_events
from copydesk.periods import Span
from copydesk.sources.tables import Sources

GROUP = ("day_date", "dup_check")


def find_duplicate_candidates(articles: DataFrame, visibility: DataFrame) -> DataFrame:
    """Return one row per candidate article and day, with its text, `dup_check` and log row count `n_rows`.

    An article that is logged once and has a unique key cannot be a duplicate. This filters out most of the log by id
    before the wide keys are joined in. Keys are counted by hash; a collision only adds a harmless false positive.
    """
    keyed_articles = articles.withColumnRenamed("id", "article_id").withColumn(
        "dup_check", duplicate_key()
    )
    unique_articles = (
        keyed_articles.groupBy(F.xxhash64("dup_check"))
        .agg(
            F.min("article_id").alias("article_id"),
            (F.count("*") == 1).alias("is_alone"),
        )
        .where("is_alone")
    )
    return (
        count_visibility_events(visibility)
        .join(unique_articles, "article_id", "left")
        .where(F.col("is_alone").isNull() | (F.col("n_rows") > 1))
        .select("article_id", "day_date", "n_rows")
        .join(keyed_articles, "article_id")
    )


def prefilter_by_duplicate_keys(sources: Sources, keys: DataFrame) -> Sources:
    """Filter out most articles whose current `dup_check` is not in `keys`, along with their visibility log rows.

    The sources are not shuffled, and every remaining duplicate group is complete.
    """
    candidates = likely_matches(
        sources.articles.withColumn("dup_check", duplicate_key()), keys, ["dup_check"]
    )
    visibility = likely_matches(
        sources.article_visibility,
        candidates.withColumnRenamed("id", "article_id"),
        ["article_id"],
    )
    return sources.with_tables(
        articles=candidates.drop("dup_check"), article_visibility=visibility
    )


def find_duplicate_candidates_in_span(sources: Sources, span: Span) -> DataFrame:
    """Run `find_duplicate_candidates` on the calendar days in `span`."""
    return find_duplicate_candidates(
        sources.articles,
        filter_to_calendar_days(sources.article_visibility, sources.dim_day, span),
    )


def duplicate_groups(sources: Sources, span: Span) -> DataFrame:
    """Return each (day, key) pair that occurs more than once in the log, using current bylines and titles.

    Counts log rows, not articles, so an article logged twice in a day is its own duplicate. Articles without any
    text share the null key.
    """
    groups = (
        find_duplicate_candidates_in_span(sources, span)
        .groupBy(*GROUP)
        .agg(F.sum("n_rows").alias("article_count"))
    )
    return groups.where(F.col("article_count") > 1)
