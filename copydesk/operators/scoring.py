"""Score each article against the eight criteria, as of its last visible day in each period."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    CRITERIA,
    VERSION_CRITERIA,
    completeness_score,
    flag,
)
from copydesk.operators.calendar import period_days
from copydesk.operators.categories import category_detected
from copydesk.operators.duplicates import duplicate_groups
from copydesk.operators.joins import join_hot_keys
from copydesk.operators.versions import (
    last_status_asof,
    extract_version_facts,
    join_versions_at_status,
)
from copydesk.operators.visibility import LAST_VISIBLE_DAY_COLUMN, last_visible_day
from copydesk.periods import Span
from copydesk.session import run_concurrently, materialize
from copydesk.sources.tables import Sources

SCORE = "article_completeness_score"

_VERSION_COLUMNS = (
    "date_last_status",
    LAST_VISIBLE_DAY_COLUMN,
    "period_id",
    "author_id",
    "dup_check",
    "article_source",
)
_SNAPSHOT = ("article_id", "is_premium", *_VERSION_COLUMNS, *VERSION_CRITERIA)


def _get_scoring_facts(versions: DataFrame) -> DataFrame:
    return extract_version_facts(versions).drop("loaded_at", "visibility_aspects")


def _join_article_types(status: DataFrame, article_types: DataFrame) -> DataFrame:
    """Join article types while there is still one row per article and period, before tied versions fan out."""
    return status.join(article_types.distinct(), "article_id")


def article_snapshot(
    versions: DataFrame, status: DataFrame, article_types: DataFrame, span: Span
) -> DataFrame:
    """Return the version for each row of the materialized `status`, with its five criteria and premium flag.

    Distinct tied versions and conflicting article types each produce a row. Articles without a type are dropped.
    """
    return join_versions_at_status(
        versions, _join_article_types(status, article_types), span, _get_scoring_facts
    ).select(*_SNAPSHOT)


def get_authors_with_bio(authors: DataFrame) -> DataFrame:
    """Return the `author_id` of each author whose biography is shown, with a `has_bio` flag."""
    return authors.where(F.col("author_bio_flag") != 0).select(
        "author_id", F.lit(True).alias("has_bio")
    )


def article_criteria(
    snapshot: DataFrame,
    authors: DataFrame,
    categories: DataFrame,
    duplicates: DataFrame,
) -> DataFrame:
    """Add the biography, category and duplicate criteria to the snapshot, without dropping or duplicating rows.

    Biographies and categories have no history, so their current values are used. Duplicates are checked only on
    the last visible day, using the article's byline and title as of that day.
    """
    # A ticker with many tied versions is a hot key here.
    joined = join_hot_keys(
        snapshot, _get_categorised_articles(categories), ["article_id"], "left"
    )
    return _add_article_level_criteria(joined, snapshot.columns, authors, duplicates)


def _get_categorised_articles(categories: DataFrame) -> DataFrame:
    categorised = categories.where(F.col("article_category_detected") == 1)
    return categorised.select(
        F.col("id").alias("article_id"), F.lit(True).alias("has_category")
    )


def _add_article_level_criteria(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    authors: DataFrame,
    duplicates: DataFrame,
) -> DataFrame:
    duplicate_keys = duplicates.select(
        F.col("day_date").alias(LAST_VISIBLE_DAY_COLUMN),
        "dup_check",
        F.lit(True).alias("is_copied"),
    )
    # Both join keys can be skewed, e.g. by a boilerplate title or a wire service author.
    joined = join_hot_keys(
        df, duplicate_keys, [LAST_VISIBLE_DAY_COLUMN, "dup_check"], "left"
    )
    joined = join_hot_keys(joined, get_authors_with_bio(authors), ["author_id"], "left")
    return joined.select(
        *passthrough_columns,
        flag(F.col("has_bio")).alias("author_bio_shown"),
        flag(F.col("has_category")).alias("article_category_detected"),
        flag(F.col("is_copied").isNull()).alias("no_duplicates"),
    )


def article_scores(criteria: DataFrame) -> DataFrame:
    """Return each article's score per period. Tied versions with equal scores are deduplicated."""
    return criteria.select(
        "period_id", "article_id", "is_premium", completeness_score().alias(SCORE)
    ).distinct()


def compute_max_scores(criteria: DataFrame) -> DataFrame:
    """Return the maximum `score` per article and period."""
    return criteria.groupBy("period_id", "article_id").agg(
        F.max(completeness_score()).alias("score")
    )


def compute_max_flags(criteria: DataFrame) -> DataFrame:
    """Aggregate to one row per article and period, setting each criterion and `is_paid` if any row has it set."""
    return criteria.groupBy("article_id", "period_id").agg(
        F.max(flag(F.col("is_premium") == 1)).alias("is_paid"),
        *[F.max(name).alias(name) for name in CRITERIA],
    )


def get_scoring_days(sources: Sources, span: Span) -> DataFrame:
    """Return each article's last visible day per period, considering only days within the span."""
    return last_visible_day(
        sources.article_visibility.where(span.holds()), period_days(sources, span.grain)
    )


def get_scoring_statuses(sources: Sources, span: Span) -> DataFrame:
    """Return the rows of `get_scoring_days` with the timestamp of the version that was live on each day."""
    return last_status_asof(
        sources.article_versions,
        get_scoring_days(sources, span),
        LAST_VISIBLE_DAY_COLUMN,
        span,
    )


def evaluate_articles(sources: Sources, span: Span) -> DataFrame:
    """Compute `article_criteria` end to end from the source tables."""
    return evaluate_scoring_days(
        sources, span, get_scoring_days(sources, span), duplicate_groups(sources, span)
    )


def evaluate_scoring_days(
    sources: Sources, span: Span, scoring_days: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Evaluate the criteria for any subset of `get_scoring_days`, given those articles' candidate duplicate groups.

    All per-article lookups are joined while the status is partitioned by article, and the result is materialized once.
    The duplicate groups are independent of it, so they are materialized concurrently.
    """
    status = last_status_asof(
        sources.article_versions, scoring_days, LAST_VISIBLE_DAY_COLUMN, span
    )
    # The status contains only visible articles, so categories need no separate scan of the visibility log.
    categories = category_detected(
        sources.articles, sources.title_entities, sources.tag_entities
    )
    enriched = _join_article_types(status, sources.article_types).join(
        _get_categorised_articles(categories), "article_id", "left"
    )
    enriched, duplicates = run_concurrently(
        sources.spark, partial(materialize, enriched), partial(materialize, duplicates)
    )
    snapshot = join_versions_at_status(
        sources.article_versions, enriched, span, _get_scoring_facts
    )
    return _add_article_level_criteria(snapshot, _SNAPSHOT, sources.authors, duplicates)
