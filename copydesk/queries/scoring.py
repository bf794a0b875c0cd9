"""Pipeline steps that transform the source tables into per-article scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.operators import calendar, scoring, versions, visibility
from copydesk.periods import Span
from copydesk.plans.working_tables import WorkingTables, preview
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.session import run_concurrently, materialize
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources, register_sources


def build_calendar(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write day, week and month dimensions for the source date range and return them joined, one row per day."""
    store = Store(spark, store_dir)
    tables = calendar.generate_calendar(
        Sources.from_folder(spark, source_dir).dim_day, "day_desc"
    )
    write_tasks = [
        partial(store.table(name).replace, df) for name, df in tables.items()
    ]
    days, weeks, months = run_concurrently(spark, *write_tasks)
    joined = days.join(F.broadcast(weeks), "week_id").join(
        F.broadcast(months), "month_id"
    )
    return joined.select(*days.columns, *weeks.columns[1:], *months.columns[1:])


def version_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each version with its cleaned body length, five version criteria, source label and duplicate key."""
    return versions.version_flags(
        Sources.from_folder(spark, source_dir).article_versions
    )


def visible_articles(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return the current articles that were visible on at least one day in the span."""
    sources = Sources.from_folder(spark, source_dir)
    return visibility.visible_articles(
        sources.articles, sources.article_visibility, span
    )


def category_detected(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Flag visible articles with a category detected in their title or tags, then write and preview the result.

    The portal and detector tables are read by name from separate catalog databases.
    """
    table_names = {
        **register_sources(
            spark, source_dir, "portal", ["articles", "article_visibility"]
        ),
        **register_sources(
            spark, source_dir, "detectors", ["title_entities", "tag_entities"]
        ),
    }
    categories = WorkingTables(
        Sources.from_catalog(spark, table_names), Store(spark, store_dir), span
    ).replace_categories()
    preview(categories)
    return categories


def duplicate_groups(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the byline and title combinations that appear in the visibility log more than once on the same day."""
    return WorkingTables(
        Sources.from_folder(spark, source_dir), Store(spark, store_dir), span
    ).replace_duplicates()


def last_visible_day(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return each article's last visible day per period, which is the as-of date for scoring."""
    return scoring.get_scoring_days(Sources.from_folder(spark, source_dir), span)


def last_status_asof(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return the timestamp of each article's latest visible version as of its last visible day."""
    return scoring.get_scoring_statuses(
        Sources.from_folder(spark, source_dir), span
    ).drop("period_id")


def article_snapshot(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Return each article's snapshot as of its last visible day per period, with its paid flag and version criteria."""
    sources = Sources.from_folder(spark, source_dir)
    statuses = materialize(scoring.get_scoring_statuses(sources, span))
    return scoring.article_snapshot(
        sources.article_versions, statuses, sources.article_types, span
    )


def article_criteria(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Write all eight criteria per article and period, along with their upstream working tables."""
    return WorkingTables(
        Sources.from_folder(spark, source_dir), Store(spark, store_dir), span
    ).replace_criteria()


def article_scores(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Compute each article's completeness score per period: one point for each criterion met."""
    return scoring.article_scores(
        scoring.evaluate_articles(Sources.from_folder(spark, source_dir), span)
    )
