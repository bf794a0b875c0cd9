"""Queries that help editors investigate and resolve duplicate articles."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis import copies
from copydesk.operators.duplicates import duplicate_groups
from copydesk.periods import Span
from copydesk.queries.defaults import DAILY_SPAN
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources


def duplicate_listing(
    spark: SparkSession,
    source_dir: str,
    span: Span = DAILY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Export all duplicate groups with global row numbers. Reading the files in name order preserves the sort order."""
    listing_df = copies.duplicate_listing(
        duplicate_groups(Sources.from_folder(spark, source_dir), span)
    )
    return Store(spark, store_dir).table("duplicate_listing").replace(listing_df)


def duplicate_members(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """List the articles in each daily duplicate group and flag the one to keep."""
    return copies.duplicate_members(Sources.from_folder(spark, source_dir), span)


def duplicate_causes(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Count daily duplicate groups by cause, separating true duplicates from false positives due to bad data."""
    return copies.duplicate_causes(Sources.from_folder(spark, source_dir), span)


def duplicate_spelling_variants(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Find same-day duplicates that exact matching misses because of case or whitespace differences."""
    sources = Sources.from_folder(spark, source_dir)
    return copies.duplicate_spelling_variants(
        sources.articles, sources.article_visibility, span
    )


def duplicate_source_pairs(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Count daily duplicate pairs by month and pair of article sources."""
    return copies.duplicate_source_pairs(Sources.from_folder(spark, source_dir), span)


def historical_duplicate_groups(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Find duplicates using the author names and titles visible as of each day instead of the current values."""
    return copies.historical_duplicate_groups(
        Sources.from_folder(spark, source_dir), span
    )


def duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster articles transitively linked by a shared author name and title in any version."""
    sources = Sources.from_folder(spark, source_dir)
    return copies.duplicate_clusters(sources.articles, sources.article_versions)


def author_alias_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster author IDs by shared author name to find biographies stored under another ID."""
    sources = Sources.from_folder(spark, source_dir)
    return copies.author_alias_clusters(sources.article_versions, sources.authors)
