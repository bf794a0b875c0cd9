"""Queries over article visibility and edit history."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis import edits, inventory
from copydesk.periods import Span
from copydesk.queries.defaults import DAILY_SPAN
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources


def visibility_spells(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Collapse the visibility log into streaks of consecutive visible days per article."""
    return inventory.visibility_streaks(
        Sources.from_folder(spark, source_dir).article_visibility, span
    )


def weekly_inventory_churn(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Count new, retained, returning and dropped articles per week, based on visibility."""
    return inventory.weekly_inventory_churn(
        Sources.from_folder(spark, source_dir).article_visibility, span
    )


def rolling_inventory(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Count distinct visible articles per day and over trailing 7-day and 28-day windows."""
    return inventory.rolling_inventory(
        Sources.from_folder(spark, source_dir).article_visibility, span
    )


def version_intervals(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the version history as validity intervals to support point-in-time article lookups."""
    intervals = edits.version_intervals(
        Sources.from_folder(spark, source_dir).article_versions
    )
    return Store(spark, store_dir).table("version_intervals").replace(intervals)


def edit_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the edits per month that fix or break each version criterion."""
    return edits.edit_effects(Sources.from_folder(spark, source_dir).article_versions)


def time_to_fix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the time to fix each criterion for articles that failed it when they first went live."""
    return edits.time_to_fix(Sources.from_folder(spark, source_dir).article_versions)


def compact_version_history(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the version history without duplicate rows or no-op edits and return a per-article compaction summary."""
    versions = Sources.from_folder(spark, source_dir).article_versions
    table = Store(spark, store_dir).table("compact_versions")
    # Article bodies make up nearly all the data, and Zstandard compresses text much better than the default Snappy.
    compacted_versions = table.replace(
        edits.compact_versions(versions), compression="zstd"
    )
    return edits.compaction_summary(versions, compacted_versions)
