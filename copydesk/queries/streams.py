"""Streaming jobs that process all available data, then stop. Given the same store, each resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.periods import Span
from copydesk.queries.defaults import WEEKLY_SPAN
from copydesk.sources.store import Store
from copydesk.streaming.categories import CategoryFlags
from copydesk.streaming.edits import (
    CriteriaRegressions,
    EditExposure,
    LiveStatus,
    VersionFactsJob,
)
from copydesk.streaming.runner import StreamingSources
from copydesk.streaming.scores import LiveScores
from copydesk.streaming.visibility import (
    DuplicateAlerts,
    LastVisibleDays,
    LoadMonitor,
    VisibilityIngest,
)


def stream_load_monitor(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of loaded and late-arriving visibility rows."""
    return LoadMonitor(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_visibility_ingest(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the visibility log into a cleaned table, deduplicated by article and day."""
    return VisibilityIngest(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_last_visible_day(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each article's last visible day per week."""
    return LastVisibleDays(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_duplicate_alerts(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as two articles with the same byline and title are visible on the same day."""
    return DuplicateAlerts(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_measured_versions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute version facts once per incoming edit so that reports never have to rescan old article bodies."""
    return VersionFactsJob(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_live_status(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each article's latest visible version and its five version criteria."""
    return LiveStatus(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_criteria_regressions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an edit causes a live article to fail a criterion it previously met."""
    return CriteriaRegressions(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_category_flags(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Combine the output of the title and tag detectors into one current category flag per article."""
    return CategoryFlags(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_edit_exposure(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join edits to the visibility log to check whether each edit was visible on the portal within two days."""
    return EditExposure(
        StreamingSources(spark, source_dir), Store(spark, store_dir)
    ).catch_up()


def stream_weekly_scores(
    spark: SparkSession,
    source_dir: str,
    span: Span = WEEKLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the weekly score dashboard as data arrives, without waiting for Monday's batch run."""
    return LiveScores(
        StreamingSources(spark, source_dir), Store(spark, store_dir), span
    ).catch_up()
