"""Data quality checks for the source tables and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from copydesk.analysis import audits, coverage, loads
from copydesk.operators.scoring import evaluate_articles
from copydesk.periods import Span
from copydesk.queries.defaults import DAILY_SPAN, MONTHLY_SPAN
from copydesk.sources.tables import Sources


def category_detection_paths(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Count articles categorized by title, tags, both or neither, grouped by the week they first appeared."""
    return coverage.category_detection_paths(
        Sources.from_folder(spark, source_dir), span
    )


def scoring_funnel(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Count visible articles by outcome: scored, or the reason for exclusion."""
    return coverage.scoring_funnel(Sources.from_folder(spark, source_dir), span)


def multi_counted_articles(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Find articles counted more than once in a report because of tied versions or conflicting paid labels."""
    return coverage.multi_counted_articles(
        evaluate_articles(Sources.from_folder(spark, source_dir), span)
    )


def shown_while_hidden(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Find articles logged as visible on days when their change history marks them as hidden all day."""
    sources = Sources.from_folder(spark, source_dir)
    return coverage.shown_while_hidden(
        sources.article_versions, sources.article_visibility, span
    )


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each source table."""
    return audits.source_key_audit(Sources.from_folder(spark, source_dir))


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity by counting source rows that reference a missing article, author or day."""
    return audits.orphan_audit(Sources.from_folder(spark, source_dir))


def version_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the criteria's input columns by month to detect upstream changes."""
    return audits.version_column_profile(
        Sources.from_folder(spark, source_dir).article_versions
    )


def current_state_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find mismatches between the current articles and the change history; the duplicate check relies on both."""
    sources = Sources.from_folder(spark, source_dir)
    return audits.current_state_mismatches(sources.articles, sources.article_versions)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of ingestion delays to help decide when to rerun a period."""
    sources = Sources.from_folder(spark, source_dir)
    return loads.late_arrival_profile(
        sources.article_versions, sources.article_visibility
    )


def scheduled_run_coverage(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Report the share of each period's rows loaded before its weekly or monthly run, and when the last row arrived."""
    sources = Sources.from_folder(spark, source_dir)
    return loads.scheduled_run_coverage(
        sources.article_versions, sources.article_visibility, span
    )


def daily_volume_anomalies(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Flag days whose visibility load is missing or has an unusually low or high row count."""
    return loads.daily_volume_anomalies(
        Sources.from_folder(spark, source_dir).article_visibility, span
    )
