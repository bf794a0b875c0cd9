"""Published reports and their pre-publish data quality checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.operators import reports, visibility
from copydesk.operators.calendar import period_bounds
from copydesk.operators.categories import category_detected
from copydesk.operators.duplicates import duplicate_groups
from copydesk.operators.joins import union_all
from copydesk.operators.scoring import evaluate_articles
from copydesk.periods import Grain, Span
from copydesk.plans.gates import (
    DEFAULT_MIN_ROWS,
    OPEN_GATES,
    SCHEDULED_MIN_ROWS,
    GateMinimums,
    gate_results,
)
from copydesk.plans.measured_history import with_cached_version_facts
from copydesk.plans.publishing import RATES, SCORES, Publication, audit_stamp
from copydesk.plans.report_run import run_report
from copydesk.plans.working_tables import WorkingTables, describe_working_tables
from copydesk.queries.defaults import (
    DAILY_SPAN,
    MONTHLY_RUN_DAY,
    MONTHLY_SPAN,
    WEEKLY_RUN_DAY,
    WEEKLY_SPAN,
)
from copydesk.session import materialize
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources

NOT_EMPTY = GateMinimums(categories=1, duplicates=0, criteria=1)


def backfill_report(
    spark: SparkSession,
    source_dir: str,
    span: Span = WEEKLY_SPAN,
    store_dir: str | None = None,
    minimums: GateMinimums = NOT_EMPTY,
) -> DataFrame:
    """Backfill all periods in the span in a single run and return the two dashboard tables joined."""
    return run_report(
        Sources.from_folder(spark, source_dir), Store(spark, store_dir), span, minimums
    ).dashboards


def monthly_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = MONTHLY_RUN_DAY,
    store_dir: str | None = None,
    minimums: GateMinimums = NOT_EMPTY,
) -> DataFrame:
    """Run the report pipeline for the calendar month before `as_of`."""
    return backfill_report(
        spark, source_dir, Span.previous(Grain.MONTH, as_of), store_dir, minimums
    )


def weekly_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = WEEKLY_RUN_DAY,
    store_dir: str | None = None,
    minimums: GateMinimums = NOT_EMPTY,
) -> DataFrame:
    """Run the report pipeline for the Monday-to-Sunday week before `as_of`."""
    return backfill_report(
        spark, source_dir, Span.previous(Grain.WEEK, as_of), store_dir, minimums
    )


def named_working_tables(
    spark: SparkSession,
    source_dir: str,
    run_days: Sequence[date] = (date(2025, 1, 1), MONTHLY_RUN_DAY),
    store_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the monthly report per run day and summarize the seven working tables in the catalog after each run."""
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark, store_dir, database)
    run_stats = []
    for run_no, run_day in enumerate(run_days, start=1):
        run_report(sources, store, Span.previous(Grain.MONTH, run_day), OPEN_GATES)
        table_stats = describe_working_tables(spark, store.database.name, Grain.MONTH)
        run_stats.append(
            materialize(table_stats.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(run_stats)


def criteria_rates(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish each criterion's pass rate per period for paid, unpaid and all inventory."""
    store = Store(spark, store_dir)
    sources = with_cached_version_facts(Sources.from_folder(spark, source_dir), store)
    rates = reports.compute_criteria_rates(
        evaluate_articles(sources, span), period_bounds(sources, span.grain)
    )
    publication = Publication(store, RATES, span.grain)
    publication.append(rates, audit_stamp())
    return publication.refresh_dashboard()


def score_summary(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the article scores and publish their mean and median per period for paid, unpaid and all inventory."""
    store = Store(spark, store_dir)
    sources = with_cached_version_facts(Sources.from_folder(spark, source_dir), store)
    scores = WorkingTables(sources, store, span).replace_scores(
        evaluate_articles(sources, span)
    )
    publication = Publication(store, SCORES, span.grain)
    publication.append(
        reports.compute_score_summary(scores, period_bounds(sources, span.grain)),
        audit_stamp(),
    )
    return publication.refresh_dashboard()


def daily_completeness(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Compute daily pass rates and scores using the version of each article that was live that day."""
    sources = Sources.from_folder(spark, source_dir)
    criteria = evaluate_articles(sources, Span(Grain.DAY, span.start, span.end))
    metrics = reports.compute_rates_and_scores(
        criteria, period_bounds(sources, Grain.DAY)
    )
    return metrics.withColumnRenamed("period_start_day", "day_date").select(
        "day_date", "inv_category", *reports.RATE_COLUMNS, *reports.SCORE_COLUMNS
    )


def row_count_gate(
    spark: SparkSession, source_dir: str, span: Span = MONTHLY_SPAN
) -> DataFrame:
    """Check the row counts of the three gated tables against the scheduled and default minimums."""
    sources = Sources.from_folder(spark, source_dir)
    visible_articles = visibility.visible_articles(
        sources.articles, sources.article_visibility, span
    )
    tables = {
        "category_detected": category_detected(
            visible_articles, sources.title_entities, sources.tag_entities
        ),
        "duplicate_groups": duplicate_groups(sources, span),
        "article_criteria": evaluate_articles(sources, span),
    }
    return gate_results(tables, [SCHEDULED_MIN_ROWS, DEFAULT_MIN_ROWS])


def source_readiness(
    spark: SparkSession, source_dir: str, span: Span = DAILY_SPAN
) -> DataFrame:
    """Check whether upstream visibility data has been loaded for each day in the span."""
    sources = Sources.from_folder(spark, source_dir)
    return visibility.compute_source_readiness(
        sources.article_visibility, sources.dim_day, span
    )
