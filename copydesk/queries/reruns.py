"""Rerun scenarios: late-arriving data, failed gates and interrupted runs. Each query starts from an empty store."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copydesk.functions.dates import timestamp_ntz_literal
from copydesk.operators.calendar import period_bounds
from copydesk.operators.joins import union_all
from copydesk.operators.reports import (
    REPORT_HEADER_COLUMNS,
    REPORT_KEY,
    SCORE_COLUMNS,
    compute_rates_and_scores,
)
from copydesk.operators.scoring import (
    article_snapshot,
    evaluate_articles,
    get_scoring_statuses,
)
from copydesk.periods import ONE_DAY, Grain, Span
from copydesk.plans.backfill import Backfill
from copydesk.plans.gates import OPEN_GATES, GateError
from copydesk.plans.measured_history import with_cached_version_facts
from copydesk.plans.publishing import (
    RATES,
    SCORES,
    STAMP,
    Publication,
    TableExistsError,
    append_run,
    audit_stamp,
    refresh_dashboards,
    withdraw_run,
)
from copydesk.plans.report_run import run_report
from copydesk.queries.defaults import MONTHLY_RUN_DAY, MONTHLY_SPAN
from copydesk.queries.reports import score_summary
from copydesk.session import run_concurrently, materialize, create_small_dataframe
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources

RERUN_STAMPS = (datetime(2025, 2, 1, 12), datetime(2025, 4, 1, 12))
# Weekly runs as (audit timestamp, span) pairs, listed in append order, which differs from timestamp order.
OVERLAPPING_RUNS = (
    (datetime(2025, 1, 6, 12), Span(Grain.WEEK, date(2024, 11, 1), date(2025, 1, 5))),
    (datetime(2025, 3, 3, 12), Span(Grain.WEEK, date(2025, 1, 20), date(2025, 2, 28))),
    (datetime(2025, 2, 3, 12), Span(Grain.WEEK, date(2024, 12, 23), date(2025, 2, 2))),
)


def _get_publications(store: Store, grain: Grain) -> tuple[Publication, Publication]:
    return Publication(store, RATES, grain), Publication(store, SCORES, grain)


def _run_at_timestamps(
    spark: SparkSession, source_dir: str, as_of: date, stamps: Sequence[datetime]
) -> tuple[Publication, Publication]:
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark)
    span = Span.previous(Grain.MONTH, as_of)
    for audit_ts in stamps:
        run_report(sources.as_loaded_by(audit_ts), store, span, OPEN_GATES, audit_ts)
    return _get_publications(store, span.grain)


def late_data_rerun(
    spark: SparkSession,
    source_dir: str,
    as_of: date = MONTHLY_RUN_DAY,
    stamps: Sequence[datetime] = RERUN_STAMPS,
) -> DataFrame:
    """Run the monthly report on the data loaded as of each timestamp and return the two history tables joined."""
    rates, scores = _run_at_timestamps(spark, source_dir, as_of, stamps)
    is_latest = F.col(STAMP) == F.max(STAMP).over(Window.partitionBy(*REPORT_KEY))
    return (
        rates.history()
        .join(scores.history(), [STAMP, *REPORT_HEADER_COLUMNS])
        .withColumn("is_latest", is_latest)
    )


def restated_figures(
    spark: SparkSession,
    source_dir: str,
    as_of: date = MONTHLY_RUN_DAY,
    stamps: Sequence[datetime] = RERUN_STAMPS,
) -> DataFrame:
    """Run the monthly report at each timestamp and return the old and new values of metrics restated by late data."""
    return union_all(
        publication.restatements()
        for publication in _run_at_timestamps(spark, source_dir, as_of, stamps)
    )


def _append_runs(
    spark: SparkSession, source_dir: str, runs: Sequence[tuple[datetime, Span]]
) -> tuple[Store, Grain]:
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark)
    (grain,) = {span.grain for _, span in runs}
    cached_sources = with_cached_version_facts(sources, store)

    def compute_metrics(audit_ts: datetime, span: Span) -> DataFrame:
        criteria = evaluate_articles(cached_sources.as_loaded_by(audit_ts), span)
        return materialize(
            compute_rates_and_scores(criteria, period_bounds(sources, grain))
        )

    for (audit_ts, _), metrics in zip(
        runs, run_concurrently(spark, *[partial(compute_metrics, *run) for run in runs])
    ):
        append_run(store, grain, {RATES: metrics, SCORES: metrics}, audit_ts)
    return store, grain


def latest_dashboards(
    spark: SparkSession,
    source_dir: str,
    runs: Sequence[tuple[datetime, Span]] = OVERLAPPING_RUNS,
) -> DataFrame:
    """Append overlapping runs of the same grain, rebuild the dashboards and number the rows, latest period first."""
    # The unpartitioned window is safe because there are only three rows per period.
    row_position = F.row_number().over(
        Window.orderBy(F.desc("period_id"), "inv_category")
    )
    return refresh_dashboards(*_append_runs(spark, source_dir, runs)).withColumn(
        "row_position", row_position
    )


def withdraw_published_run(
    spark: SparkSession,
    source_dir: str,
    runs: Sequence[tuple[datetime, Span]] = OVERLAPPING_RUNS,
    withdrawn: datetime = datetime(2025, 2, 3, 12),
) -> DataFrame:
    """Publish overlapping runs, roll one back after taking a backup, and return the outcome for each dashboard row."""
    store, grain = _append_runs(spark, source_dir, runs)
    rates, scores = _get_publications(store, grain)
    keys_before = refresh_dashboards(store, grain).select(*REPORT_KEY)
    backups = withdraw_run(store, grain, withdrawn)

    def summarize_history(
        tables: Sequence[DataFrame], max_ts_col: str, count_col: str
    ) -> DataFrame:
        return (
            union_all(tables)
            .groupBy(*REPORT_KEY)
            .agg(F.max(STAMP).alias(max_ts_col), F.count("*").alias(count_col))
        )

    outcome = (
        F.when(F.col("stamp_before") != timestamp_ntz_literal(withdrawn), "kept")
        .when(F.col(STAMP).isNotNull(), "reverted")
        .otherwise("removed")
    )
    value_cols = [STAMP, "nr_articles_total", *SCORE_COLUMNS]
    join_keys = list(REPORT_KEY)
    return (
        keys_before.join(
            summarize_history(backups, "stamp_before", "copied_rows"), join_keys
        )
        .join(
            summarize_history(
                [rates.history(), scores.history()], STAMP, "history_rows"
            ),
            join_keys,
            "left",
        )
        .join(
            rates.dashboard().join(scores.dashboard(), list(REPORT_HEADER_COLUMNS)),
            join_keys,
            "left",
        )
        .select(
            *join_keys,
            outcome.alias("outcome"),
            *value_cols,
            "copied_rows",
            "history_rows",
        )
        .fillna({"history_rows": 0})
    )


def resume_stopped_backfill(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    appends_before_stop: int = 3,
) -> DataFrame:
    """Interrupt and resume a backfill, then return the dashboards with their history row counts.

    Each period takes two appends, so an odd `appends_before_stop` interrupts between a period's rates and its scores.
    """
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark)
    audit_ts = audit_stamp()
    list(
        islice(
            Backfill(sources, store, span, audit_ts, OPEN_GATES).appends(),
            appends_before_stop,
        )
    )
    dashboards = Backfill(
        sources, Store(spark, store.root), span, audit_ts, OPEN_GATES
    ).run()

    for publication in _get_publications(store, span.grain):
        count_col = f"{publication.report.stem}_history_rows"
        counts = (
            publication.history()
            .groupBy(*REPORT_KEY)
            .agg(F.count("*").alias(count_col))
        )
        dashboards = dashboards.join(counts, list(REPORT_KEY)).select(
            *dashboards.columns, count_col
        )
    return dashboards


def gate_holds_publish(
    spark: SparkSession, source_dir: str, as_of: date = MONTHLY_RUN_DAY
) -> DataFrame:
    """Attempt the monthly report twice and return the published row counts after each attempt.

    The criteria gate's threshold is first one above the actual row count, then equal to it.
    """
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark)
    span = Span.previous(Grain.MONTH, as_of)
    rates, scores = _get_publications(store, span.grain)
    # The snapshot has the same row count as the criteria. Counting it also caches version facts for both attempts.
    cached_sources = with_cached_version_facts(sources, store)
    statuses = materialize(get_scoring_statuses(cached_sources, span))
    row_count = article_snapshot(
        cached_sources.article_versions, statuses, sources.article_types, span
    ).count()

    def attempt_publish(attempt_no: int, min_rows: int) -> tuple:
        try:
            run_report(sources, store, span, replace(OPEN_GATES, criteria=min_rows))
            passed = True
        except GateError:
            passed = False
        dashboards = union_all([rates.dashboard(), scores.dashboard()])
        published_counts = run_concurrently(
            spark, rates.history().count, scores.history().count, dashboards.count
        )
        return (attempt_no, row_count, min_rows, passed, *published_counts)

    schema = (
        "attempt INT, row_count BIGINT, min_rows BIGINT, passed BOOLEAN, "
        "rate_history_rows BIGINT, score_history_rows BIGINT, dashboard_rows BIGINT"
    )
    return create_small_dataframe(
        spark,
        [attempt_publish(1, row_count + 1), attempt_publish(2, row_count)],
        schema,
    )


def history_safety_copy(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    copy_after: date = date(2024, 12, 31),
) -> DataFrame:
    """Back up the score history between two runs and return the rows of both the history and the backup.

    Shows that neither the second run nor another backup attempt modifies the backup.
    """
    store = Store(spark)
    backup_name = "score_history_copy"
    scores = Publication(store, SCORES, span.grain)
    score_summary(spark, source_dir, replace(span, end=copy_after), store.root)
    backup = scores.copy_history(backup_name)
    score_summary(
        spark, source_dir, replace(span, start=copy_after + ONE_DAY), store.root
    )
    with suppress(TableExistsError):
        scores.copy_history(backup_name)

    tables = {"history": scores.history(), "copy": backup}
    return union_all(
        df.select(F.lit(name).alias("table_name"), *SCORES.columns)
        for name, df in tables.items()
    )
