"""Queries that incrementally load new rows into stored tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.functions.dates import timestamp_ntz_literal
from copydesk.operators.joins import union_all
from copydesk.periods import Span
from copydesk.plans.current_articles import current_articles, upsert_edits
from copydesk.plans.delivery import (
    ACCEPTED,
    VisibleDaysTable,
    classify_delivery,
    validate_delivery,
    visibility_log,
)
from copydesk.plans.incremental import IncrementalScores, diff_scores
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.session import materialize
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources

BATCH_STARTS = (datetime(2025, 1, 1), datetime(2025, 2, 1))


def _split_by_load_time(
    df: DataFrame, batch_starts: Sequence[datetime]
) -> list[DataFrame]:
    start_conditions = [
        F.lit(True),
        *[F.col("loaded_at") >= timestamp_ntz_literal(start) for start in batch_starts],
        F.lit(False),
    ]
    return [
        df.where(since_start & ~since_next_start)
        for since_start, since_next_start in pairwise(start_conditions)
    ]


def validate_visibility_delivery(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse a raw visibility delivery, quarantine invalid rows, and return all rows with their validation status."""
    sources = Sources.from_folder(spark, source_dir)
    store = Store(spark, store_dir)
    accepted_df, quarantined_df = validate_delivery(
        sources.visibility_delivery, sources.dim_day, store, strict
    )
    return accepted_df.unionByName(quarantined_df)


def merge_visibility_delivery(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the visibility log by day, merge in a delivery's accepted rows, and count the rows inserted per day."""
    sources = Sources.from_folder(spark, source_dir)
    table = VisibleDaysTable(Store(spark, store_dir))

    def count_rows_by_day(alias: str) -> DataFrame:
        return table.read().groupBy("day_date").agg(F.count("*").alias(alias))

    table.insert_absent(sources.article_visibility)
    before_df = materialize(count_rows_by_day("rows_before"))
    classified_df = classify_delivery(sources.visibility_delivery, sources.dim_day)
    table.insert_absent(classified_df.where(F.col("status") == ACCEPTED))
    daily_counts_df = (
        count_rows_by_day("rows_after").join(before_df, "day_date", "left").fillna(0)
    )
    rows_inserted = F.col("rows_after") - F.col("rows_before")
    return daily_counts_df.select(
        "day_date", "rows_before", rows_inserted.alias("rows_inserted"), "rows_after"
    )


def compact_visibility_store(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Append the visibility log in increments, compact multi-increment partitions, and replay the second increment."""
    log = visibility_log(Store(spark, store_dir))
    batches = _split_by_load_time(
        Sources.from_folder(spark, source_dir).article_visibility, batch_starts
    )
    increments = {
        f"increment{number}": batch_df
        for number, batch_df in enumerate(batches, start=1)
    }
    appended_counts_df = union_all(
        [
            log.append(df, name).groupBy("day_date").count()
            for name, df in increments.items()
        ]
    )
    n_increments = F.count("*").cast("int").alias("n_increments")
    rows_before = F.sum("count").alias("rows_before")
    before_df = materialize(
        appended_counts_df.groupBy("day_date").agg(n_increments, rows_before)
    )

    was_compacted = log.part.isin(log.compact()).alias("was_compacted")
    log.append(increments["increment2"], "increment2")
    after_df = (
        log.read()
        .groupBy(F.col("day_date").alias("day_after"))
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("article_id").alias("n_articles"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    daily_stats_df = before_df.join(
        after_df, F.col("day_date").eqNullSafe(F.col("day_after"))
    )
    return daily_stats_df.select(
        "day_date", "n_increments", was_compacted, "rows_before", *after_df.columns[1:]
    )


def upsert_current_articles(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Upsert the change history, batched by load time, into a table of each article's latest version."""
    versions_df = Sources.from_folder(spark, source_dir).article_versions
    store = Store(spark, store_dir)
    for batch_df in _split_by_load_time(versions_df, batch_starts):
        upsert_edits(store, batch_df)
    return current_articles(store).read()


def incremental_score_refresh(
    spark: SparkSession,
    source_dir: str,
    span: Span = MONTHLY_SPAN,
    increment_start: datetime = datetime(2025, 2, 5),
) -> DataFrame:
    """Store scores for rows loaded before `increment_start`, apply the rest as one increment, and return the diff."""
    sources = Sources.from_folder(spark, source_dir)
    scores = IncrementalScores(sources, Store(spark), span)
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(increment_start)
    initial_sources = sources.where_loaded(~is_new)
    increment_sources = sources.where_loaded(is_new)

    scores.apply(
        "initial", initial_sources.article_versions, initial_sources.article_visibility
    )
    before_df = scores.read()
    scores.apply(
        "increment",
        increment_sources.article_versions,
        increment_sources.article_visibility,
    )
    return diff_scores(before_df, scores.read())
