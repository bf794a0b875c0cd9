"""Streaming jobs over the article visibility log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.functions.dates import report_time
from copydesk.functions.text import duplicate_key
from copydesk.operators.calendar import (
    calendar_days,
    day_pruning_predicate,
    filter_to_calendar_days,
    period_days,
    week_in_cycle,
)
from copydesk.operators.duplicates import (
    GROUP,
    find_duplicate_candidates,
    prefilter_by_duplicate_keys,
)
from copydesk.operators.joins import likely_matches
from copydesk.operators.visibility import LAST_VISIBLE_DAY_COLUMN, last_visible_day
from copydesk.periods import Grain
from copydesk.plans.delivery import VisibleDaysTable
from copydesk.sources.schemas import SCHEMAS
from copydesk.sources.store import AppendOnlyTable, LogTable
from copydesk.streaming.runner import LogBackedJob, StreamJob, UpsertJob


class LoadMonitor(UpsertJob):
    """Track the running row count per day, and how many rows arrived too late for the next day's report run."""

    name = "load_monitor"
    schema = "day_date DATE, row_count BIGINT, n_late BIGINT, first_loaded_at TIMESTAMP_NTZ, last_loaded_at TIMESTAMP_NTZ"
    keys = ("day_date",)

    def changes(self) -> DataFrame:
        return (
            self.arrivals.stream("article_visibility")
            .where(F.col("day_date").isNotNull())
            .groupBy("day_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(
                    F.col("loaded_at") > report_time(F.date_add("day_date", 1))
                ).alias("n_late"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )


class LastVisibleDays(UpsertJob):
    """Track each article's last visible day per week."""

    name = "live_last_visible_day"
    schema = f"article_id BIGINT, period_id BIGINT, {LAST_VISIBLE_DAY_COLUMN} DATE"
    keys = ("article_id", "period_id")

    def changes(self) -> DataFrame:
        events = self.arrivals.stream("article_visibility").where(
            F.col("article_id").isNotNull()
        )
        return last_visible_day(events, period_days(self.arrivals.static(), Grain.WEEK))


class VisibilityIngest(StreamJob):
    """Ingest rows deduplicated by article and day. Quarantine those without an article ID or a valid calendar day."""

    name = "visibility_ingest"

    @property
    def quarantine(self) -> LogTable:
        return self.store.log_table(
            f"{self.name}_quarantine", f"{SCHEMAS['article_visibility']}, reason STRING"
        )

    def changes(self) -> DataFrame:
        events = self.arrivals.stream("article_visibility")
        days = calendar_days(self.arrivals.static().dim_day).select(
            "day_date", F.lit(True).alias("is_known")
        )
        reason = (
            F.when(F.col("article_id").isNull(), "no_article")
            .when(F.col("day_date").isNull(), "no_day")
            .when(F.col("is_known").isNull(), "bad_day")
        )
        return events.join(F.broadcast(days), "day_date", "left").select(
            *events.columns, reason.alias("reason")
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.quarantine.append(batch_df.where(F.col("reason").isNotNull()), batch_label)
        VisibleDaysTable(self.store).insert_absent(
            batch_df.where(F.col("reason").isNull())
        )

    def result(self) -> DataFrame:
        return VisibleDaysTable(self.store).read()

    def tables(self) -> list[AppendOnlyTable]:
        return [self.quarantine]


class DuplicateAlerts(LogBackedJob):
    """Flag each day and duplicate key with two or more visible articles, regardless of when their rows arrive."""

    name = "duplicate_alerts"
    schema = (
        "day_date DATE, dup_check STRING, n_articles BIGINT, first_article_id BIGINT"
    )
    keys = GROUP
    log_schema = "article_id BIGINT, day_date DATE"

    def part(self) -> Column:
        return week_in_cycle("day_date")

    def changes(self) -> DataFrame:
        events = self.arrivals.stream("article_visibility").where(
            F.col("article_id").isNotNull()
        )
        return filter_to_calendar_days(events, self.arrivals.static().dim_day).select(
            "article_id", "day_date"
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Recount the groups for the batch's duplicate keys and days, and write those that are new or have grown."""
        new_events = self.log.append(batch_df.distinct(), batch_label)
        sources = self.arrivals.static()
        weeks = self.log.parts_of(new_events)
        day_filter = day_pruning_predicate(new_events)
        visible_articles = likely_matches(
            sources.articles, new_events.select(F.col("article_id").alias("id")), ["id"]
        )
        keys = visible_articles.select(duplicate_key().alias("dup_check")).dropna()
        filtered_sources = prefilter_by_duplicate_keys(
            sources.with_tables(
                article_visibility=self.log.read(weeks).where(day_filter)
            ),
            keys,
        )
        groups = (
            find_duplicate_candidates(
                filtered_sources.articles, filtered_sources.article_visibility
            )
            .where(F.col("dup_check").isNotNull())
            .groupBy(*GROUP)
            .agg(
                F.count("*").alias("n_articles"),
                F.min("article_id").alias("first_article_id"),
            )
            .where(F.col("n_articles") > 1)
        )
        self.table.exchange(
            likely_matches(
                self.table.read(weeks).where(day_filter), keys, ["dup_check"]
            ),
            groups,
        )
