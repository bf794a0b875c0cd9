"""Streaming jobs over the article version history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.analysis.edits import criteria_regressions
from copydesk.functions.criteria import VERSION_CRITERIA, flag
from copydesk.operators.calendar import week_in_cycle
from copydesk.operators.joins import (
    join_hot_keys,
    likely_matches,
    union_all,
    with_group_aggregates,
)
from copydesk.operators.ordering import get_latest_per_key
from copydesk.operators.versions import (
    FACTS_SCHEMA,
    VERSION_KEY,
    merge_tied_states,
    extract_version_facts,
    filter_visible_versions,
)
from copydesk.sources.store import AppendOnlyTable, LogTable
from copydesk.streaming.runner import LogBackedJob, StreamJob, UpsertJob

FOLLOWING_DAYS = 2
_FLAG_COLUMNS = ", ".join(f"{name} INT" for name in VERSION_CRITERIA)


def _get_visible_flags(versions_df: DataFrame) -> DataFrame:
    return extract_version_facts(filter_visible_versions(versions_df)).select(
        "id", "updated_at", *VERSION_CRITERIA
    )


class VersionFactsJob(StreamJob):
    """Maintain the version history with extracted facts instead of bodies, usable wherever articles are evaluated.

    Intended for consumers that need the facts as they arrive. Report runs maintain their own (`VersionFactsCache`).
    """

    name = "measured_versions"

    @property
    def table(self) -> LogTable:
        return self.store.log_table(self.name, FACTS_SCHEMA)

    def changes(self) -> DataFrame:
        return extract_version_facts(self.arrivals.stream("article_versions"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.append(batch_df, label)

    def result(self) -> DataFrame:
        return self.table.read()

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table]


class LiveStatus(UpsertJob):
    """Track each article's latest visible edit and its five version-level criteria flags."""

    name = "live_status"
    schema = f"id BIGINT, date_last_status TIMESTAMP_NTZ, {_FLAG_COLUMNS}"
    keys = ("id",)

    def changes(self) -> DataFrame:
        latest_updated_at = F.max("updated_at")

        def get_latest_flag(criterion: str) -> Column:
            # Using only max aggregates makes the result independent of ties and arrival order.
            return flag(
                F.max(F.when(F.col(criterion) == 1, F.col("updated_at")))
                == latest_updated_at
            ).alias(criterion)

        edits_df = _get_visible_flags(self.arrivals.stream("article_versions"))
        return edits_df.groupBy("id").agg(
            latest_updated_at.alias("date_last_status"),
            *map(get_latest_flag, VERSION_CRITERIA),
        )


class CriteriaRegressions(LogBackedJob):
    """Alert on edits that fail a previously met criterion. Late edits can add, update or retract subsequent alerts."""

    name = "criteria_regressions"
    schema = "id BIGINT, updated_at TIMESTAMP_NTZ, criterion STRING, previous_updated_at TIMESTAMP_NTZ"
    keys = ("id", "updated_at", "criterion")
    log_schema = f"id BIGINT, updated_at TIMESTAMP_NTZ, {_FLAG_COLUMNS}, label STRING"
    n_buckets = 16
    """Determines the tables' partition layout, so it must not change for an existing store."""

    def part(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.n_buckets))

    def changes(self) -> DataFrame:
        return _get_visible_flags(self.arrivals.stream("article_versions"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Recompute each affected article's alerts from its earliest new edit, with the prior state as the baseline."""
        new_df = self.log.append(
            merge_tied_states(batch_df).withColumn("label", F.lit(label)), label
        )
        buckets = self.log.parts_of(new_df)
        first_new_edit_at = F.min(
            F.when(F.col("label") == label, F.col("updated_at"))
        ).alias("since")
        candidates_df = likely_matches(self.log.read(buckets), new_df, ["id"])
        edits_df = with_group_aggregates(
            candidates_df,
            ["id"],
            "updated_at",
            first_new_edit_at,
            having="since IS NOT NULL",
        )

        is_affected = F.col("updated_at") >= F.col("since")
        affected_df = merge_tied_states(edits_df.where(is_affected))
        baseline_df = get_latest_per_key(
            merge_tied_states(edits_df.where(~is_affected)), ["id"], ["updated_at"]
        )
        stale_alerts_df = likely_matches(self.table.read(buckets), new_df, ["id"]).join(
            affected_df, list(VERSION_KEY)
        )
        self.table.exchange(
            stale_alerts_df, criteria_regressions(baseline_df.unionByName(affected_df))
        )


class EditExposure(UpsertJob):
    """For each visible edit, count the days the article was shown across the edit date and the next two days.

    Both sides are stored because a stream-stream outer join would require watermarks and drop late data.
    """

    name = "edit_exposure"
    schema = (
        "id BIGINT, updated_at TIMESTAMP_NTZ, n_days_shown INT, first_shown_day DATE"
    )
    keys = ("id", "updated_at")

    @property
    def log(self) -> LogTable:
        schema = "id BIGINT, day_date DATE, updated_at TIMESTAMP_NTZ, label STRING"
        return self.store.log_table(
            f"{self.name}_log", schema, week_in_cycle("day_date")
        )

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table, self.log]

    def changes(self) -> DataFrame:
        """Union edits and visibility records as rows of `id` and `day_date`. `updated_at` is only set for edits."""
        edits_df = filter_visible_versions(self.arrivals.stream("article_versions"))
        visibility_df = (
            self.arrivals.stream("article_visibility")
            .select(F.col("article_id").alias("id"), "day_date")
            .dropna()
        )
        return union_all(
            [
                edits_df.select(
                    "id", F.to_date("updated_at").alias("day_date"), "updated_at"
                ),
                visibility_df,
            ]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Recompute exposure for edits whose window overlaps this batch, reading only the relevant week partitions."""
        new_df = self.log.append(
            batch_df.distinct().withColumn("label", F.lit(label)), label
        )
        window_dates = F.explode(
            F.sequence(
                F.date_sub("day_date", FOLLOWING_DAYS),
                F.date_add("day_date", FOLLOWING_DAYS),
            )
        )
        log_df = self.log.read(
            self.log.parts_of(
                new_df.select("day_date")
                .distinct()
                .select(window_dates.alias("day_date"))
            )
        )

        article_day_keys = ["id", "day_date"]
        is_edit = F.col("updated_at").isNotNull()
        window = (
            Window.partitionBy("id")
            .orderBy(F.unix_date("day_date"))
            .rangeBetween(0, FOLLOWING_DAYS)
        )
        daily_df = log_df.groupBy(*article_day_keys).agg(
            F.max(F.when(~is_edit, F.col("day_date"))).alias("shown_day"),
            F.bool_or(is_edit).alias("has_edit"),
            F.bool_or(F.col("label") == label).alias("is_new"),
        )
        exposure_df = daily_df.select(
            *article_day_keys,
            F.count("shown_day").over(window).cast("int").alias("n_days_shown"),
            F.min("shown_day").over(window).alias("first_shown_day"),
            (F.col("has_edit") & F.bool_or("is_new").over(window)).alias("is_touched"),
        ).where("is_touched")
        edits_df = (
            log_df.where(is_edit).select(*article_day_keys, "updated_at").distinct()
        )
        self.table.upsert(
            join_hot_keys(edits_df, exposure_df, article_day_keys).drop(
                "day_date", "is_touched"
            )
        )
