"""Update article scores incrementally, without rereading any article body."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.functions.text import duplicate_key
from copydesk.operators.calendar import period_days
from copydesk.operators.duplicates import duplicate_groups, prefilter_by_duplicate_keys
from copydesk.operators.joins import join_hot_keys, likely_matches, union_all
from copydesk.operators.scoring import (
    SCORE,
    article_scores,
    get_scoring_days,
    evaluate_articles,
    evaluate_scoring_days,
)
from copydesk.operators.versions import FACTS_SCHEMA, extract_version_facts
from copydesk.operators.visibility import (
    LAST_VISIBLE_DAY_COLUMN,
    count_visibility_events,
    get_visibility_events,
)
from copydesk.periods import Span
from copydesk.session import run_concurrently
from copydesk.sources.scratch import stored
from copydesk.sources.store import AppendOnlyTable, Store
from copydesk.sources.tables import Sources

SCORE_SCHEMA = f"period_id BIGINT, article_id BIGINT, is_premium INT, {SCORE} INT"
VISIBILITY_COUNTS_SCHEMA = (
    "period_id BIGINT, article_id BIGINT, day_date DATE, n_rows BIGINT"
)
PERIOD_ARTICLE_KEY = ["period_id", "article_id"]


class IncrementalScores:
    """Maintains a span's scores, along with the version facts and visibility counts they are derived from.

    Edits and visibility rows are ingested through `apply`; other tables are read from `sources`. Changes to those
    tables affect a score only when an increment recomputes it. Scores and visibility counts are partitioned by period.
    """

    def __init__(
        self, sources: Sources, store: Store, span: Span, name: str = "running"
    ) -> None:
        self.sources = sources
        self.span = span
        partition_column = F.col("period_id")
        key_columns = [*PERIOD_ARTICLE_KEY, "is_premium", SCORE]
        self._facts = store.log_table(
            span.table_name(f"{name}_version_facts"), FACTS_SCHEMA
        )
        self._sightings = store.log_table(
            span.table_name(f"{name}_sightings"),
            VISIBILITY_COUNTS_SCHEMA,
            partition_column,
        )
        self._scores = store.keyed_table(
            span.table_name(f"{name}_scores"),
            SCORE_SCHEMA,
            key_columns,
            partition_column,
        )

    def tables(self) -> list[AppendOnlyTable]:
        """Return the tables to compact between increments."""
        return [self._facts, self._sightings, self._scores]

    def read(self, periods: set[int] | None = None) -> DataFrame:
        return self._scores.read(None if periods is None else set(map(str, periods)))

    def apply(
        self, increment_id: str, versions: DataFrame, visibility: DataFrame
    ) -> set[int]:
        """Ingest new rows, rescore articles in the periods those rows can affect, and return the period IDs.

        Ingestion is idempotent per `increment_id`, so both completed and interrupted increments can be reapplied.
        """
        days = period_days(self.sources, self.span.grain).where(self.span.holds())
        visibility_counts = count_visibility_events(
            get_visibility_events(visibility, self.span)
        ).join(F.broadcast(days), "day_date")
        new_facts, new_visibility = run_concurrently(
            self.sources.spark,
            lambda: self._facts.append(
                extract_version_facts(versions.where(self.span.reaches())), increment_id
            ),
            lambda: self._sightings.append(visibility_counts, increment_id),
        )
        if not self._scores.exists():
            self._scores.upsert(
                article_scores(evaluate_articles(self._known(None), self.span))
            )
            return set(map(int, self._scores.folders()))

        current_sources = self._known(
            self._sightings.parts_of(
                _get_affected_periods(days, new_facts, new_visibility)
            )
        )
        affected_days = stored(
            _get_affected_days(current_sources, self.span, new_facts, new_visibility)
        )
        periods = self._scores.parts_of(affected_days)
        if periods:
            existing_scores = likely_matches(
                self._scores.read(periods), affected_days, ["article_id"]
            )
            new_scores = _compute_scores_for_days(
                affected_days, self._known(periods), self.span
            )
            self._scores.exchange(
                existing_scores.join(affected_days, PERIOD_ARTICLE_KEY, "left_semi"),
                new_scores,
            )
        return set(map(int, periods))

    def _known(self, periods: set[str] | None) -> Sources:
        visibility_counts = self._sightings.read(periods).drop("period_id")
        return self.sources.with_tables(
            article_versions=self._facts.read(), article_visibility=visibility_counts
        )


def _get_affected_periods(
    days: DataFrame, new_facts: DataFrame, new_visibility: DataFrame
) -> DataFrame:
    """Return the periods that contain a new visibility event or end on or after the earliest new edit."""
    first_edit_day = new_facts.agg(F.min(F.to_date("updated_at"))).scalar()
    return (
        days.where(F.col("day_date") >= first_edit_day)
        .select("period_id")
        .union(new_visibility.select("period_id"))
    )


def _prefilter_sources(sources: Sources, target_articles: DataFrame) -> Sources:
    """Prefilter the sources to `target_articles` before any shuffle. Some rows of other articles may remain."""
    ids = target_articles.select("article_id")
    return sources.of_articles(
        lambda df, column: likely_matches(df, ids.toDF(column), [column])
    )


def _get_affected_days(
    sources: Sources, span: Span, new_facts: DataFrame, new_visibility: DataFrame
) -> DataFrame:
    """Return the rows of `get_scoring_days` whose scores the new rows can change.

    An article is scored only on its last visible day of a period. An edit therefore matters only on or before that
    day, and a visibility event, for the article or one sharing its duplicate key, only on that exact day.
    """
    events = new_visibility.select(F.col("article_id").alias("id"), "day_date")
    event_keys = (
        likely_matches(sources.articles, events, ["id"])
        .join(events, "id")
        .select(duplicate_key().alias("dup_check"), "day_date")
        .distinct()
    )
    historical_keys = (
        likely_matches(sources.article_versions, event_keys, ["dup_check"])
        .select("id", "dup_check")
        .distinct()
    )
    duplicate_candidates = join_hot_keys(
        historical_keys, event_keys, ["dup_check"]
    ).drop("dup_check")
    rescore_candidates = stored(
        union_all(
            [
                events,
                duplicate_candidates,
                new_facts.select("id", F.to_date("updated_at").alias("edited_on")),
            ]
        )
        .groupBy(F.col("id").alias("article_id"))
        .agg(
            F.collect_set("day_date").alias("days"),
            F.min("edited_on").alias("edited_on"),
        )
    )
    is_affected = F.array_contains("days", F.col(LAST_VISIBLE_DAY_COLUMN)) | (
        F.col("edited_on") <= F.col(LAST_VISIBLE_DAY_COLUMN)
    )
    scoring_days = get_scoring_days(
        _prefilter_sources(sources, rescore_candidates), span
    )
    return (
        scoring_days.join(rescore_candidates, "article_id")
        .where(is_affected)
        .select(*scoring_days.columns)
    )


def _compute_scores_for_days(
    scoring_days: DataFrame, sources: Sources, span: Span
) -> DataFrame:
    """Score the given articles and days, recomputing only the duplicate groups for their keys and days."""
    filtered_sources = _prefilter_sources(sources, scoring_days)
    days = scoring_days.select(
        F.col(LAST_VISIBLE_DAY_COLUMN).alias("day_date")
    ).distinct()
    filtered_visibility = sources.article_visibility.join(
        F.broadcast(days), "day_date", "left_semi"
    )
    dup_check_sources = prefilter_by_duplicate_keys(
        sources.with_tables(article_visibility=filtered_visibility),
        filtered_sources.article_versions,
    )
    return article_scores(
        evaluate_scoring_days(
            filtered_sources,
            span,
            scoring_days,
            duplicate_groups(dup_check_sources, span),
        )
    )


def diff_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of two score snapshots as kept, added or removed. A changed score is a removal plus an addition."""
    combined = union_all(
        [
            before.withColumn("is_after", F.lit(False)),
            after.withColumn("is_after", F.lit(True)),
        ]
    )
    change_type = (
        F.when(F.bool_and("is_after"), "added")
        .when(F.bool_or("is_after"), "kept")
        .otherwise("removed")
    )
    return combined.groupBy(*before.columns).agg(change_type.alias("change_type"))
