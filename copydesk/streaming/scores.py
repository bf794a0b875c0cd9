"""Streaming job that keeps the score dashboard up to date between scheduled runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.calendar import period_bounds
from copydesk.operators.joins import union_all
from copydesk.operators.reports import REPORT_KEY, compute_score_summary
from copydesk.operators.versions import extract_version_facts
from copydesk.operators.visibility import get_visibility_events
from copydesk.periods import Span
from copydesk.plans.incremental import IncrementalScores
from copydesk.plans.publishing import SCORES
from copydesk.session import materialize
from copydesk.sources.store import AppendOnlyTable, Store
from copydesk.streaming.runner import StreamingSources, UpsertJob


class LiveScores(UpsertJob):
    """Mean and median score per period and segment. Late-arriving rows update the affected periods, however old."""

    schema = SCORES.schema
    keys = REPORT_KEY

    def __init__(self, arrivals: StreamingSources, store: Store, span: Span) -> None:
        super().__init__(arrivals, store)
        self.span = span
        self.name = span.table_name("live_score_dashboard")

    def changes(self) -> DataFrame:
        """Union both streams so each batch has one label. A row is an `edit` (version) or a `sighting` (visibility)."""
        facts = extract_version_facts(self.arrivals.stream("article_versions"))
        events = get_visibility_events(
            self.arrivals.stream("article_visibility"), self.span
        )
        return union_all(
            [
                facts.select(F.struct("*").alias("edit")),
                events.select(F.struct("*").alias("sighting")),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        # Splitting the batch reads it twice, so checkpoint it to avoid recomputing the article body metrics.
        batch_df = materialize(batch_df)
        facts, events = (
            batch_df.where(F.col(kind).isNotNull()).select(f"{kind}.*")
            for kind in ("edit", "sighting")
        )
        scores = self._scores()
        affected_periods = scores.apply(batch_label, facts, events)
        if affected_periods:
            summary = compute_score_summary(
                scores.read(affected_periods),
                period_bounds(scores.sources, self.span.grain),
            )
            self.table.exchange(
                self.table.read().where(F.col("period_id").isin(affected_periods)),
                summary,
            )

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table, *self._scores().tables()]

    def _scores(self) -> IncrementalScores:
        return IncrementalScores(
            self.arrivals.static(), self.store, self.span, name="live"
        )
