"""A backfill that publishes one period at a time and can be resumed from any point."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.reports import REPORT_HEADER_COLUMNS
from copydesk.periods import Span
from copydesk.plans.gates import GateMinimums
from copydesk.plans.publishing import (
    RATES,
    SCORES,
    Publication,
    Report,
    refresh_dashboards,
    stamp_name,
)
from copydesk.plans.report_run import compute_figures
from copydesk.plans.working_tables import WorkingTables
from copydesk.sources.store import Store
from copydesk.sources.tables import Sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backfill:
    """A backfill identified by its audit timestamp and span. Progress is derived from the history tables."""

    sources: Sources
    store: Store
    span: Span
    computed_at: datetime
    minimums: GateMinimums = GateMinimums()

    def run(self) -> DataFrame:
        """Run all pending appends and return the refreshed dashboards in a single DataFrame."""
        for period_id, report in self.appends():
            log.info("Appended period %s to the %s history", period_id, report.stem)
        return refresh_dashboards(self.store, self.span.grain)

    def appends(self) -> Iterator[tuple[int, Report]]:
        """Run the pending appends, oldest period first and rates before scores, yielding after each.

        All periods are scored together, so the change history is read once rather than once per period.
        """
        metrics = self._gated_figures()
        publications = {
            report: Publication(self.store, report, self.span.grain)
            for report in (RATES, SCORES)
        }
        published_periods = {
            report: publication.periods_of_run(self.computed_at)
            for report, publication in publications.items()
        }
        for _, period_id in sorted(
            set(metrics.select("period_start_day", "period_id").collect())
        ):
            for report, publication in publications.items():
                if period_id not in published_periods[report]:
                    publication.append(
                        metrics.where(F.col("period_id") == period_id), self.computed_at
                    )
                    yield period_id, report

    def _gated_figures(self) -> DataFrame:
        """Return both reports for the span, persisted after passing the quality gates so a restart reads no sources."""
        table = self.store.table(
            self.span.table_name(f"backfill_{stamp_name(self.computed_at)}")
        )
        if table.exists():
            return table.read()
        metrics, _ = compute_figures(
            WorkingTables(self.sources, self.store, self.span, self.minimums)
        )
        return table.replace(
            metrics[RATES].join(metrics[SCORES], list(REPORT_HEADER_COLUMNS))
        )
