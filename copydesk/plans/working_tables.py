"""The seven intermediate tables that each report run overwrites, used to trace published metrics back to articles.

Each has a stable name in the store's catalog database and always reflects the latest run for its grain.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.operators.calendar import period_days
from copydesk.operators.categories import category_detected
from copydesk.operators.duplicates import duplicate_groups
from copydesk.operators.joins import union_all
from copydesk.operators.scoring import (
    article_criteria,
    article_scores,
    article_snapshot,
    get_scoring_days,
)
from copydesk.operators.versions import last_status_asof
from copydesk.operators.visibility import LAST_VISIBLE_DAY_COLUMN, visible_articles
from copydesk.periods import Grain, Span
from copydesk.plans.gates import OPEN_GATES, GateMinimums, require_rows
from copydesk.plans.measured_history import VersionFactsCache
from copydesk.session import run_concurrently
from copydesk.sources.store import Store
from copydesk.sources.tables import ARTICLE_ID_COLUMNS, Sources

TABLE_DESCRIPTIONS = {
    "category_detected": "Whether each visible article has a category",
    "duplicate_groups": "Bylines and titles that were logged more than once on a day",
    "last_visible_day": "The day on which each article is judged in each period",
    "last_status_asof": "The time of the version that was live on each last visible day",
    "article_snapshot": "That version, with its paid label and five criteria",
    "article_criteria": "All eight criteria of each article and period",
    "article_scores": "The number of criteria that each article meets in each period",
}


def preview(table: DataFrame, n_rows: int = 20) -> None:
    """Print the first `n_rows` rows, sorted by all columns. Each task returns only its local top N rows."""
    table.orderBy(*table.columns).show(n_rows)


def describe_working_tables(
    spark: SparkSession, database: str, grain: Grain
) -> DataFrame:
    """Return the row count, article count and date range of each working table for a grain, read via the catalog."""

    def summarize_table(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.`{name}`")
        id_column = next(
            (column for column in ("id", "article_id") if column in table.columns), None
        )
        day_column = next(
            (
                column
                for column in ("day_date", LAST_VISIBLE_DAY_COLUMN)
                if column in table.columns
            ),
            F.lit(None).cast("date"),
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                F.count_distinct(id_column) if id_column else F.lit(None).cast("long")
            ).alias("n_articles"),
            F.min(day_column).alias("first_day"),
            F.max(day_column).alias("last_day"),
        )

    return union_all(
        summarize_table(grain.table_name(base_name)) for base_name in TABLE_DESCRIPTIONS
    )


@dataclass(frozen=True)
class WorkingTables:
    """Each `replace_*` method overwrites tables for the span's grain, runs their quality gates and returns the last."""

    sources: Sources
    store: Store
    span: Span
    minimums: GateMinimums = OPEN_GATES

    def replace_categories(self) -> DataFrame:
        """Overwrite the table that flags whether each visible article has a category."""
        sources = self.sources
        visible_ids = visible_articles(
            sources.articles, sources.article_visibility, self.span
        )
        categories = category_detected(
            visible_ids, sources.title_entities, sources.tag_entities
        )
        return self._replace("category_detected", categories, self.minimums.categories)

    def replace_duplicates(self) -> DataFrame:
        """Overwrite the table of daily duplicate groups."""
        return self._replace(
            "duplicate_groups",
            duplicate_groups(self.sources, self.span),
            self.minimums.duplicates,
        )

    def replace_snapshot(self, load_versions: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite the last visible day, as-of status and article snapshot tables."""
        sources, span = self.sources, self.span
        history, scoring_days = run_concurrently(
            self.store.spark,
            load_versions,
            lambda: self._replace("last_visible_day", get_scoring_days(sources, span)),
        )
        status = last_status_asof(
            history, scoring_days.drop("period_id"), LAST_VISIBLE_DAY_COLUMN, span
        )
        periods = F.broadcast(
            period_days(sources, span.grain).withColumnRenamed(
                "day_date", LAST_VISIBLE_DAY_COLUMN
            )
        )
        status_with_period = self._replace("last_status_asof", status).join(
            periods, LAST_VISIBLE_DAY_COLUMN
        )
        return self._replace(
            "article_snapshot",
            article_snapshot(history, status_with_period, sources.article_types, span),
        )

    def replace_criteria(self) -> DataFrame:
        """Overwrite the criteria table and its five upstream tables. The three upstream branches run concurrently."""
        load_versions = self.checked_history()
        snapshot, categories, duplicates = run_concurrently(
            self.store.spark,
            partial(self.replace_snapshot, load_versions),
            self.replace_categories,
            self.replace_duplicates,
        )
        criteria = article_criteria(
            snapshot, self.sources.authors, categories, duplicates
        )
        return self._replace("article_criteria", criteria, self.minimums.criteria)

    def replace_scores(self, criteria: DataFrame) -> DataFrame:
        """Overwrite the table of article scores per period, computed from the stored criteria."""
        return self._replace("article_scores", article_scores(criteria))

    def checked_history(self) -> Callable[[], DataFrame]:
        """Validate all source schemas and return a callable that loads the change history.

        For a file-based history, version facts are cached in the store so that later runs do not reread the files.
        """
        sources = self.sources
        required_tables = [
            *ARTICLE_ID_COLUMNS,
            "authors",
            "dim_day",
            f"dim_{self.span.grain}",
        ]
        sources.require(name for name in required_tables if name != "article_versions")
        if sources.history_files:
            return VersionFactsCache(sources.history_files, self.store).update
        versions = sources.article_versions
        return lambda: versions

    def _replace(self, base_name: str, df: DataFrame, min_rows: int = 0) -> DataFrame:
        name = self.span.grain.table_name(base_name)
        stored = self.store.table(name).replace(df)
        self.store.show_in_catalog(
            name, stored.schema.toDDL(), TABLE_DESCRIPTIONS[base_name]
        )
        if min_rows > 0:
            require_rows(stored, name, min_rows)
        return stored
