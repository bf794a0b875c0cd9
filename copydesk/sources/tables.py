"""Access to the portal's source tables, from Parquet files or the catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.functions.dates import timestamp_ntz_literal
from copydesk.session import new_scratch_path
from copydesk.sources import files
from copydesk.sources.catalog import Database, derive_database_name
from copydesk.sources.conforming import (
    SourceError,
    conform_to_schema,
    read_source,
    group_files_by_schema,
)
from copydesk.sources.schemas import SCHEMAS

# Tables that are loaded incrementally each day and record each row's load time in `loaded_at`.
TABLES_WITH_LOAD_TIME = ("article_versions", "article_visibility")
# Tables used to evaluate an article, mapped to their article ID column.
ARTICLE_ID_COLUMNS = {
    **dict.fromkeys(["articles", "article_versions"], "id"),
    **dict.fromkeys(
        ["article_visibility", "article_types", "title_entities", "tag_entities"],
        "article_id",
    ),
}


def get_table_path(source_dir: str, name: str) -> str:
    """Return the path of a table under `source_dir`. It may be a single file or a directory."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def get_uniform_schema(spark: SparkSession, name: str, path: str) -> str:
    """Return a source table's stored schema, for readers that need a single one. Raise if it varies between files."""
    schemas = group_files_by_schema(
        spark, name, [file.path for file in files.list_data_files(spark, path)]
    )
    if len(schemas) > 1:
        raise SourceError(
            f"The files of source table {name} differ in their types: {' and '.join(schemas)}"
        )
    return next(iter(schemas), SCHEMAS[name])


def register_sources(
    spark: SparkSession, source_dir: str, prefix: str, names: Iterable[str]
) -> dict[str, str]:
    """Register source tables in a catalog database whose name starts with `prefix`. Return their qualified names."""
    source_dir = files.qualify_path(spark, str(source_dir))
    database = Database(
        spark, derive_database_name(prefix, source_dir), new_scratch_path(spark, prefix)
    )
    paths = {name: get_table_path(source_dir, name) for name in names}
    return {
        name: database.register(name, path, get_uniform_schema(spark, name, path))
        for name, path in paths.items()
    }


class HistoryFiles(NamedTuple):
    """The Parquet location of `article_versions` and the `loaded_at` filter applied to its rows."""

    path: str
    is_loaded: Column


class Sources:
    """The tables in `SCHEMAS`, exposed as attributes. They load lazily, so a job only requires those it reads."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        history_files: HistoryFiles | None = None,
    ) -> None:
        self.spark = spark
        self.history_files = history_files
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Create sources from the Parquet tables named `<table>.parquet` in `source_dir`."""
        history_files = HistoryFiles(
            get_table_path(source_dir, "article_versions"), F.lit(True)
        )
        return cls(
            spark,
            lambda name: read_source(spark, name, get_table_path(source_dir, name)),
            history_files,
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, catalog_names: Mapping[str, str]
    ) -> Sources:
        """Create sources from catalog tables in any database. Tables not in `catalog_names` use their own name."""

        def open_table(name: str) -> DataFrame:
            # Spark caches the table's file listing, so refresh it to pick up newly loaded files.
            spark.catalog.refreshTable(catalog_names.get(name, name))
            return conform_to_schema(spark.table(catalog_names.get(name, name)), name)

        return cls(spark, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no source table named {name}")
        return self[name]

    def require(self, names: Iterable[str]) -> None:
        """Open the given tables eagerly so that a missing column fails the job before it writes anything."""
        self._opened.update({name: self[name] for name in names})

    def with_tables(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables replaced."""
        history_files = None if "article_versions" in overrides else self.history_files
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            history_files,
        )

    def of_articles(self, filter_fn: Callable[[DataFrame, str], DataFrame]) -> Sources:
        """Return sources with `filter_fn(df, article_id_column)` applied to each table in `ARTICLE_ID_COLUMNS`."""

        def open_table(name: str) -> DataFrame:
            return (
                filter_fn(self[name], ARTICLE_ID_COLUMNS[name])
                if name in ARTICLE_ID_COLUMNS
                else self[name]
            )

        return Sources(self.spark, open_table)

    def where_loaded(self, condition: Column) -> Sources:
        """Return sources with edits and visibility rows filtered by a condition on `loaded_at`."""

        def open_table(name: str) -> DataFrame:
            return (
                self[name].where(condition)
                if name in TABLES_WITH_LOAD_TIME
                else self[name]
            )

        history = self.history_files
        return Sources(
            self.spark,
            open_table,
            history and HistoryFiles(history.path, history.is_loaded & condition),
        )

    def as_loaded_by(self, as_of: datetime) -> Sources:
        """Return a point-in-time view of the sources at `as_of`. Tables without `loaded_at` are not filtered."""
        return self.where_loaded(F.col("loaded_at") <= timestamp_ntz_literal(as_of))
