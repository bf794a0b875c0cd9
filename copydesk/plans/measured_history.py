"""A persistent cache of version facts extracted from the change history, reused across report runs.

The version that was live on a day can be of any age, so a report on the raw history would scan every body ever
written. Instead, each source file is processed once, and its rows record the file's path, size and modification
time. Replaced files are reprocessed, and rows from deleted files are excluded.
"""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.functions.criteria import (
    BODY_LENGTH_RANGE,
    FRONT_PAGE,
    SOURCE_LABELS,
    TITLE_LENGTH_RANGE,
)
from copydesk.operators.joins import union_all
from copydesk.operators.versions import FACTS_SCHEMA, extract_version_facts
from copydesk.session import create_small_dataframe
from copydesk.sources import files
from copydesk.sources.conforming import conform_to_schema, scan_by_schema
from copydesk.sources.files import DataFile
from copydesk.sources.store import Store
from copydesk.sources.tables import HistoryFiles, Sources

FILE_SCHEMA = "path STRING, size BIGINT, modified_ms BIGINT"


def _digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]


class VersionFactsCache:
    """Caches version facts. New files are discovered and validated on construction; nothing is written until `update`."""

    # The table name includes a hash of the thresholds and labels, so changing them invalidates the cache.
    NAME = f"measured_edits_{_digest([BODY_LENGTH_RANGE, TITLE_LENGTH_RANGE, FRONT_PAGE, SOURCE_LABELS])[:8]}"

    def __init__(self, history: HistoryFiles, store: Store) -> None:
        spark, self._history = store.spark, history
        self._table = store.log_table(self.NAME, f"{FACTS_SCHEMA}, {FILE_SCHEMA}")
        # Collects only one row per source file, comparable in size to a file listing.
        file_rows = (
            self._table.read().select(*DataFile._fields).distinct().collect()
            if self._table.exists()
            else []
        )
        cached_files = {
            DataFile(files.qualify_path(spark, unquote(row.path)), *row[1:]): row
            for row in file_rows
        }
        source_files = set(files.list_data_files(spark, history.path))
        self._gone = [
            row for file, row in cached_files.items() if file not in source_files
        ]
        self._new = sorted(source_files - cached_files.keys())
        paths = [file.path for file in self._new]
        self._scans = (
            scan_by_schema(spark, "article_versions", history.path, paths)
            if paths or not source_files
            else []
        )

    def update(self) -> DataFrame:
        """Cache facts from the new files and return rows that can replace `article_versions` in scoring."""
        if self._new:
            self._table.append(
                union_all(map(_extract_facts_from_scan, self._scans)),
                _digest(self._new),
            )
        facts = self._table.read().where(self._history.is_loaded)
        if self._gone:
            stale_files = create_small_dataframe(
                facts.sparkSession, self._gone, FILE_SCHEMA
            )
            facts = facts.join(stale_files, stale_files.columns, "left_anti")
        return facts.drop(*DataFile._fields)


def with_cached_version_facts(sources: Sources, store: Store) -> Sources:
    """Return the sources with any file-based change history replaced by the refreshed version facts cache."""
    if not sources.history_files:
        return sources
    return sources.with_tables(
        article_versions=VersionFactsCache(sources.history_files, store).update()
    )


def _extract_facts_from_scan(scan: DataFrame) -> DataFrame:
    metadata = F.col("_metadata")
    file_columns = (
        metadata["file_path"],
        metadata["file_size"],
        F.unix_millis(metadata["file_modification_time"]),
    )
    with_metadata = scan.withColumns(dict(zip(DataFile._fields, file_columns)))
    return extract_version_facts(
        conform_to_schema(with_metadata, "article_versions", *DataFile._fields),
        *DataFile._fields,
    )
