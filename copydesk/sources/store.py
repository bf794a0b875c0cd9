"""Versioned Parquet tables for job output.

Parquet has no transactions, and overwriting a directory deletes the old data before the new data is committed.
Each write therefore goes to a new, numbered directory that only becomes visible once Spark writes its `_SUCCESS`
marker. An interrupted job leaves the previous version readable, and files are never modified or deleted.
Concurrent writers to the same table are not supported.
"""

import re
import secrets
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from copydesk.session import new_scratch_path, create_small_dataframe
from copydesk.sources import files
from copydesk.sources.catalog import Database, derive_database_name

_WRITE_FOLDER_PATTERN = re.compile(r"(\d+)-(whole|added|merged)(?:-(.+))?")
_VALID_NAME_PATTERN = re.compile(r"\w[\w.-]*")
_PARTITION_COLUMN = "store_part"


class _Write(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


def _checked(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '_', '-' and '.'"
        )
    return name


def append_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append `df` to an unversioned Parquet directory that any tool can read."""
    # Use a random attempt ID for the staging directory. With the default of 0, this job would also
    # commit any staged files left behind by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(path)


class _VersionedFolders:
    """Base class for versioned writes under one path. Given a `schema`, a table with no writes reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return any(map(self._is_complete, reversed(self._writes())))

    def is_vacant(self) -> bool:
        """Return whether the path is missing, empty or contains only uncommitted writes."""
        return not self.exists() and len(self._writes()) == len(
            files.list_entries(self.spark, self.path)
        )

    def _writes(self) -> list[_Write]:
        matches = filter(
            None,
            map(
                _WRITE_FOLDER_PATTERN.fullmatch,
                files.list_entries(self.spark, self.path),
            ),
        )
        return sorted(
            _Write(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _is_complete(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{write.path}/_SUCCESS")

    def _next_number(self) -> int:
        return max((write.number for write in self._writes()), default=0) + 1

    def _write(
        self,
        df: DataFrame,
        kind: str,
        *partition_by: str,
        compression: str | None = None,
    ) -> DataFrame:
        output_path = f"{self.path}/{self._next_number():08d}-{kind}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(output_path, compression=compression)
        return self._scan(
            [output_path],
            StructType(
                [field for field in df.schema if field.name not in partition_by]
            ),
        )

    def _scan(self, paths: Sequence[str], schema: str | StructType | None) -> DataFrame:
        if paths:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*paths, recursiveFileLookup=True)
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return create_small_dataframe(self.spark, [], schema)


class Table(_VersionedFolders):
    """A snapshot table that is replaced atomically."""

    def folders(self) -> list[str]:
        """Return the latest committed snapshot's directory as a list, which is empty if there is none."""
        snapshots = [
            write for write in reversed(self._writes()) if write.kind == "whole"
        ]
        return next(
            ([write.path] for write in snapshots if self._is_complete(write)), []
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories older than the current snapshot, which the store's owner may expire."""
        return [
            write.path
            for current_path in self.folders()
            for write in self._writes()
            if write.path < current_path
        ]

    def read(self) -> DataFrame:
        return self._scan(self.folders(), self.schema)

    def replace(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Replace the table with `df` and return the written rows. `compression` overrides the session's codec."""
        return self._write(df, "whole", compression=compression)


class AppendOnlyTable(_VersionedFolders):
    """An append-only table partitioned by `partition_expr`. Each write adds one directory per affected partition.

    Reads scan only the requested partitions. Data is rewritten only by `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        partition_expr: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._is_parted = partition_expr is not None
        self.part = (
            F.lit("all")
            if partition_expr is None
            else F.coalesce(partition_expr.cast("string"), F.lit("none"))
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, list[str]]:
        """Return the active directories of each partition, oldest first."""
        return {
            name: paths
            for name, paths in self._listing()[0].items()
            if partitions is None or name in partitions
        }

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by compaction, which the store's owner may expire."""
        return self._listing()[1]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._scan(
            [path for paths in self.folders(partitions).values() for path in paths],
            self.schema,
        )

    def compact(self) -> list[str]:
        """Atomically compact all partitions that span multiple directories, and return those partitions."""
        fragmented_partitions = sorted(
            partition for partition, paths in self.folders().items() if len(paths) > 1
        )
        if fragmented_partitions:
            self._write_parts(self.read(fragmented_partitions), "merged")
        return fragmented_partitions

    def _listing(self) -> tuple[dict[str, list[str]], list[str]]:
        active_paths, superseded_paths = {}, []
        for write in filter(self._is_complete, self._writes()):
            for name in files.list_entries(self.spark, write.path):
                column, _, partition = name.partition("=")
                if column == _PARTITION_COLUMN:
                    superseded_paths += (
                        active_paths.pop(partition, [])
                        if write.kind == "merged"
                        else []
                    )
                    active_paths.setdefault(partition, []).append(
                        f"{write.path}/{name}"
                    )
        return active_paths, superseded_paths

    def _write_parts(self, df: DataFrame, kind: str) -> DataFrame:
        output_df = df.withColumn(_PARTITION_COLUMN, self.part)
        # Rebalancing coalesces a small partition into one file and splits a large one across several.
        return self._write(
            (
                output_df.hint("rebalance", _PARTITION_COLUMN)
                if self._is_parted
                else output_df
            ),
            kind,
            _PARTITION_COLUMN,
        )


class LogTable(AppendOnlyTable):
    """A table with atomic, idempotent appends."""

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df` and return the written rows. If `label` is already committed, return `df` without writing.

        Labels are tracked by their write's `_SUCCESS` marker, which is never inside a superseded directory.
        """
        if any(
            write.label == label and self._is_complete(write)
            for write in self._writes()
        ):
            return df
        return self._write_parts(df, f"added-{_checked(label)}")


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key. Changes are written as deltas to avoid a full rewrite.

    Reads apply the deltas on top of each partition's first directory. Keys are compared null-safely, and a row's
    partition must be determined by its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_expr)
        self.keys = list(keys)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        partition_paths = self.folders(partitions).values()
        base_df = self._scan([paths[0] for paths in partition_paths], self.schema)
        delta_paths = [path for paths in partition_paths for path in paths[1:]]
        if not delta_paths:
            return base_df
        changes_df = self._scan(
            delta_paths, f"{self.schema}, is_deleted BOOLEAN, write_number INT"
        )
        key = F.struct(*self.keys).alias("key")
        latest_df = changes_df.groupBy(key).agg(
            F.max_by(F.struct("*"), "write_number").alias("row")
        )
        unchanged_df = (
            base_df.select("*", key)
            .join(changes_df.select(key), "key", "left_anti")
            .drop("key")
        )
        return unchanged_df.unionByName(
            latest_df.select("row.*")
            .where(~F.col("is_deleted"))
            .select(*base_df.columns)
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key. Keys must be unique within `df`."""
        self._add_changes(df.withColumn("is_deleted", F.lit(False)))

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only the inserts, updates and deletes."""
        if not self.exists():
            self.upsert(new_df)
            return
        key = F.struct(*self.keys).alias("key")
        row = F.struct(*new_df.columns)
        joined_df = old_df.select(key, row.alias("old")).join(
            new_df.select(key, row.alias("new")), "key", "full"
        )
        changes_df = joined_df.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
            "row", F.coalesce("new", "old")
        )
        self._add_changes(
            changes_df.select("row.*", F.col("new").isNull().alias("is_deleted"))
        )

    def _add_changes(self, changes_df: DataFrame) -> None:
        self._write_parts(
            changes_df.withColumn("write_number", F.lit(self._next_number())), "added"
        )


class Store:
    """A directory of tables on shared storage, with a catalog database for its published tables."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        """Open the store at `root`, or a new, empty one in the session's shared directory if `root` is omitted.

        The `database` name must be unique to this store and stay the same across runs.
        """
        self.spark = spark
        self.root = (
            files.qualify_path(spark, str(root))
            if root
            else new_scratch_path(spark, "store")
        )
        self.database = Database(
            spark,
            database or derive_database_name("copydesk", self.root),
            f"{self.root}/.catalog",
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{_checked(name)}"

    def table(self, name: str, schema: str | StructType | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def log_table(
        self,
        name: str,
        schema: str | StructType | None = None,
        partition_expr: Column | None = None,
    ) -> LogTable:
        return LogTable(self.spark, self.path(name), schema, partition_expr)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, partition_expr)

    def show_in_catalog(self, name: str, schema: str, comment: str) -> None:
        """Publish the current snapshot of table `name` to the catalog under the same name."""
        (snapshot_path,) = self.table(name).folders()
        self.database.point(name, snapshot_path, schema, comment)

    def read_folder(self, name: str, schema: str) -> DataFrame:
        """Read an unversioned Parquet directory, or return an empty DataFrame if it does not exist yet."""
        if files.exists(self.spark, self.path(name)):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return create_small_dataframe(self.spark, [], schema)

    def superseded_folders(self) -> list[str]:
        """Return the superseded directories of all tables in the store."""
        names = sorted(
            filter(
                _VALID_NAME_PATTERN.fullmatch, files.list_entries(self.spark, self.root)
            )
        )
        tables = [
            table
            for name in names
            for table in (self.table(name), self.log_table(name))
        ]
        return [path for table in tables for path in table.superseded_folders()]
