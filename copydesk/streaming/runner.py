"""Streaming readers for source tables, and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from copydesk.session import changed_settings
from copydesk.sources import files
from copydesk.sources.conforming import (
    SourceError,
    conform_to_schema,
    group_files_by_schema,
)
from copydesk.sources.store import AppendOnlyTable, KeyedTable, LogTable, Store
from copydesk.sources.tables import Sources, get_uniform_schema, get_table_path

# Use RocksDB because per-article state would outgrow the executor heap. A query copies these settings at startup.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


class StreamingSources:
    """A directory of source tables that continuously receives new Parquet files."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = 10_000
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.files_per_batch = files_per_batch
        self._streamed: dict[str, StructType] = {}
        self._checked: set[files.DataFile] = set()

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream, cast to its declared schema. All its files must share one schema."""
        path = get_table_path(self.folder, name)
        existing_files = files.list_data_files(self.spark, path)
        self._streamed[name] = StructType.fromDDL(
            get_uniform_schema(self.spark, name, path).lower()
        )
        self._checked.update(existing_files)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(self._streamed[name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files modified more than a week before the newest file it has seen.
        return conform_to_schema(
            reader.option("maxFileAge", "36500d").parquet(path), name
        )

    def static(self) -> Sources:
        """Return the current source tables as static DataFrames. Call once per micro-batch to pick up changes."""
        return Sources.from_folder(self.spark, self.folder)

    def check_new_files(self) -> None:
        """Raise if a newly arrived file is missing a column or its column types differ from the stream's schema."""
        for name, stream_schema in self._streamed.items():
            new_files = (
                set(
                    files.list_data_files(self.spark, get_table_path(self.folder, name))
                )
                - self._checked
            )
            for schema, paths in group_files_by_schema(
                self.spark, name, [file.path for file in new_files]
            ).items():
                if StructType.fromDDL(schema.lower()) != stream_schema:
                    raise SourceError(
                        f"{paths[0]} differs in its types from the other files of source table {name}"
                    )
            self._checked.update(new_files)

    def refuse_replaced_files(self, marker_dir: str) -> None:
        """Record each single-file table's size and mtime, and raise on a change: a stream reads a path only once."""
        for name in self._streamed:
            path = get_table_path(self.folder, name)
            if files.is_file(self.spark, path):
                (file,) = files.list_data_files(self.spark, path)
                fingerprint = f"{file.size}-{file.modified_ms}"
                if set(files.list_entries(self.spark, f"{marker_dir}/{name}")) - {
                    fingerprint
                }:
                    raise SourceError(
                        f"{path} was replaced after it had been streamed; new rows need new files"
                    )
                file_system, marker_path = files.resolve_hadoop_path(
                    self.spark, f"{marker_dir}/{name}/{fingerprint}"
                )
                file_system.createNewFile(marker_path)


class StreamJob(ABC):
    """A streaming query and its micro-batch handler. The checkpoint is kept in the store, next to the job's tables."""

    name: str

    def __init__(self, arrivals: StreamingSources, store: Store) -> None:
        self.arrivals = arrivals
        self.store = store

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame. For aggregations, each micro-batch contains only the updated groups."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply a micro-batch to the job's tables. A restart may replay the last batch with the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    @abstractmethod
    def tables(self) -> list[AppendOnlyTable]:
        """Return the tables that each micro-batch adds directories to."""

    def compact(self) -> None:
        """Compact the per-batch directories. A running job must do its own compaction; see `start`."""
        for table in self.tables():
            table.compact()

    def start(
        self, interval: str | None = None, compact_every: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` or, if unset, process all available data and stop.

        If `compact_every` is set, compact the job's tables once per that many batches. Compaction changes no rows.
        """
        spark = self.store.spark
        checkpoint_dir = self.store.path(f"{self.name}_progress")
        # Without the checkpoint, batch IDs would restart at 0 and the tables would treat new batches as replays.
        has_tables = any(
            name.startswith(self.name)
            for name in files.list_entries(spark, self.store.root)
        )
        if has_tables and not files.exists(spark, checkpoint_dir):
            raise RuntimeError(
                f"The tables of {self.name} have lost their record of progress, {checkpoint_dir}"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.arrivals.check_new_files()
            self.apply(batch_df, f"batch{batch_id}")
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
        )
        self.arrivals.refuse_replaced_files(f"{checkpoint_dir}/single_files")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _start_lock, changed_settings(spark, STATE_STORE_CONFIG):
            return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A job whose result has one row per key. By default, each micro-batch's updated groups are upserted as is."""

    schema: str
    keys: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        return self.store.keyed_table(self.name, self.schema, self.keys)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table]


class LogBackedJob(UpsertJob):
    """A job that needs historical rows. Each batch is reduced and appended to a log partitioned like the result."""

    log_schema: str

    @abstractmethod
    def part(self) -> Column:
        """Return the partition expression for both log and result. A batch reads only the partitions it affects."""

    @property
    def table(self) -> KeyedTable:
        return self.store.keyed_table(self.name, self.schema, self.keys, self.part())

    @property
    def log(self) -> LogTable:
        return self.store.log_table(f"{self.name}_log", self.log_schema, self.part())

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table, self.log]
