"""Intermediate Parquet tables in the shared directory.

Like a checkpoint, an intermediate table truncates lineage and survives executor loss. It is also columnar and gives
the planner accurate size statistics, so it is only broadcast in joins when it is actually small.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from copydesk.session import changed_settings, new_scratch_path
from copydesk.sources import files

SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new table in the shared directory and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, "table"))


class ScratchTables:
    """Context manager for large temporary tables, which are deleted on exit to free disk space."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def stored(self, df: DataFrame) -> DataFrame:
        """Write `df` to a temporary table and read it back. The write's shuffle files are cleaned up immediately."""
        with changed_settings(self._spark, SHUFFLE_CLEANUP_CONFIG):
            return _write_and_read(df, f"{self._folder}/{uuid.uuid4().hex}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
