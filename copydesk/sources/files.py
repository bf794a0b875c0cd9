"""Read-only helpers for inspecting paths on any Hadoop-compatible file system."""

from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. The catalog would resolve a relative path against a different base."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _list_file_statuses(spark: SparkSession, path: str) -> list[Any]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def list_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_file_statuses(spark, path)]


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the data files at or under `path`, skipping those that Spark ignores."""
    data_files = []
    for status in _list_file_statuses(spark, path):
        entry_path = status.getPath().toString()
        if entry_path.rpartition("/")[2].startswith(("_", ".")) or entry_path.endswith(
            "._COPYING_"
        ):
            continue
        if status.isFile():
            data_files.append(
                DataFile(entry_path, status.getLen(), status.getModificationTime())
            )
        else:
            data_files += list_data_files(spark, entry_path)
    return sorted(data_files)


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return a Parquet file's footer schema as a string, without reading rows or starting a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), resolve_hadoop_path(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().toString()
