"""Validate source tables and cast them to their declared schemas.

Spark reads a column missing from a Parquet file as nulls, which would pass every quality check and be published as a
rate of 0. To prevent this, each file's footer is validated before its rows are read.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from copydesk.sources import files
from copydesk.sources.schemas import SCHEMAS

FOOTER_THREADS = 32
_TIMESTAMP_TO_NTZ = (TimestampType(), TimestampNTZType())

_types_by_layout: dict[str, dict[str, StructField]] = {}


class SourceError(ValueError):
    """Raised when a source table cannot be read as stored."""


class MissingColumnError(SourceError):
    def __init__(self, table: str, column: str, path: str = "") -> None:
        super().__init__(
            f"Source table {table} lacks the column {column}"
            + (f" in {path}" if path else "")
        )
        self.table = table
        self.column = column


def conform_to_schema(
    df: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Select a source table's declared columns (case-insensitively) and cast them to their declared types.

    A missing column raises immediately. A value that cannot be cast raises when it is read, regardless of session
    settings. Undeclared columns are dropped unless listed in `passthrough_columns`.
    """
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    if df.schema == expected_schema:
        return df
    actual_fields = _index_fields_by_name(df.schema)
    for column in expected_schema.names:
        if column not in actual_fields:
            raise MissingColumnError(table, column)
    cast_columns = [
        _cast_or_raise(table, actual_fields[f.name], f.dataType).alias(f.name)
        for f in expected_schema
    ]
    return df.select(*cast_columns, *passthrough_columns)


def read_source(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read and conform a source table from a Parquet file or directory. Column types may vary between files."""
    return reduce(
        DataFrame.union,
        [conform_to_schema(df, table) for df in scan_by_schema(spark, table, path)],
    )


def scan_by_schema(
    spark: SparkSession, table: str, path: str, subset: Sequence[str] | None = None
) -> list[DataFrame]:
    """Read a source table's files, or a `subset` of them, without casting. Return one DataFrame per file schema."""
    groups = group_files_by_schema(
        spark,
        table,
        subset or [file.path for file in files.list_data_files(spark, path)],
    )
    if files.is_file(spark, path) or (len(groups) < 2 and not subset):
        return [spark.read.schema(next(iter(groups), SCHEMAS[table])).parquet(path)]
    return [
        spark.read.schema(schema).option("basePath", path).parquet(*paths)
        for schema, paths in groups.items()
    ]


def group_files_by_schema(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group files by the schema needed to read their declared columns. Raise if a file is missing a column."""
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        layouts = list(pool.map(partial(files.parquet_layout, spark), paths))
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    paths_by_schema = defaultdict(list)
    for path, layout in zip(paths, layouts):
        if layout not in _types_by_layout:
            _types_by_layout[layout] = _index_fields_by_name(
                spark.read.parquet(path).schema
            )
        ddls = [
            _get_stored_column_ddl(table, f, _types_by_layout[layout].get(f.name), path)
            for f in expected_schema
        ]
        paths_by_schema[", ".join(ddls)].append(path)
    return dict(paths_by_schema)


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}


def _get_stored_column_ddl(
    table: str, expected: StructField, actual: StructField | None, path: str
) -> str:
    if actual is None and f"/{expected.name}=" not in path.lower():
        raise MissingColumnError(table, expected.name, path)
    # Reading a TIMESTAMP as TIMESTAMP_NTZ yields UTC, whereas a cast would depend on the session time zone.
    field = (
        expected
        if actual is None or (actual.dataType, expected.dataType) == _TIMESTAMP_TO_NTZ
        else actual
    )
    return f"{field.name} {field.dataType.simpleString()}"


def _cast_or_raise(table: str, field: StructField, target_type: DataType) -> Column:
    value = F.col(field.name)
    if field.dataType == target_type:
        return value
    cast_value = value.try_cast(target_type)
    if isinstance(field.dataType, StringType) and isinstance(
        target_type, DateType | TimestampNTZType
    ):
        # Require a full date, since a plain cast would parse "2025" as 2025-01-01.
        cast_value = F.when(value.rlike(r"^\d{4}-\d\d-\d\d"), cast_value)
    message = F.concat(
        F.lit(f"Source table {table} has a malformed {field.name}: "),
        value.cast("string"),
    )
    return F.coalesce(cast_value, F.when(value.isNotNull(), F.raise_error(message)))
