"""Helpers for comparing results as multisets of rows, ignoring order."""

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def run_sql(portal, sql):
    """Run DuckDB SQL against a portal's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(portal).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, in a deterministic order."""
    table = _to_arrow(result)
    return _sort_rows(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def assert_rows(result, expected):
    """Assert that the result has exactly the expected rows, in any order, with a small tolerance for floats."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def assert_results_equal(result, expected):
    """Assert that two results have the same columns, types and rows."""
    actual, expected = _to_arrow(result), _to_arrow(expected)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert_rows(actual, collect_sorted_rows(expected))


def read_parquet_contents(folder):
    """Return a mapping of path to raw bytes for every Parquet file under a store directory."""
    return {
        path: path.read_bytes()
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def corrupt_parquet_files(folder):
    """Zero out the Parquet files under a directory, preserving size and mtime, so that any read fails."""
    contents_by_path = read_parquet_contents(str(folder))
    assert contents_by_path
    for path, content in contents_by_path.items():
        original_stat = path.stat()
        path.write_bytes(bytes(len(content)))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
