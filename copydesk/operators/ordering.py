"""Window functions and row numbering for groups too large for one task.

A Spark window sorts each group in a single task, and one live ticker can account for a third of all edits. Here
the rows are first range-partitioned into evenly sized slices. Windows run within each slice, and the few
groups that cross a slice boundary exchange one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from copydesk.session import materialize


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice."""

    value: Column
    summarize: Callable[[Column, Column], Column]
    """Aggregates a slice's values, given the ordering column, into the summary that other slices need."""
    over: Callable[[Column, WindowSpec], Column]
    """The window function, applied both to the rows of a slice and to the summaries of a group."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice result with the cross-slice result, which is null for most groups."""


def previous(value: Column) -> Scan:
    """Build a scan for the previous row's value (null in a group's first row). `value` must be non-null."""
    return Scan(
        value, F.max_by, lambda column, window: F.lag(column).over(window), F.coalesce
    )


def lead_scan(value: Column) -> Scan:
    """Build a scan for the next row's value (null in a group's last row). `value` must be non-null."""
    return Scan(
        value, F.min_by, lambda column, window: F.lead(column).over(window), F.coalesce
    )


def exclusive_prefix_sum(value: Column) -> Scan:
    """Build a scan that sums the preceding rows of the group (0 in its first row)."""
    return Scan(
        value,
        lambda column, _: F.sum(column),
        lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda within_slice, cross_slice: F.zeroifnull(within_slice)
        + F.zeroifnull(cross_slice),
    )


def group_sum(value: Column) -> Scan:
    """Build a scan that sums all rows of the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        lambda column, _: F.sum(column),
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def scan_in_order(df: DataFrame, key: str, order: str, **scans: Scan) -> DataFrame:
    """Add one column per scan, partitioned by `key` and ordered by `order`. The pair must be unique and non-null."""
    # Range boundaries are sampled, so checkpoint to keep the slices stable for downstream steps.
    sliced = materialize(
        df.repartitionByRange(key, order).withColumn("slice", F.spark_partition_id())
    )

    # Only a slice's first and last groups can span slices, so both broadcasts have at most two rows per slice.
    boundary_keys = sliced.groupBy("slice").agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    summaries = (
        sliced.join(F.broadcast(boundary_keys), ["slice", key], "left_semi")
        .groupBy("slice", key)
        .agg(
            *[
                scan.summarize(scan.value, F.col(order)).alias(name)
                for name, scan in scans.items()
            ]
        )
    )
    cross_slice_window = Window.partitionBy(key).orderBy("slice")
    carry = F.struct(
        *[
            scan.over(F.col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
    )

    within_slice_window = Window.partitionBy("slice", key).orderBy(order)
    return (
        sliced.withColumns(
            {
                name: scan.over(scan.value, within_slice_window)
                for name, scan in scans.items()
            }
        )
        .join(
            F.broadcast(summaries.select("slice", key, carry.alias("carried"))),
            ["slice", key],
            "left",
        )
        .select(
            *df.columns,
            *[
                scan.combine(F.col(name), F.col("carried")[name]).alias(name)
                for name, scan in scans.items()
            ],
        )
    )


def values_at_ranks(
    df: DataFrame, key: str, value_col: str, **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Compute exact order statistics of the non-null values per `key`, for groups of any size.

    Each entry in `ranks` names an output column and maps the group size to the 1-based ascending rank
    of the value to return.
    """
    n_rows = F.col("n_rows")
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = scan_in_order(
        counts,
        key,
        value_col,
        n_below=exclusive_prefix_sum(n_rows),
        n_values=group_sum(n_rows),
    )

    def get_value_at_rank(rank_fn: Callable[[Column], Column]) -> Column:
        return F.max(
            F.when(
                (rank_fn(F.col("n_values")) - F.col("n_below")).between(1, n_rows),
                F.col(value_col),
            )
        )

    return ranked.groupBy(key).agg(
        *[get_value_at_rank(rank_fn).alias(name) for name, rank_fn in ranks.items()]
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort all rows in parallel and add consecutive row numbers starting at 1. The result stays sorted."""
    position_cols = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols))

    # One row per slice; serial numbers are consecutive within a slice.
    slice_stats = sorted_df.groupBy("slice").agg(
        F.count("*").alias("n_rows"), F.max("serial").alias("last_serial")
    )
    last_row_number = F.sum("n_rows").over(Window.orderBy("slice"))
    offsets = slice_stats.select(
        "slice", (last_row_number - F.col("last_serial")).alias("shift")
    )
    row_number = F.col("serial") + F.col("shift")
    return sorted_df.join(F.broadcast(offsets), "slice").select(
        row_number.alias(output_col), *df.columns
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Each task emits one row per key.
    """
    sort_cols = [*order, *[name for name in df.columns if name not in (*keys, *order)]]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("newest"))
    return latest.select(*keys, "newest.*").select(*df.columns)
