"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard has many virtual nodes on a hash ring. A document hashes to one of a fixed number of ring positions and is
assigned to the next node clockwise whose shard has spare capacity. Overflow depends only on the row count at each
position, so routes are computed from those counts, and the rows need just one balanced shuffle to be ranked.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from copydesk.operators.joins import unique_column_name
from copydesk.operators.ordering import scan_in_order, exclusive_prefix_sum
from copydesk.session import create_small_dataframe
from copydesk.sources.scratch import stored

ROUTE_SCHEMA = (
    "position long, first_rank long, end_rank long, shard int, first_slot long"
)
MAX_HOT_POSITIONS = 1_000


@dataclass(frozen=True)
class HashRing:
    n_shards: int = 16
    slack: float = 0.0
    """Fraction by which a shard may exceed the mean load. At 0, loads differ by at most 1; more slack moves fewer rows."""
    virtual_nodes: int = 256
    n_positions: int = 1 << 16
    """Limits the size of the collected counts and the broadcast routing table. Keep it well above `n_shards`."""

    def __post_init__(self) -> None:
        if (
            min(self.n_shards, self.virtual_nodes, self.n_positions) < 1
            or self.slack < 0
        ):
            raise ValueError(
                "A ring needs shards, nodes and positions, and its slack cannot be negative"
            )

    def position_of(self, key_col: str) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self.n_positions))

    def nodes(self) -> list[tuple[int, int, int]]:
        """Return (position, replica, shard) for each virtual node, clockwise. Adding a shard moves no existing node."""
        return sorted(
            (
                xxh64_intdigest(f"{shard}/{replica}".encode()) % self.n_positions,
                replica,
                shard,
            )
            for shard in range(self.n_shards)
            for replica in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.n_shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]

    def routes(
        self, row_counts: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield routes mapping rank ranges to shards and slots: one per position, plus at most one per shard.

        Each shard accepts its own rows before any overflow. Rows on its highest-numbered replicas overflow first,
        regardless of the shard count, so mostly the same rows overflow after the ring is resized.
        """
        nodes = self.nodes()
        capacities = self.capacities(sum(row_counts.values()))
        loads = [0] * self.n_shards
        pending = [
            (bisect_left(nodes, (position,)) % len(nodes), position, 0)
            for position in row_counts
        ]
        pending.sort(key=lambda entry: (nodes[entry[0]][1], entry[1]))
        while pending:
            overflow = []
            for node, position, first_rank in pending:
                shard = nodes[node][2]
                end_rank = min(
                    row_counts[position], first_rank + capacities[shard] - loads[shard]
                )
                if end_rank > first_rank:
                    yield position, first_rank, end_rank, shard, loads[shard]
                    loads[shard] += end_rank - first_rank
                if end_rank < row_counts[position]:
                    overflow.append(((node + 1) % len(nodes), position, end_rank))
            pending = overflow


def assign_shards(
    documents: DataFrame, ring: HashRing = HashRing(), order: Column | None = None
) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous zero-based index within its shard.

    By default, slots follow the hash ring, so row order is pseudo-random. If `order` is given (e.g. a curriculum
    order), slots ascend by it within each shard, with nulls first and ties broken by id and text.

    Rows are hashed by `doc_id`, falling back to `text` if the id is null. Otherwise the text is only a tiebreaker, so
    null, empty and long texts are treated alike. Duplicate rows each get a slot. Existing `shard` and `slot` columns
    are overwritten and all others are preserved. Empty input gives an empty result. The input is read more than once
    and must be deterministic.
    """
    if order is not None:
        return _assign_shards_in_order(documents, ring, order)
    position_col = unique_column_name(documents, "position")
    ring_position = F.when(
        F.col("doc_id").isNotNull(), ring.position_of("doc_id")
    ).otherwise(ring.position_of("text"))
    row_counts = _count_rows_by_position(_compute_ring_positions(documents, ring))
    return _route_to_shards(
        documents.withColumn(position_col, ring_position),
        position_col,
        _document_sort_key(),
        ring,
        row_counts,
    )


def _assign_shards_in_order(
    documents: DataFrame, ring: HashRing, order: Column
) -> DataFrame:
    """Compute shards and slots from only the sort keys and ring positions, then join them back to the full rows."""
    sort_col = unique_column_name(documents, "turn")
    keyed = documents.withColumn(sort_col, F.struct(order.alias("order"))).drop(
        "shard", "slot"
    )
    if not keyed.groupBy(sort_col).count().where("count > 1").isEmpty():
        keyed = stored(
            keyed.withColumn(
                sort_col, _add_tiebreaker(F.struct(sort_col, _document_sort_key()))
            )
        )
    positions = stored(_compute_ring_positions(keyed, ring, sort_col))
    sharded = stored(
        _route_to_shards(
            positions,
            "position",
            F.col(sort_col),
            ring,
            _count_rows_by_position(positions),
        ).drop("slot")
    )
    slots = scan_in_order(
        sharded, "shard", sort_col, slot=exclusive_prefix_sum(F.lit(1))
    )
    # `slots` has one row per input row, so force a sort-merge join instead of a broadcast.
    return keyed.join(slots.hint("merge"), sort_col).drop(sort_col)


def _document_sort_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text"))


def _add_tiebreaker(order: Column) -> Column:
    """Append a unique id to the sort key. The id is nondeterministic, so materialize it before partitioning by it."""
    return F.struct(order, F.monotonically_increasing_id())


def _compute_ring_positions(
    documents: DataFrame, ring: HashRing, *passthrough_cols: str
) -> DataFrame:
    """Compute each row's ring `position`. Using two branches means `text` is only read from files with null ids."""
    has_id = F.col("doc_id").isNotNull()
    with_id = documents.where(has_id).select(
        ring.position_of("doc_id").alias("position"), *passthrough_cols
    )
    return with_id.union(
        documents.where(~has_id).select(ring.position_of("text"), *passthrough_cols)
    )


def _count_rows_by_position(positions: DataFrame) -> dict[int, int]:
    return dict(positions.groupBy("position").count().collect())


def _route_to_shards(
    df: DataFrame,
    position_col: str,
    order: Column,
    ring: HashRing,
    row_counts: Mapping[int, int],
) -> DataFrame:
    """Replace the position column with `shard` and `slot`, looked up in the routing table by position and rank."""
    rank_col = unique_column_name(df, "rank")
    route_col = unique_column_name(df, "route")
    routes = create_small_dataframe(
        df.sparkSession, ring.routes(row_counts), ROUTE_SCHEMA
    ).select(F.struct("*").alias(route_col))
    route = F.col(route_col)
    join_condition = (F.col(position_col) == route["position"]) & F.col(
        rank_col
    ).between(route["first_rank"], route["end_rank"] - 1)
    return (
        _rank_within_position(df, position_col, order, rank_col, row_counts)
        .join(F.broadcast(routes), join_condition)
        .withColumns(
            {
                "shard": route["shard"],
                "slot": route["first_slot"] + F.col(rank_col) - route["first_rank"],
            }
        )
        .drop(position_col, rank_col, route_col)
    )


def _rank_within_position(
    df: DataFrame,
    position_col: str,
    order: Column,
    rank_col: str,
    row_counts: Mapping[int, int],
) -> DataFrame:
    """Add each row's rank within its position. Hot positions caused by duplicate keys are sorted across many tasks."""
    position_window = Window.partitionBy(position_col).orderBy(order)
    skew_threshold = max(
        sum(row_counts.values()) // MAX_HOT_POSITIONS, MAX_HOT_POSITIONS
    )
    hot_positions = [
        position for position, n_rows in row_counts.items() if n_rows > skew_threshold
    ]
    ranked = df.where(~F.col(position_col).isin(hot_positions)).withColumn(
        rank_col, F.row_number().over(position_window) - 1
    )
    if not hot_positions:
        return ranked
    hot_rows = df.where(F.col(position_col).isin(hot_positions))
    packed = stored(
        hot_rows.select(
            position_col,
            _add_tiebreaker(order).alias("order"),
            F.struct("*").alias("row"),
        )
    )
    hot_ranked = scan_in_order(
        packed, position_col, "order", n_before=exclusive_prefix_sum(F.lit(1))
    )
    return ranked.unionByName(
        hot_ranked.select("row.*", F.col("n_before").alias(rank_col))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. A shard's files, sorted by name, are in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
