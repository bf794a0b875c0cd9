from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from copydesk.llm.corpus import get_write_order
from copydesk.llm.queries import shard_assignments
from copydesk.llm.sharding import HashRing, assign_shards, write_shards
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns


def group_slots_by_shard(sharded):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_sorted_rows(sharded, "shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return slots_by_shard


@given(
    st.dictionaries(st.integers(0, 63), st.integers(1, 200)),
    st.integers(1, 7),
    st.sampled_from([0, 0.2]),
)
def test_clockwise_routing_skips_only_full_shards(row_counts, n_shards, slack):
    ring = HashRing(n_shards, slack, virtual_nodes=3, n_positions=64)
    nodes = ring.nodes()
    routes = list(ring.routes(row_counts))
    capacities = ring.capacities(sum(row_counts.values()))
    assignments = [
        (position, rank, shard)
        for position, start, end, shard, _ in routes
        for rank in range(start, end)
    ]
    loads = Counter(shard for _, _, shard in assignments)
    assert sorted(row[:2] for row in assignments) == [
        (p, rank) for p in sorted(row_counts) for rank in range(row_counts[p])
    ]
    assert all(load <= capacities[shard] for shard, load in loads.items())
    for position, _, _, shard, _ in routes:
        clockwise_shards = [
            node[2] for node in (nodes * 2)[bisect_left(nodes, (position,)) :]
        ]
        assert all(
            loads[skipped] == capacities[skipped]
            for skipped in clockwise_shards[: clockwise_shards.index(shard)]
        )


@pytest.fixture(scope="module")
def documents(spark):
    return spark.range(20_003).selectExpr("id AS doc_id", "'the same text' AS text")


def test_shards_are_balanced_and_adding_a_shard_moves_few_rows(documents):
    sharded = assign_shards(documents)
    assert {len(slots) for slots in group_slots_by_shard(sharded).values()} == {
        1250,
        1251,
    }
    assert_results_equal(assign_shards(documents.repartition(7)), sharded)
    before, after = (
        set(collect_sorted_rows(df, "doc_id", "shard"))
        for df in (sharded, assign_shards(documents, HashRing(17)))
    )
    # At least 1/17 of the rows must move; modulo hashing would move 16/17.
    assert len(before - after) < 2 * len(before) / 17


@pytest.mark.parametrize("n_repeats", [60, 3_000])
def test_assigns_all_rows_with_edge_cases_and_hot_key(spark, n_repeats):
    rows = [
        *[(None, text) for text in EDGE_CASE_TEXTS],
        *[(7, "hot")] * n_repeats,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents = with_clashing_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    sharded = assign_shards(documents, HashRing(4))
    assert [len(slots) for slots in group_slots_by_shard(sharded).values()] == [
        len(rows) // 4
    ] * 4
    assert_results_equal(sharded.drop("shard", "slot"), documents.drop("shard", "slot"))


def test_slots_follow_custom_sort_order_on_same_ring(documents):
    ordered = assign_shards(documents, order=-F.col("doc_id"))
    assert {len(slots) for slots in group_slots_by_shard(ordered).values()} == {
        1250,
        1251,
    }
    sort_keys = [
        (shard, -doc_id)
        for shard, _, doc_id in sorted(
            collect_sorted_rows(ordered, "shard", "slot", "doc_id")
        )
    ]
    assert sort_keys == sorted(sort_keys)
    # Rank affects shard assignment only at ring positions where a shard reaches capacity.
    ordered_assignments, default_assignments = (
        set(collect_sorted_rows(df, "doc_id", "shard"))
        for df in (ordered, assign_shards(documents))
    )
    assert len(ordered_assignments - default_assignments) < 32


def test_null_and_skewed_sort_keys_do_not_drop_or_duplicate_rows(spark):
    rows = [
        *[(None, text) for text in EDGE_CASE_TEXTS],
        *[(7, "hot")] * 3_000,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents = with_clashing_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    ordered = assign_shards(documents, HashRing(4), F.length("text"))
    assert [len(slots) for slots in group_slots_by_shard(ordered).values()] == [
        len(rows) // 4
    ] * 4
    assert_results_equal(ordered.drop("shard", "slot"), documents.drop("shard", "slot"))
    assignments = sorted(collect_sorted_rows(ordered, "shard", "slot", "text"))
    sort_keys = [
        (shard, -1 if text is None else len(text)) for shard, _, text in assignments
    ]
    assert sort_keys == sorted(sort_keys)


def test_write_order_uses_file_number_and_row_index_not_file_size(
    spark, documents, tmp_path
):
    for file_number, ids in {
        "00002": [9],
        "99999": [5, 8],
        "100000": [7, 1, 7],
    }.items():
        table = pa.table({"doc_id": ids, "text": ["text"] * len(ids), "_metadata": ids})
        pq.write_table(table, tmp_path / f"part-{file_number}.parquet")
    table = spark.read.parquet(str(tmp_path))
    ordered = assign_shards(table, HashRing(1), get_write_order(table))
    assert sorted(collect_sorted_rows(ordered, "slot", "doc_id")) == list(
        enumerate([9, 5, 8, 7, 1, 7])
    )
    assert get_write_order(documents) is None


def test_heavily_duplicated_row_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    sharded = assign_shards(
        spark.range(20_000).selectExpr("id * (id % 2) AS doc_id", "'' AS text")
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(
                    sharded.select("slot", F.spark_partition_id().alias("task")), "task"
                )
            ).values()
        )
        < 3_000
    )


def test_written_shards_are_sorted_by_slot(documents, tmp_path):
    write_shards(assign_shards(documents, HashRing(2)), f"{tmp_path}/shards")
    paths = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(10_001))


def test_query_reports_size_and_checksum_per_text(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, "123456789"), (2, None)], DOCUMENT_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        shard_assignments(spark, str(tmp_path)).drop("shard"),
        [(1, 10, 0xCBF43926, "rows", 0, None), (2, 1, 0, "rows", 0, None)],
    )
