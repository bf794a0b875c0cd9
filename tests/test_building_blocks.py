"""Verify that skew-resistant operators match their naive, single-task equivalents."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from copydesk.operators import components
from copydesk.operators.joins import (
    definite_non_matches,
    join_hot_keys,
    likely_matches,
    with_group_aggregates,
)
from copydesk.operators.ordering import (
    lead_scan,
    group_sum,
    with_row_number,
    previous,
    scan_in_order,
    exclusive_prefix_sum,
    values_at_ranks,
)
from copydesk.queries.copies import duplicate_listing
from copydesk.session import create_small_dataframe
from tests.compare import (
    assert_rows,
    assert_results_equal,
    read_parquet_contents,
    collect_sorted_rows,
)

N_ROWS = 30_000


@pytest.fixture
def many_partitions(settings):
    """Simulate large tables by using 16 shuffle partitions and disabling coalescing and auto-broadcast."""
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def rows(spark, many_partitions):
    """Return a skewed DataFrame in which half of the rows have key 500."""
    key = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1000)
    return spark.range(N_ROWS, numPartitions=16).withColumns(
        {"key": key, "value": F.pmod(F.hash("id"), 3000)}
    )


def get_largest_task_share(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_scans_match_window_functions_and_split_hot_key(rows):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    scanned_df = scan_in_order(
        rows,
        "key",
        "id",
        lag=previous(value),
        lead=lead_scan(value),
        before=exclusive_prefix_sum(value),
        all=group_sum(value),
    )
    window_columns = {
        "lag": F.lag(value).over(window),
        "lead": F.lead(value).over(window),
        "before": F.sum(value).over(window) - value,
        "all": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_results_equal(scanned_df, rows.withColumns(window_columns))
    assert get_largest_task_share(scanned_df) < 0.25


def test_values_at_ranks_are_exact(rows):
    actual_df = values_at_ranks(
        rows, "key", "value", middle=lambda n: F.ceil(n / 2), top=lambda n: n
    )
    median = F.expr(
        "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY value) AS INT) AS middle"
    )
    assert_results_equal(
        actual_df, rows.groupBy("key").agg(median, F.max("value").alias("top"))
    )


def test_with_row_number_orders_rows_across_partitions(rows):
    numbered_df = with_row_number(rows, [F.desc("key"), F.asc("id")], "position")
    expected = sorted(rows.collect(), key=lambda row: (-row.key, row.id))
    assert list(map(tuple, numbered_df.collect())) == [
        (position, *row) for position, row in enumerate(expected, 1)
    ]
    assert get_largest_task_share(numbered_df) < 0.25


def test_exported_listing_is_sorted_across_files(
    spark, many_partitions, medium_portal, store
):
    n_groups = duplicate_listing(spark, medium_portal, store_dir=store.root).count()
    files = sorted(read_parquet_contents(store.root))
    positions = [
        position
        for path in files
        for position in pq.read_table(path)["row_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, n_groups + 1))


def test_group_aggregates_match_window_function_and_split_hot_key(rows):
    salted_df = with_group_aggregates(
        rows, ["key"], "id", F.max("value").alias("top"), having="top > 2800"
    )
    expected_df = rows.withColumn(
        "top", F.max("value").over(Window.partitionBy("key"))
    ).where("top > 2800")
    assert_results_equal(salted_df.select(*expected_df.columns), expected_df)
    assert get_largest_task_share(salted_df) < 0.25


def test_join_splits_hot_key_with_aggregated_lookup(rows, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    lookup_df = rows.where("key > 100").groupBy("key").count()
    skewed_df = rows.join(lookup_df, "key", "left")
    balanced_df = join_hot_keys(rows, lookup_df, ["key"], "left")
    assert_results_equal(balanced_df, skewed_df)
    assert get_largest_task_share(skewed_df) > 0.5
    assert get_largest_task_share(balanced_df) < 0.25


def test_likely_matches_has_no_false_negatives_and_few_false_positives(rows):
    lookup_df = rows.where("id % 10 = 3")
    candidates = set(
        collect_sorted_rows(
            likely_matches(rows, lookup_df.select("id", "key"), ["id", "key"])
        )
    )
    assert candidates >= set(collect_sorted_rows(lookup_df))
    assert len(candidates) < 0.11 * N_ROWS


def test_likely_matches_and_definite_non_matches_are_complementary(rows):
    lookup_df = rows.where("id % 10 = 3")
    join_keys = ["id", "key"]
    assert_results_equal(
        likely_matches(rows, lookup_df, join_keys).union(
            definite_non_matches(rows, lookup_df, join_keys)
        ),
        rows,
    )


@pytest.mark.parametrize("join", [join_hot_keys, likely_matches])
def test_rejects_mismatched_join_key_types(rows, join):
    with pytest.raises(TypeError, match="same type"):
        join(rows, rows.select(F.col("key").cast("int")), ["key"])


def brute_force_connected_components(memberships):
    groups = [{node} for node, _ in memberships]
    groups += [
        {node for node, node_key in memberships if node_key == key}
        for key in {key for _, key in memberships} - {None}
    ]
    component_by_node = {}
    for group in groups:
        merged = group.union(*[component_by_node.get(node, ()) for node in group])
        component_by_node |= dict.fromkeys(merged, merged)
    return [(node, min(component)) for node, component in component_by_node.items()]


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "random"])
def test_connected_components_converge_in_few_iterations(spark, monkeypatch, shape):
    rng, nodes = random.Random(5), list(range(128))
    if shape == "shuffled chain":
        rng.shuffle(nodes)
    if shape == "random":
        memberships = [
            (rng.choice(nodes), rng.choice([None, *range(150)])) for _ in range(170)
        ]
    else:
        memberships = [
            (node, position + offset)
            for position, node in enumerate(nodes)
            for offset in (0, 1)
        ]

    convergence_checks = []
    original_are_stars = components._are_stars
    monkeypatch.setattr(
        components,
        "_are_stars",
        lambda edges: convergence_checks.append(1) or original_are_stars(edges),
    )
    clusters_df = components.cluster_by_shared_key(
        create_small_dataframe(spark, memberships, "node BIGINT, key INT")
    )
    assert_rows(clusters_df, brute_force_connected_components(memberships))
    assert len(convergence_checks) <= 10
