"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and in
practice the number of iterations is logarithmic in the length of the longest chain. Edges always point from a `node`
to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.operators.joins import join_hot_keys, with_group_aggregates
from copydesk.sources.scratch import stored


def cluster_by_shared_key(memberships: DataFrame) -> DataFrame:
    """Cluster `node`s that are connected, directly or transitively, by a shared non-null `key`.

    Returns each node with its `cluster_id`, the smallest node in its cluster.
    """
    node_keys = stored(memberships.distinct())
    roots = _contract_to_stars(_edges_to_min_node(node_keys))
    nodes = node_keys.select("node").distinct()
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("cluster_id")
    )


def find_component_roots(edges: DataFrame, endpoint: str, other: str) -> DataFrame:
    """Map each connected `node` to its root `parent`, the smallest node in its component. Roots have no row."""
    return _contract_to_stars(
        _distinct_edges(
            edges.select(
                F.greatest(endpoint, other).alias("node"),
                F.least(endpoint, other).alias("parent"),
            )
        )
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    # Materialize each iteration as a table, which also gives the planner accurate size statistics.
    edges = stored(edges)
    while not _are_stars(edges):
        edges = stored(_large_star(_small_star(edges)))
    return edges


def _edges_to_min_node(node_keys: DataFrame) -> DataFrame:
    """Connect nodes that share a key to the smallest of them, creating one edge per node instead of one per pair."""
    aggregates = F.min("node").alias("parent"), F.count("*").alias("n_holders")
    return _distinct_edges(
        with_group_aggregates(
            node_keys, ["key"], "node", *aggregates, having="n_holders > 1"
        )
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined = join_hot_keys(edges, min_parents, ["parent"], "left")
    return _distinct_edges(
        joined.withColumn("parent", F.coalesce("smallest", "parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], "parent", F.min("parent").alias("smallest")
    )
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _distinct_edges(
        with_min_parent.select(child.alias("node"), F.col("smallest").alias("parent"))
    )


def _are_stars(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1, meaning that all parents are roots."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("n_edges")
    )
    return degrees.where("has_parent = 1 AND n_edges > 1").isEmpty()
