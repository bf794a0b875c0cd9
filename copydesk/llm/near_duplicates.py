"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts, so a group of exact duplicates costs no more than a single text.
2. Vectorize each text (`shingle_vectors`). Prune texts whose unique shingles carry too much weight for any match to
   reach the threshold.
3. Compute signatures for the rest (`weighted_minhash`) and hash each band to an LSH bucket. Only shared shingles are
   sampled, which can only increase the collision probability.
4. Verify every member of a bucket against the bucket's pivot. This links a group of near duplicates with one
   comparison per member.
5. Buckets whose members are now all in one cluster are resolved. In the others, two members may be similar even though
   neither matches the pivot. An exact prefix filter finds the few remaining candidates without enumerating all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.llm.corpus import document_key, deduplicate_by_key, select_key_and_text
from copydesk.llm.shingle_vectors import build_shared_vectors, unpack
from copydesk.llm.weighted_minhash import common_weight, draw_samples
from copydesk.llm.words import sizes_to_bounds, slice_batches, bounds_to_group_ids
from copydesk.operators.components import find_component_roots
from copydesk.operators.joins import join_hot_keys, with_group_aggregates
from copydesk.sources.scratch import ScratchTables, stored

SLICE_BYTES = 1 << 18
# Weights are 32-bit floats; this tolerance keeps rounding errors from dropping a pair exactly at the threshold.
ROUNDING = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 20,000 pairs at similarity 0.8, fewer above it."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_samples: int = 5

    def __post_init__(self) -> None:
        if (
            not ROUNDING < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_samples) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingles and bands cannot be empty"
            )

    @property
    def least_similarity(self) -> float:
        return self.threshold - ROUNDING


def find_clusters(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by identical or similar texts.

    Texts are similar if their weighted Jaccard similarity is at least the threshold. Words are runs of digits, letters
    and non-ASCII characters, with A-Z lowercased; a text shorter than the shingle size forms a single shingle. Returns
    `doc_id`, `class_id` (the smallest id in the cluster), `class_size` and `kept` (true only for that document).

    Null text is treated as empty, and texts without words match only exact duplicates. Long texts are not truncated.
    Rows are deduplicated on `doc_id` and `text`. Null ids sort last, and ties between different texts with the same id
    are broken by text hash. Other columns are ignored. Empty input produces an empty result.
    """
    return _build_clusters(documents, likeness).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        F.expr("key = first").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, for each cluster from `find_clusters`."""
    canonical_keys = (
        _assign_clusters(documents, likeness)
        .groupBy("class")
        .agg(_canonical_key().alias("key"))
    )
    return (
        deduplicate_by_key(documents, document_key())
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _canonical_key() -> Column:
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _build_clusters(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    members = stored(_assign_clusters(documents, likeness).distinct())
    return with_group_aggregates(
        members,
        ["class"],
        "key",
        _canonical_key().alias("first"),
        F.count("*").alias("class_size"),
    )


def _assign_clusters(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and `class`, a cluster id that is only meaningful within this run."""
    hashed = select_key_and_text(documents).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    distinct_texts = hashed.groupBy("digest").agg(F.first("text").alias("text"))
    metadata_cols = {
        "text_id": F.monotonically_increasing_id(),
        "n_bytes": F.octet_length("text"),
    }
    with ScratchTables(documents.sparkSession) as linking_scratch:
        with ScratchTables(documents.sparkSession) as tfidf_scratch:
            texts = tfidf_scratch.stored(distinct_texts.withColumns(metadata_cols))
            text_ids = stored(texts.select("digest", "text_id"))
            vectors = build_shared_vectors(
                texts, likeness.shingle_words, likeness.least_similarity, tfidf_scratch
            )
            vectors = linking_scratch.stored(vectors)
        roots = _link_similar_texts(vectors, likeness, linking_scratch)
    clusters = text_ids.join(roots, F.col("text_id") == F.col("node"), "left")
    return join_hot_keys(hashed, clusters, ["digest"]).select(
        "key", F.coalesce("parent", "text_id").alias("class")
    )


def _link_similar_texts(
    vectors: DataFrame, likeness: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each linked text as `node`, with the root of its connected component as `parent`."""
    buckets = scratch.stored(_assign_lsh_buckets(vectors, likeness))
    # The pivot is the member with the smallest fraction of unique content, as it is most likely the original.
    pivot_order = F.struct(
        F.col("weight") / F.col("shared_weight"), "weight", "text_id"
    )
    aggs = F.min(pivot_order)["text_id"].alias("other_id"), F.count("*").alias(
        "n_members"
    )
    members = scratch.stored(
        with_group_aggregates(
            buckets, ["bucket"], "text_id", *aggs, having="n_members > 1"
        )
    )

    edges = _verified(members.where("text_id != other_id"), vectors, likeness, scratch)
    roots = find_component_roots(edges, "text_id", "other_id")
    prefixes = scratch.stored(
        _select_prefix_shingles(
            vectors.join(_find_cross_cluster_candidates(members, roots), "text_id"),
            likeness,
        )
    )
    extra_edges = _verified(
        _find_cross_cluster_pairs(prefixes), vectors, likeness, scratch
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_component_roots(roots.union(extra_edges), "node", "parent")
    )


def _assign_lsh_buckets(vectors: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, "shingles"):
            (shingles, bounds), (weights, _) = unpack(batch["shingles"], "<u8"), unpack(
                batch["weights"], "<f4"
            )
            signatures = draw_samples(
                shingles, weights, bounds, likeness.n_bands * likeness.band_samples
            )
            buckets = (
                signatures.reshape(-1, likeness.band_samples).sum(axis=1).view(np.int64)
            )
            members = batch.drop_columns(["shingles", "weights"]).take(
                np.arange(len(buckets)) // likeness.n_bands
            )
            yield members.append_column("bucket", pa.array(buckets))

    schema = "text_id long, weight double, shared_weight double, bucket long"
    return vectors.drop("n_texts").mapInArrow(hash_bands, schema)


def _find_cross_cluster_candidates(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `text_id` and `class` of each text that shares a bucket with a text from another cluster."""
    labelled = members.join(roots, F.col("text_id") == F.col("node"), "left").select(
        "bucket", "text_id", F.coalesce("parent", "text_id").alias("class")
    )
    is_mixed = (F.min("class") != F.max("class")).alias("is_mixed")
    candidates = with_group_aggregates(
        labelled, ["bucket"], "text_id", is_mixed, having="is_mixed"
    )
    return candidates.select("text_id", "class").distinct()


def _select_prefix_shingles(
    vectors: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Select each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    The overlap is bounded by the suffix weight from that shingle on, which limits the other text's weight to `reach`.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, "shingles"):
            (shingles, bounds), (weights, _) = unpack(batch["shingles"], "<i8"), unpack(
                batch["weights"], "<f4"
            )
            row_ids = bounds_to_group_ids(bounds)
            by_rarity = np.lexsort(
                [shingles, unpack(batch["n_texts"], "<i8")[0], row_ids]
            )
            cumulative = sizes_to_bounds(weights[by_rarity].astype(float))
            weight = batch["weight"].to_numpy()[row_ids]
            weight_limit = (cumulative[bounds[row_ids + 1]] - cumulative[:-1]) * (
                1 + 1 / likeness.least_similarity
            ) - weight
            prefix = np.flatnonzero(weight_limit >= likeness.least_similarity * weight)
            entries = batch.select(["text_id", "class", "weight"]).take(row_ids[prefix])
            yield entries.append_column(
                "reach", pa.array(weight_limit[prefix])
            ).append_column("shingle", pa.array(shingles[by_rarity[prefix]]))

    return vectors.mapInArrow(
        extract_prefixes,
        "text_id long, class long, weight double, reach double, shingle long",
    )


def _find_cross_cluster_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair texts from different clusters that share a prefix shingle where each weight is within the other's `reach`.

    The lower-weight text (`other_id`) must then be within its own `reach`, which prunes most texts that only quote a
    common passage. Each text is checked against every other cluster's bounds before being joined to its members.
    """
    others = prefixes.toDF(
        "other_id", "other_class", "other_weight", "other_reach", "shingle"
    )
    eligible_others = others.where("other_weight <= other_reach")
    bounds = eligible_others.groupBy("shingle", "other_class").agg(
        F.min("other_weight").alias("other_weight"),
        F.max("other_reach").alias("other_reach"),
    )
    could_match = "class != other_class AND other_weight <= least(weight, reach) AND weight <= other_reach"
    candidates = (
        join_hot_keys(prefixes, bounds, ["shingle"])
        .where(could_match)
        .drop("other_weight", "other_reach")
    )
    return join_hot_keys(candidates, eligible_others, ["shingle", "other_class"]).where(
        could_match
    )


def _verified(
    pairs: DataFrame,
    vectors: DataFrame,
    likeness: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the distinct (`text_id`, `other_id`) pairs whose exact weighted Jaccard similarity meets the threshold."""

    @F.arrow_udf("double")
    def compute_overlap(*packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                common_weight(*[part.as_buffer() for part in pair])
                for pair in zip(*packed)
            ],
            pa.float64(),
        )

    pairs = scratch.stored(pairs.select("text_id", "other_id").distinct())
    other_vectors = vectors.toDF(
        "other_id", *[f"other_{name}" for name in vectors.columns[1:]]
    )
    overlap = F.col("common")
    return scratch.stored(
        join_hot_keys(
            join_hot_keys(pairs, vectors, ["text_id"]), other_vectors, ["other_id"]
        )
        .withColumn(
            "common",
            compute_overlap("shingles", "weights", "other_shingles", "other_weights"),
        )
        .where(
            overlap * (1 + 1 / likeness.least_similarity)
            >= F.col("weight") + F.col("other_weight")
        )
        .select("text_id", "other_id")
    )
