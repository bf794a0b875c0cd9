"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, so one row per shingle would be several times the corpus size.
Instead, texts are grouped into blocks. Each block pre-aggregates its shingle counts and shuffles them, packed, to hash
buckets. Each bucket sums the counts and returns to each block the document frequencies of its shingles that occur in
more than one text. A shingle thus costs eight bytes, and even one found in every text is shuffled only once per block.

For `N` texts, a shingle's weight is `(1 + ln tf) * (1 + ln(N / df) / ln N)`. This scaling keeps the IDF between 1 and 2
at any corpus size, so the content shared by thousands of near-duplicates is not outweighed by their edits.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.llm.words import ALPHANUMERIC, TokenizedTexts, sizes_to_bounds, run_bounds
from copydesk.sources.scratch import ScratchTables

BLOCK_BYTES = 4 << 20
COUNTS_SCHEMA = "block long, shingles binary, n_texts binary"
VECTOR_SCHEMA = "text_id long, weight double, shared_weight double, shingles binary, weights binary, n_texts binary"


def build_shared_vectors(
    texts: DataFrame,
    shingle_words: int,
    min_shared_fraction: float,
    scratch: ScratchTables,
) -> DataFrame:
    """Build vectors for texts with at least `min_shared_fraction` of their weight in shingles shared with other texts.

    `texts` is a materialized table of `text`, `n_bytes` and `text_id`; ids must be consecutive within each file.
    Returns `text_id`, the total `weight`, the `shared_weight`, and packed arrays of the shared `shingles` (64-bit
    hashes, ascending), their `weights` (32-bit floats) and their document frequencies (`n_texts`). A shingle unique to
    one text can never match, so it only contributes to the total weight.
    """
    n_texts, n_bytes = texts.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Block size grows with the square root of the corpus size, so each block still has several shingles per bucket.
    n_blocks = max(
        n_bytes // max(BLOCK_BYTES, math.isqrt(32 * n_bytes)),
        min(n_partitions, n_bytes >> 17),
        1,
    )
    blocks = texts.select(
        F.expr(f"text_id DIV {n_texts // n_blocks + 1}").alias("block"),
        "text_id",
        "text",
    )

    def vectorize_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _compute_weighted_vectors(
            block, counts, shingle_words, n_texts, min_shared_fraction
        )

    requests = blocks.mapInArrow(
        partial(_count_in_blocks, shingle_words, n_blocks),
        f"{COUNTS_SCHEMA}, bucket long",
    )
    global_counts = scratch.stored(
        requests.groupBy("bucket").applyInArrow(_sum_bucket, COUNTS_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(vectorize_block, VECTOR_SCHEMA)
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of `dtype` and the bounds of each slice."""
    parts = packed.to_pylist()
    sizes = (
        np.array([len(part) for part in parts], np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(parts), dtype), sizes_to_bounds(sizes)


def _term_frequencies(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs and their frequencies as parallel arrays, sorted by shingle."""
    shingles, text_indices = TokenizedTexts(texts, ALPHANUMERIC).shingles(shingle_words)
    order = np.argsort(shingles)
    shingles = shingles[order]
    text_indices = text_indices[order]
    bounds = run_bounds(shingles)
    pairs, frequencies = np.unique(
        (np.repeat(bounds[:-1], np.diff(bounds)) << 32) | text_indices,
        return_counts=True,
    )
    return shingles[pairs >> 32], pairs & 0xFFFFFFFF, frequencies


def _count_in_blocks(
    shingle_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_bounds(batch["block"].to_numpy())):
            shingles, _, _ = _term_frequencies(batch["text"][start:end], shingle_words)
            runs = run_bounds(shingles)
            shingles = shingles[runs[:-1]]
            doc_freqs = np.diff(runs).astype("<i8")
            # Buckets are hash ranges, so the sorted shingles are already grouped by bucket.
            buckets = (((shingles >> 32) * n_buckets) >> 32).view(np.int64)
            bounds = run_bounds(buckets)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][start], len(bounds) - 1),
                    "shingles": pack(shingles, bounds),
                    "n_texts": pack(doc_freqs, bounds),
                    "bucket": buckets[bounds[:-1]],
                }
            )


def _sum_bucket(requests: pa.Table) -> pa.Table:
    shingles, bounds = unpack(requests["shingles"], "<u8")
    _, inverse = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(inverse, unpack(requests["n_texts"], "<i8")[0])[
        inverse
    ].astype("<i8")
    shared_indices = np.flatnonzero(doc_freqs > 1)
    bounds = np.searchsorted(shared_indices, bounds)
    columns = {
        "shingles": pack(shingles[shared_indices], bounds),
        "n_texts": pack(doc_freqs[shared_indices], bounds),
    }
    return pa.table({"block": requests["block"], **columns}).filter(np.diff(bounds) > 0)


def _compute_weighted_vectors(
    block: pa.Table,
    counts: pa.Table,
    shingle_words: int,
    n_texts: int,
    min_shared_fraction: float,
) -> pa.Table:
    shingles, text_indices, term_freqs = _term_frequencies(
        block["text"].combine_chunks(), shingle_words
    )
    runs = run_bounds(shingles)
    doc_freqs = np.ones(len(runs) - 1)
    shared_indices = np.searchsorted(
        shingles[runs[:-1]], unpack(counts["shingles"], "<u8")[0]
    )
    doc_freqs[shared_indices] = unpack(counts["n_texts"], "<i8")[0]
    doc_freqs = np.repeat(doc_freqs, np.diff(runs))

    weights = (1 + np.log(term_freqs)) * (
        2 - np.log(doc_freqs) / math.log(max(n_texts, 2))
    )
    total_weight = np.bincount(text_indices, weights, len(block)).astype(float)
    shared_weight = np.bincount(
        text_indices, weights * (doc_freqs > 1), len(block)
    ).astype(float)
    meets_threshold = (shared_weight > 0) & (
        shared_weight >= min_shared_fraction * total_weight
    )
    entry_indices = np.flatnonzero((doc_freqs > 1) & meets_threshold[text_indices])
    entry_indices = entry_indices[
        np.argsort(text_indices[entry_indices], kind="stable")
    ]
    bounds = np.searchsorted(text_indices[entry_indices], np.arange(len(block) + 1))
    vectors = {
        "text_id": block["text_id"],
        "weight": total_weight,
        "shared_weight": shared_weight,
        "shingles": pack(shingles[entry_indices], bounds),
        "weights": pack(weights[entry_indices].astype("<f4"), bounds),
        "n_texts": pack(doc_freqs[entry_indices].astype("<i8"), bounds),
    }
    return pa.table(vectors).filter(meets_threshold)
