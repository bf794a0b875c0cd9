"""A Bloom filter of 64-bit hashes, built with Spark and probed from Arrow functions."""

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each hash sets four bits in one 64-bit word. Its low bits select the word; 6-bit fields at these offsets select the bits.
BIT_FIELDS = (40, 46, 52, 58)
MIN_WORDS, MAX_WORDS = 1 << 16, 1 << 22


def broadcast_filter(hashes: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter with about one 64-bit word per row, capped at 32 MiB.

    There are no false negatives. The false positive rate is about 0.03% at 4 million distinct hashes and 3% at
    30 million, so the filter prunes most of the input to an exact join but does not replace it.
    """
    n_words = min(max(1 << hashes.count().bit_length(), MIN_WORDS), MAX_WORDS)
    bit_positions = [
        F.shiftrightunsigned(column, offset).bitwiseAND(63).cast("int")
        for offset in BIT_FIELDS
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ],
    )
    nonzero_words = (
        hashes.groupBy(F.col(column).bitwiseAND(n_words - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def passing(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    probed_words = bitset[hashes.view(np.int64) & (len(bitset) - 1)]
    indices = np.flatnonzero(probed_words)
    for offset in BIT_FIELDS:
        indices = indices[
            (probed_words[indices] >> ((hashes[indices] >> offset) & 63)) & 1 == 1
        ]
    return indices
