"""Improved consistent weighted sampling (Ioffe 2010) for estimating weighted Jaccard similarity.

Two vectors draw the same sample with a probability equal to their weighted Jaccard similarity. Each shingle's random
numbers are derived from its hash, so they are consistent across tasks without a shared lookup table.
"""

import numpy as np

from copydesk.llm.words import GOLDEN_GAMMA, mix64


def draw_samples(
    shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of `n_samples` hashed samples for each non-empty vector delimited by `bounds`."""
    log_weights = np.log(weights)
    indices = np.arange(len(shingles))
    samples = np.empty((len(bounds) - 1, n_samples), np.uint64)
    for sample_index, seed in enumerate(
        np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        bits = mix64(shingles + seed)
        uniforms = (
            bits.view(np.uint16).reshape(-1, 4).astype(np.float32) + 0.5
        ) / 65536
        # In the paper's notation: r and c follow Gamma(2, 1), beta is uniform, and the sample is the argmin of a.
        r = -np.log(uniforms[:, 0] * uniforms[:, 1])
        c = -np.log(uniforms[:, 2] * uniforms[:, 3])
        beta = ((bits * GOLDEN_GAMMA) >> 40).astype(np.int32).astype(np.float32) / (
            1 << 24
        )
        t = np.floor(log_weights / r + beta)
        a = c * np.exp(r * (beta - t - 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum a and its index.
        argmins = (
            np.minimum.reduceat(
                (a.view(np.int32).astype(np.int64) << 32) | indices, bounds[:-1]
            )
            & 0xFFFFFFFF
        )
        samples[:, sample_index] = mix64(
            bits[argmins] + t[argmins].astype(np.int64).view(np.uint64)
        )
    return samples


def common_weight(
    shingles: bytes, weights: bytes, other_shingles: bytes, other_weights: bytes
) -> float:
    """Sum the minimum weight of each shingle shared by two packed vectors. Both vectors must be non-empty."""
    hashes = np.frombuffer(shingles, "<u8")
    other_hashes = np.frombuffer(other_shingles, "<u8")
    indices = np.searchsorted(other_hashes[:-1], hashes)
    min_weights = np.minimum(
        np.frombuffer(weights, "<f4"), np.frombuffer(other_weights, "<f4")[indices]
    )
    return float(min_weights[other_hashes[indices] == hashes].sum(dtype=float))
