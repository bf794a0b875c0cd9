"""Vectorized word tokenization and hashing of Arrow batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
# Byte translation tables applied before splitting on spaces. The last two also lowercase A-Z.
NON_BLANK = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()
ALPHABETIC = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` plus one value, to limit memory use per task."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], max_bytes):
            yield batch[start:end]


def slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        run_bounds(
            sizes_to_bounds(pc.binary_length(values).to_numpy())[:-1] // max_bytes
        )
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def rolling_hashes(
    values: np.ndarray, group_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of `size` values within a single group."""
    n_windows = max(len(values) - size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    starts = np.flatnonzero(group_ids[:n_windows] == group_ids[size - 1 :])
    return mix64(hashes[starts]), starts


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Prefix each text with a space and return the concatenated UTF-8 bytes and their offsets."""
    prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
    bounds = sizes_to_bounds(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def strings_from_buffer(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a UTF-8 buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


class TokenizedTexts:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `text_of[i]`; the words of text `t` begin at `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        raw, text_bounds = to_space_prefixed_bytes(texts)
        self.data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        is_word_byte = self.data != SPACE_BYTE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = bounds_to_group_ids(self.bounds)

    def strings(self) -> pa.Array:
        return strings_from_buffer(
            self.data[self.data != SPACE_BYTE], sizes_to_bounds(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        chunk_bounds = sizes_to_bounds((self.ends - self.starts + 7) >> 3)
        word_ids = bounds_to_group_ids(chunk_bounds)
        chunk_starts = (self.starts - 8 * chunk_bounds[:-1])[word_ids] + np.arange(
            0, 8 * len(word_ids), 8
        )
        remaining_bytes = (self.ends[word_ids] - chunk_starts).view(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_GAMMA))[
            chunk_bounds[1:] - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each `size`-word shingle, in order. A shorter text is one shingle."""
        word_hashes = self.hashes()
        hashes, starts = rolling_hashes(word_hashes, self.text_of, size)
        for short_size in np.intersect1d(self.counts, np.arange(1, size)):
            word_ids = (
                self.bounds[:-1][self.counts == short_size, None]
                + np.arange(short_size)
            ).ravel()
            short_hashes, offsets = rolling_hashes(
                word_hashes[word_ids], self.text_of[word_ids], short_size
            )
            positions = np.searchsorted(starts, word_ids[offsets])
            hashes = np.insert(hashes, positions, short_hashes)
            starts = np.insert(starts, positions, word_ids[offsets])
        return hashes, self.text_of[starts]
