"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document span that
contains `k` of its `n` shingles must contain one of the `n - k + 1` rarest, so only that prefix is joined
(Chaudhuri et al. 2006; Xiao et al. 2008). Each matched shingle determines a candidate window position. Length and
position filters prune candidates that do not fit in the document, and the rest are verified word by word.

The corpus is scanned twice, for frequencies and for probes, and never shuffled: tasks emit only the text around prefix
shingles.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.llm.corpus import document_key, select_key_and_text, null_to_empty
from copydesk.llm.hash_filter import broadcast_filter, passing
from copydesk.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    slice_batches,
    rolling_hashes,
)
from copydesk.operators.joins import join_hot_keys, unique_column_name, union_all
from copydesk.sources.scratch import stored

# Matches digits, a-z and all non-ASCII characters: the regex equivalent of the byte-level `ALPHANUMERIC`.
ITEM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching a benchmark passage and for flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    """Fraction of a window's shingles that must match at the same offsets. A value of 1 requires an exact match."""
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "A shingle must fit into a window, and the containment must be above 0 and at most 1"
            )


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Measure how much of each document is covered by matches of benchmark windows.

    `benchmark` has `item_id` and `text`. Words are runs of digits, letters and non-ASCII characters, with A-Z
    lowercased. A window is `window_words` consecutive words of an item, or the entire item if shorter. Returns `doc_id`,
    `n_words`, `n_hit` (words covered by any match), `item_ids` (as sorted strings) and `contaminated`.

    Null text has no words in either input, and texts are never truncated. Words in overlapping matches are counted
    once. Rows are deduplicated by `doc_id` and `text`, and a null `doc_id` is treated as a regular ID. Items that share
    an ID count as one, and a null `item_id` becomes the empty string. Other columns are ignored. An empty benchmark
    produces no matches, and an empty corpus produces an empty result.
    """
    return _compute_overlap(documents, benchmark, rule).select(
        "key.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `find_overlap` flags as contaminated. Other rows are unchanged, including duplicates."""
    key_column = unique_column_name(documents, "key")
    contaminated = stored(
        _compute_overlap(documents, benchmark, rule)
        .where("contaminated")
        .select(F.col("key").alias(key_column))
    )
    return documents.join(
        contaminated, document_key() == F.col(key_column), "left_anti"
    )


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = select_key_and_text(documents)
    item_windows = stored(_item_windows(benchmark, rule))
    shingles = stored(_window_shingles(item_windows, rule))
    # Items shorter than a shingle add smaller sizes, so this collects at most `shingle_words` values.
    sizes = [size for (size,) in shingles.select("shingle_size").distinct().collect()]
    prefixes = stored(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingles, sizes), rule
        )
    )

    probe = partial(_probe, broadcast_filter(prefixes, "shingle"), sizes, rule)
    schema = (
        "n_words long, shingle long, position long, context_start long, context string"
    )
    probes = stored(
        texts.mapInArrow(probe, f"{texts.select('key').schema.toDDL()}, {schema}")
    )
    matches = _verified(join_hot_keys(probes, prefixes, ["shingle"]))

    matched_windows = matches.select("key", "window").distinct()
    partial_results = [
        probes.where(F.col("shingle").isNull()).select("key", "n_words"),
        matches.select(
            "key",
            F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias(
                "span"
            ),
        ),
        join_hot_keys(matched_windows, item_windows, ["window"]).select(
            "key", "item_id"
        ),
    ]
    n_hit = F.col("n_hit")
    return (
        union_all(partial_results)
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            _covered_length(F.sort_array(F.collect_set("span"))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * F.col("n_words")),
        )
    )


def _item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    lowercased = F.translate(
        null_to_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    )
    return (
        benchmark.select(
            null_to_empty("item_id"),
            F.regexp_extract_all(lowercased, F.lit(ITEM_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .where(F.size("words") > 0)
        .withColumn("first", F.explode(window_starts))
        .select(
            "item_id",
            F.array_join(F.slice("words", "first", rule.window_words), " ").alias(
                "window"
            ),
        )
    )


def _window_shingles(item_windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the shingle hashes of each distinct window, with their `offset` in the window."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES, "window"):
            words = TokenizedTexts(batch["window"], ALPHANUMERIC)
            hashes, window_ids = words.shingles(rule.shingle_words)
            offsets = np.arange(len(window_ids)) - np.searchsorted(
                window_ids, window_ids
            )
            columns = [
                batch["window"].take(window_ids),
                words.counts[window_ids],
                offsets,
                hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, ["window", "length", "offset", "shingle"])

    return (
        item_windows.select("window")
        .distinct()
        .mapInArrow(
            hash_shingles, "window string, length long, offset long, shingle long"
        )
        .withColumn(
            "shingle_size", F.least("length", F.lit(rule.shingle_words)).cast("int")
        )
    )


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, sizes: list[int]
) -> DataFrame:
    """Count corpus occurrences of each benchmark shingle. The result includes a few Bloom filter false positives."""
    bloom_filter = broadcast_filter(shingles, "shingle")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            for _, hashes, _ in _filter_shingles(
                TokenizedTexts(batch["text"], ALPHANUMERIC), bloom_filter, sizes
            ):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "n_uses"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, n_uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n_uses").alias("n_uses"))


def _select_prefix_shingles(
    shingles: DataFrame, shingle_counts: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that every match contains at least one."""
    n_shingles = F.col("length") - F.col("shingle_size") + 1
    n_required = F.greatest(
        F.ceil(F.round(n_shingles * rule.min_containment, 9)), F.lit(1)
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.zeroifnull("n_uses"), "shingle", "offset"
    )
    return (
        join_hot_keys(shingles, shingle_counts, ["shingle"], "left")
        .withColumns(
            {
                "n_shingles": n_shingles,
                "n_required": n_required,
                "rank": F.row_number().over(by_frequency),
            }
        )
        .where("rank <= n_shingles - n_required + 1")
        .drop("rank", "n_uses")
    )


def _filter_shingles(
    words: TokenizedTexts, bloom_filter: Broadcast, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the hashes and starting word indices of the shingles that pass the Bloom filter."""
    word_hashes = words.hashes()
    for size in sizes:
        hashes, starts = rolling_hashes(word_hashes, words.text_of, size)
        hit_indices = passing(bloom_filter.value, hashes)
        if len(hit_indices):
            yield size, hashes[hit_indices].view(np.int64), starts[hit_indices]


def _probe(
    prefixes: Broadcast,
    sizes: list[int],
    rule: OverlapRule,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a word count row per text, and a row per candidate prefix shingle with context for any window around it."""
    names = ["key", "n_words", "shingle", "position", "context_start", "context"]
    for batch in slice_batches(batches, SLICE_BYTES):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
        ]
        yield pa.record_batch([batch["key"], words.counts, *null_columns], names)
        for size, hashes, starts in _filter_shingles(words, prefixes, sizes):
            margin = rule.window_words - size if size == rule.shingle_words else 0
            text_ids = words.text_of[starts]
            text_starts = words.bounds[text_ids]
            low, high = np.maximum(starts - margin, text_starts), np.minimum(
                starts + size + margin, words.bounds[text_ids + 1]
            )
            contexts = [
                words.data[start:end].tobytes()
                for start, end in zip(words.starts[low], words.ends[high - 1])
            ]
            columns = [
                batch["key"].take(text_ids),
                words.counts[text_ids],
                hashes,
                starts - text_starts,
                low - text_starts,
            ]
            yield pa.record_batch(
                [*columns, pa.array(contexts, pa.binary()).view(pa.string())], names
            )


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep the candidate windows that fit in their document and have enough shingles matching at the same offsets."""
    start = F.col("start")
    length = F.col("length")
    n_words = F.col("n_words")
    candidate_words = F.slice(
        F.split("context", " +"),
        (start - F.col("context_start") + 1).cast("int"),
        length.cast("int"),
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.col("n_shingles").cast("int")),
        lambda position: F.slice("found", position, "shingle_size")
        == F.slice("expected", position, "shingle_size"),
    )
    # A generator expression prevents the optimizer from inlining the two splits into every shingle comparison.
    word_arrays = F.inline(
        F.array(
            F.struct(
                candidate_words.alias("found"), F.split("window", " ").alias("expected")
            )
        )
    )
    return (
        candidates.withColumn("start", F.col("position") - F.col("offset"))
        .where((length <= n_words) & start.between(0, n_words - length))
        .select("*", word_arrays)
        .where(F.size(matching_positions) >= F.col("n_required"))
        .select("key", "window", "start", "length")
    )


def _covered_length(spans: Column) -> Column:
    """Compute the length of the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        added_length = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["total"] + added_length).alias("total"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("total"), zero.alias("end")), merge_span
    )["total"]
