"""Per-document token counts, computed without materializing token ids.

Each distinct pre-token in the corpus is tokenized once. A document's token count is the sum of frequency times piece
count over its pre-tokens. The most frequent pre-tokens would be hot keys in that join, so they are broadcast and joined
map-side; the rest use a shuffle join. The broadcast size affects performance only, never the result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copydesk.llm.corpus import select_key_and_text
from copydesk.llm.vocabularies import Vocabulary, vocabulary_loader
from copydesk.llm.words import slice_batches
from copydesk.sources.scratch import ScratchTables, stored

SLICE_BYTES = 4 << 20
MAX_BROADCAST_BYTES_EACH = 48
PARTIAL_COUNTS_SCHEMA = "n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: long>>"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_broadcast: int = 1 << 18
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document, excluding BOS and EOS tokens.

    `tokenizer_path` is a SentencePiece `.model` or a `tokenizers` `.json` file on the driver. At most `max_broadcast`
    pre-tokens, each up to `MAX_BROADCAST_BYTES_EACH` bytes long, are broadcast.

    Null text is treated as empty and has zero tokens, and texts are never truncated. Rows are deduplicated on `doc_id`
    and `text`, with a null id treated like any other. Other columns are ignored. Empty input gives an empty result.
    """
    load = vocabulary_loader(tokenizer_path)
    texts = select_key_and_text(documents)
    with ScratchTables(documents.sparkSession) as scratch:
        piece_counts = scratch.stored(_pieces_per_pre_token(texts, load))
        join_common = partial(
            _join_common, load, _broadcast_most_frequent(piece_counts, max_broadcast)
        )
        schema = f"{texts.select('key').schema.toDDL()}, {PARTIAL_COUNTS_SCHEMA}"
        # The row id is a smaller join key than the document key and, once materialized, is stable across task retries.
        row_id = F.monotonically_increasing_id()
        partial_counts = stored(
            texts.mapInArrow(join_common, schema).withColumn("row", row_id)
        )
        rare_counts = stored(
            partial_counts.select("row", F.inline("rare"))
            .join(piece_counts, "pre_token")
            .groupBy("row")
            .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_rare"))
        )
    n_tokens = F.col("n_common") + F.zeroifnull("n_rare")
    token_counts = partial_counts.join(rare_counts, "row", "left").select(
        "key", "n_bytes", n_tokens.alias("n_tokens")
    )
    return token_counts.distinct().select("key.doc_id", "n_bytes", "n_tokens")


def _pieces_per_pre_token(
    texts: DataFrame, load: Callable[[], Vocabulary]
) -> DataFrame:
    return (
        texts.select("text")
        .mapInArrow(partial(_count_pre_tokens, load), "pre_token string, n_uses long")
        .groupBy("pre_token")
        .agg(F.sum("n_uses").alias("n_uses"))
        .mapInArrow(
            partial(_count_pieces, load), "pre_token string, n_uses long, n_pieces long"
        )
    )


def _broadcast_most_frequent(piece_counts: DataFrame, max_rows: int) -> Broadcast:
    """Broadcast the most frequent short pre-tokens, taking as many whole log-frequency bins as fit in `max_rows`."""
    frequency_bin = F.floor(4 * F.log2("n_uses")).alias("level")
    candidates = piece_counts.where(
        F.octet_length("pre_token") <= MAX_BROADCAST_BYTES_EACH
    )
    n_rows = 0
    # Safe to collect: 64-bit counts fall into fewer than 256 bins.
    for bin_index, bin_size in sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_rows += bin_size
        if n_rows > max_rows:
            candidates = candidates.where(frequency_bin > bin_index)
            break
    return piece_counts.sparkSession.sparkContext.broadcast(
        candidates.select("pre_token", "n_pieces").toArrow().combine_chunks()
    )


def _count_pre_tokens(
    load: Callable[[], Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = load()
    for batch in slice_batches(batches, SLICE_BYTES):
        pre_tokens, frequencies = pc.value_counts(
            vocabulary.pre_tokens(batch["text"]).flatten()
        ).flatten()
        yield pa.record_batch(
            {"pre_token": pre_tokens.cast(pa.string()), "n_uses": frequencies}
        )


def _count_pieces(
    load: Callable[[], Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = load()
    for batch in slice_batches(batches, SLICE_BYTES, "pre_token"):
        n_pieces = vocabulary.count_pieces(batch["pre_token"].to_pylist())
        yield batch.append_column("n_pieces", pa.array(n_pieces, pa.int64()))


def _join_common(
    load: Callable[[], Vocabulary], common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each text's tokens from broadcast pre-tokens, and emit `rare` pre-token frequencies for the shuffle join."""
    vocabulary = load()
    for batch in slice_batches(batches, SLICE_BYTES):
        pre_token_lists = vocabulary.pre_tokens(batch["text"])
        encoded = pre_token_lists.flatten().cast(pa.string()).dictionary_encode()
        pairs = (
            pre_token_lists.value_parent_indices().to_numpy() << 32
        ) | encoded.indices.to_numpy()
        pairs, frequencies = np.unique(pairs, return_counts=True)
        text_indices = pairs >> 32
        codes = pairs & 0xFFFFFFFF

        pieces_by_code = common.value["n_pieces"].take(
            pc.index_in(encoded.dictionary, common.value["pre_token"])
        )
        n_pieces = pieces_by_code.fill_null(-1).to_numpy()[codes]
        rare_indices = np.flatnonzero(n_pieces < 0)
        rare_batch = pa.record_batch(
            {
                "pre_token": encoded.dictionary.take(codes[rare_indices]),
                "frequency": frequencies[rare_indices],
            }
        )
        rare_bounds = np.searchsorted(
            text_indices[rare_indices], np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_common": np.bincount(
                    text_indices, frequencies * np.maximum(n_pieces, 0), len(batch)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds, rare_batch.to_struct_array()
                ),
            }
        )
