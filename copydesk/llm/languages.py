"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share hash functions and are interleaved, with one
bit per language in every cell, so the AND of an n-gram's cells is a bitmask of the languages that contain it. Each
text's hits are counted per language and corrected for the false positive rate implied by the filter's fill ratio, and
the highest-scoring language is selected. Prediction takes one pass over the texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copydesk.llm.corpus import null_to_empty, uniform_hash
from copydesk.llm.words import (
    ALPHABETIC,
    TokenizedTexts,
    sizes_to_bounds,
    slice_batches,
    mix64,
    bounds_to_group_ids,
    rolling_hashes,
    slice_bounds,
)
from copydesk.operators.joins import unique_column_name
from copydesk.session import create_small_dataframe
from copydesk.sources.scratch import stored

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
NGRAM_SIZES = (2, 3, 4, 5)
MAX_LANGUAGES = 256
# An n-gram's cell indices are three bit fields of its hash. The filters use 2 MiB per eight languages.
CELL_BITS, N_PROBES = 21, 3
# This minimum frequency caps each language at 250,000 n-grams, keeping its false positive rate below 3%.
MIN_RATE = 4e-6
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    """Languages in descending order of labelled row count."""
    cells: np.ndarray
    """Bit `i % 8` of `cells[i // 8]` is the filter of language `i`."""

    def false_positive_rates(self) -> np.ndarray:
        fill_ratios = [
            np.mean(_get_language_bit(self.cells, index))
            for index in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** N_PROBES


def fit_filters(
    labelled: DataFrame, sample_rows: int = 5_000, min_affinity: float = 0.25
) -> LanguageFilters:
    """Fit the filters on `text` and `lang`, ignoring rows where either is null.

    Each language is trained on a deterministic sample, hashed by `doc_id` and text, with an expected size of
    `sample_rows`, or on all its rows if it has fewer. An n-gram is kept if its relative frequency is at least
    `min_affinity` times the highest in any language, so quotations and mislabelled rows do not pollute the filter.
    """
    valid_rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    valid_rows = valid_rows.select(
        "doc_id", null_to_empty("lang"), null_to_empty("text")
    )
    language_counts = (
        valid_rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    language_rows = [
        (language, index, n_rows)
        for index, (language, n_rows) in enumerate(language_counts)
    ]
    languages = create_small_dataframe(
        labelled.sparkSession, language_rows, "lang string, language int, n_rows long"
    )

    ngram_counts = stored(
        valid_rows.join(F.broadcast(languages), "lang")
        .where(uniform_hash("doc_id", "text") * F.col("n_rows") < sample_rows)
        .select("language", "text")
        .mapInArrow(_count_ngrams, "language int, ngram long, n_uses long")
        .groupBy("language", "ngram")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("n_uses").alias("n_all"))
    typical_ngrams = (
        ngram_counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("n_uses") / F.col("n_all"))
        .where(F.col("rate") >= MIN_RATE)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("ngram")))
        .where(F.col("rate") >= min_affinity * F.col("top_rate"))
    )
    return LanguageFilters(
        [language for language, _ in language_counts],
        _build_filter_cells(typical_ngrams, len(language_counts)),
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, that language's n-gram hit rate over the full text, corrected for false positives.

    Only `text` is read. Text that is null or has no letters gets `und` with score 0, as does all text if no languages
    were fitted. Ties go to the language with more labelled rows. Rows are scored independently, regardless of length
    or duplicates. Existing output columns are overwritten and all others are kept. Empty input gives an empty result.
    """
    prediction_column = unique_column_name(documents, "verdict")
    scored = documents.withColumn(
        prediction_column, _predict_language(documents.sparkSession, filters)
    )
    return scored.withColumns(
        {name: F.col(prediction_column)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_column)


def drop_unidentified(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep, unchanged, the rows that `identify_languages` scores above `min_score`, which excludes `und`.

    If no languages were fitted, texts cannot be scored and only rows without letters are dropped.
    """
    if not filters.languages:
        return documents.where(null_to_empty("text").rlike(LETTER_PATTERN))
    return documents.where(
        _predict_language(documents.sparkSession, filters)["score"] > min_score
    )


def _build_filter_cells(typical_ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Build the bit-sliced filter array, collecting at most one row per cell for each group of 64 languages."""
    cell_indices = [
        F.shiftright("ngram", probe * CELL_BITS).bitwiseAND((1 << CELL_BITS) - 1)
        for probe in range(N_PROBES)
    ]
    nonzero_cells = (
        typical_ngrams.select(
            "language", F.explode(F.array(*cell_indices)).alias("cell")
        )
        .groupBy("cell", F.expr("language DIV 64"))
        .agg(F.bit_or(F.expr("shiftleft(1L, language % 64)")))
        .toArrow()
    )
    masks = np.zeros((1 << CELL_BITS, n_languages // 64 + 1), "<i8")
    masks[nonzero_cells[0].to_numpy(), nonzero_cells[1].to_numpy()] = nonzero_cells[
        2
    ].to_numpy()
    return masks.view(np.uint8).T[: (n_languages + 7) // 8].copy()


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    if not filters.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_cells = spark.sparkContext.broadcast(filters.cells)
    languages = filters.languages
    false_positive_rates = filters.false_positive_rates()[:, None]

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [texts[start:end] for start, end in slice_bounds(texts, SLICE_BYTES)]
        hit_rates = np.hstack(
            [
                _ngram_hit_rates(chunk, broadcast_cells.value, len(languages))
                for chunk in chunks
            ]
        )
        corrected_rates = np.clip(
            (hit_rates - false_positive_rates) / (1 - false_positive_rates), 0, 1
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        best_language = pc.if_else(
            has_letter,
            pa.array(languages).take(corrected_rates.argmax(axis=0)),
            UNDETERMINED,
        )
        score = pc.if_else(has_letter, corrected_rates.max(axis=0), 0.0)
        return pa.StructArray.from_arrays(
            [best_language, score], ["lang_pred", "score"]
        )

    return predict(null_to_empty("text"))


def _ngram_hit_rates(
    texts: pa.Array, cells: np.ndarray, n_languages: int
) -> np.ndarray:
    """Compute the fraction of each text's n-grams in each language's filter. Each distinct word is looked up once."""
    words = TokenizedTexts(texts, ALPHABETIC)
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    ngrams, word_ids = _hash_ngrams(encoded.dictionary)
    probes = [
        cells.take((ngrams >> probe * CELL_BITS) & ((1 << CELL_BITS) - 1), axis=1)
        for probe in range(N_PROBES)
    ]
    masks = np.bitwise_and.reduce(probes)

    def count_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            words.text_of,
            np.bincount(word_ids, weights, len(encoded.dictionary))[codes],
            len(texts),
        )

    return np.array(
        [
            count_per_text(_get_language_bit(masks, index))
            for index in range(n_languages)
        ]
    ) / np.maximum(count_per_text(None), 1)


def _get_language_bit(masks: np.ndarray, language_index: int) -> np.ndarray:
    return (masks[language_index // 8] >> (language_index % 8)) & 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            distinct_words, word_counts = pc.value_counts(
                TokenizedTexts(texts, ALPHABETIC).strings()
            ).flatten()
            ngrams, word_ids = _hash_ngrams(distinct_words)
            ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(
                inverse_indices, word_counts.to_numpy()[word_ids]
            ).astype(np.int64)
            yield pa.record_batch(
                [pa.repeat(language, len(ngrams)), ngrams, totals],
                ["language", "ngram", "n_uses"],
            )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every n-gram of each word's lowercased letters, space-padded at both ends."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )
    lengths = pc.utf8_length(letters).to_numpy()
    padded = "".join(
        [f" {word} " for word in letters.to_numpy(zero_copy_only=False) if word]
    )
    char_hashes = mix64(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    word_ids = bounds_to_group_ids(sizes_to_bounds(lengths + 2 * (lengths > 0)))
    hashes, starts = zip(
        *[rolling_hashes(char_hashes, word_ids, size) for size in NGRAM_SIZES]
    )
    return np.concatenate(hashes).view(np.int64), word_ids[np.concatenate(starts)]
