"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

The rules are Spark expressions over the lines of one row, so cleaning is a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copydesk.llm.corpus import WORD_PATTERN, null_to_empty
from copydesk.llm.words import (
    NON_BLANK,
    TokenizedTexts,
    mix64,
    rolling_hashes,
    run_bounds,
    slice_bounds,
)
from copydesk.operators.joins import unique_column_name

SYMBOLS = "#*$%&|<>"
# Terminal punctuation with optional closing quotes. Scripts written without spaces need no trailing whitespace.
SENTENCE_END_PATTERN = r"""[.!?…؟।。！？](?:(?<=[。！？])|["'”’»)\]]*+(?:\s|$))"""
NOISE_PATTERN = rf"[{SYMBOLS}{{}}~^!?](?:(?<![!?])|(?<=[!?]{{2}})|(?=[!?]))"
MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Navigation labels that match a whole line, and phrases from legal and technical notices. Both are lowercase.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LineRules:
    max_noise_share: float = 0.1
    """Maximum fraction of a line's characters that are symbols or consecutive exclamation and question marks."""
    max_menu_item_chars: int = 30
    max_notice_chars: int = 300
    """Longer lines are treated as prose, even if they contain a boilerplate phrase."""
    max_loss: float = 0.5
    """Maximum fraction of characters that can be removed without rejecting the document."""

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes."""
        length = F.length(line)
        n_items = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1
        is_menu = n_items >= F.greatest(F.lit(3), length / self.max_menu_item_chars)
        is_nav_label = line.rlike(
            rf"(?i)^\P{{L}}*+(?:{'|'.join(NAVIGATION_LABELS)})\P{{L}}*+$"
        )
        is_boilerplate = (length <= self.max_notice_chars) & line.rlike(
            rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})"
        )
        is_noisy = (
            F.regexp_count(line, F.lit(NOISE_PATTERN)) > self.max_noise_share * length
        )
        return (
            F.when(is_menu | is_nav_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags to each document.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier one) and
      `n_repeat_words` (words in 8-grams that occur more than once) describe the original text.
    - `base_failed`: the text has fewer than 20 words, or over 30% of its words are in repeated 8-grams.
    - `clean_text` excludes blank lines, duplicate lines and lines that violate a rule. Violations are counted in
      `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines`.
    - `loss` is the fraction of characters in non-blank lines that were removed.
    - `kept`: the document passed the base checks and its `loss` is at most `max_loss`.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are evaluated independently, without
    truncation or deduplication, and only `text` is read. Existing columns with these names are overwritten. Empty input
    produces an empty result.
    """
    stats_col, lines_col, checked_col, valid_col = (
        unique_column_name(documents, name)
        for name in ("words", "lines", "judged", "passed")
    )
    text = null_to_empty("text")

    def check_line(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.broken_by(line).alias("rule"))

    def count_violations(rule: str) -> Column:
        return F.size(F.filter(checked_col, lambda line: line["rule"] == rule)).cast(
            "long"
        )

    def count_chars(col_name: str) -> Column:
        return F.length(F.array_join(col_name, ""))

    n_words = F.col(stats_col)["n_words"]
    n_repeat_words = F.col(stats_col)["n_repeat_words"]
    output_cols = {
        **{
            name: F.col(stats_col)[name]
            for name in ("n_words", "word_chars", "n_symbols")
        },
        "n_dup_lines": (F.size(lines_col) - F.size(checked_col)).cast("long"),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        "clean_text": F.array_join(valid_col, "\n"),
        **{
            f"n_{rule}_lines": count_violations(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        "loss": F.zeroifnull(
            1 - F.try_divide(count_chars(valid_col), count_chars(lines_col))
        ),
    }
    word_stats_udf = F.arrow_udf(
        _compute_word_stats,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
    )
    return (
        documents.withColumn(stats_col, word_stats_udf(text))
        .withColumn(
            lines_col,
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn(checked_col, F.transform(F.array_distinct(lines_col), check_line))
        .withColumn(
            valid_col, F.filter(checked_col, lambda line: line["rule"].isNull())["line"]
        )
        .withColumns(output_cols)
        .withColumn("kept", ~F.col("base_failed") & (F.col("loss") <= rules.max_loss))
        .drop(stats_col, lines_col, checked_col, valid_col)
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_slice_stats(texts[start:end])
            for start, end in slice_bounds(texts, SLICE_BYTES)
        ]
    )


def _compute_slice_stats(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, NON_BLANK)
    # Each whitespace character is a single byte.
    n_whitespace = pc.binary_length(texts).to_numpy() - np.bincount(
        words.text_of, words.ends - words.starts, len(texts)
    )
    stats = {
        "n_words": words.counts,
        "word_chars": (pc.utf8_length(texts).to_numpy() - n_whitespace).astype(
            np.int64
        ),
        "n_symbols": pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
        "n_repeat_words": np.bincount(
            words.text_of[_in_repeated_window(words)], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(list(stats.values()), list(stats))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a boolean mask of the words in n-grams whose 64-bit hash occurs more than once in the same text."""
    hashes, window_starts = rolling_hashes(words.hashes(), words.text_of, REPEAT_WINDOW)
    hashes += mix64(words.text_of[window_starts].view(np.uint64))
    order = np.argsort(hashes)
    run_lengths = np.diff(run_bounds(hashes[order]))
    repeated_starts = window_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
