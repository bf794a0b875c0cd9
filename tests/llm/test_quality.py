import random
import re
from collections import Counter

from copydesk.llm.corpus import WORD_PATTERN, read_table
from copydesk.llm.quality import clean_lines
from copydesk.llm.queries import line_quality
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    get_query_plan,
    generate_prose,
    with_clashing_columns,
    words,
)

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINE_CASES = {
    "An ordinary sentence.": None,
    "She asked: “Why?” and left": None,
    "这是一个句子。后面没有空格": None,
    "No!": None,
    f"{generate_prose(1, 60)} The privacy policy is discussed at length.": None,
    "Home | News | Sport | Contact": "navigation",
    "Start > Products > Shoes.": "navigation",
    "« Back to top »": "navigation",
    "© 2024 Example. All Rights Reserved.": "boilerplate",
    "Please enable JavaScript.": "boilerplate",
    "a heading without an end": "punctuation",
    "see example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "word### word$$$ word.": "punctuation",
}


def compute_expected_base_metrics(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices(["a ", "a\n", "é# ", "\n"], k=rng.randrange(90)))
            for _ in range(80)
        ],
    ]
    # Cases: exactly 30% of words in repeated n-grams, just over 30%, n-grams shared by two texts, and a very long text.
    texts += [" ".join(words(1, 9) * 2 + words(2, n_other)) for n_other in (42, 41)]
    texts += [
        generate_prose(3, 20),
        generate_prose(3, 20),
        generate_prose(3, 19),
        "\n".join(words(4, 100_000)),
    ]
    expected = [
        (doc_id, *compute_expected_base_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        clean_lines(create_documents(spark, texts)).select(*BASE_METRIC_COLUMNS),
        expected,
    )


def test_lines_are_classified_by_first_failing_rule(spark):
    rows_by_id = collect_by_doc_id(clean_lines(create_documents(spark, LINE_CASES)))
    rules = ("navigation", "boilerplate", "punctuation")
    assert {
        row["text"]: next((r for r in rules if row[f"n_{r}_lines"]), None)
        for row in rows_by_id.values()
    } == LINE_CASES


def test_removes_failing_lines_and_rejects_documents_losing_more_than_half(spark):
    body = generate_prose(1, 30)
    texts = [
        f"Menu\n\n{body}\nThe end.\nThe end.",
        f"{body}\n{'x' * len(body)}",
        f"{body}\n{'x' * len(body)}x",
    ]
    rows_by_id = collect_by_doc_id(clean_lines(create_documents(spark, texts)))
    assert [rows_by_id[doc_id]["clean_text"] for doc_id in range(3)] == [
        f"{body}\nThe end.",
        body,
        body,
    ]
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(3)] == [True, True, False]
    assert rows_by_id[1]["loss"] == 0.5


def test_preserves_duplicate_rows_and_input_columns_without_shuffle(spark, capsys):
    rows = [(None, None), (1, generate_prose(1, 30))] * 2
    cleaned = clean_lines(
        with_clashing_columns(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    expected = [(None, "lines", "", 0.0, False), (1, "lines", rows[1][1], 0.0, True)]
    assert_rows(
        cleaned.select("doc_id", "lines", "clean_text", "loss", "kept"), expected * 2
    )
    assert "Exchange" not in get_query_plan(cleaned, capsys)


def test_filter_agrees_with_quality_labels(spark, medium_portal):
    labelled = line_quality(spark, medium_portal).join(
        read_table(spark, medium_portal, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(labelled.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
