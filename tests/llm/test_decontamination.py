import math
import random
import re

import numpy as np
import pytest

from copydesk.llm.decontamination import (
    ITEM_WORD_PATTERN,
    OverlapRule,
    drop_contaminated,
    find_overlap,
)
from copydesk.llm.hash_filter import broadcast_filter, passing
from copydesk.llm.queries import benchmark_overlap
from copydesk.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, run_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(ITEM_WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_contamination(text, items, rule):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        window_size = min(len(item), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(words) - window_size + 1):
                doc_window, item_window = (
                    words[doc_start : doc_start + window_size],
                    item[item_start : item_start + window_size],
                )
                n_matches = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(rule.min_containment * len(offsets)):
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(window_words=6, shingle_words=2, min_containment=0.5)],
)
def test_overlap_matches_brute_force_on_small_vocabulary(spark, rule):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "É"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(n_words))
        for item_id, n_words in enumerate([0, 3, 4, 7, 12, 13, 14, 25], start=7)
    ]
    items += [
        (10, "nul"),
        (None, "and tabs"),
        (20, None),
        (21, "é"),
        (22, items[6][1]),
        (23, "a " * 15),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng.randrange(60)) for _ in range(20)],
        "a " * 40,
    ]
    for _, item in items[3:8]:
        texts += [
            item,
            item[3:],
            item[:-4],
            f"{generate_text(5)}{item}{generate_text(2)}{item}",
        ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, rule))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        find_overlap(
            create_documents(spark, texts),
            create_small_dataframe(spark, items, ITEM_SCHEMA),
            rule,
        ),
        expected,
    )


def test_contamination_threshold_is_five_percent_and_long_texts_are_fully_scanned(
    spark,
):
    passage = generate_prose(0, 13)
    rows = [
        (1, f"{generate_prose(1, 247)} {passage}"),
        (1, f"{generate_prose(1, 248)} {passage}"),
        (None, passage),
    ]
    rows += [(2, f"{generate_prose(2, 200_000)} {passage}"), (None, None)]
    documents = with_clashing_columns(
        create_small_dataframe(spark, rows * 2, DOCUMENT_SCHEMA)
    )
    benchmark = with_clashing_columns(
        create_small_dataframe(spark, [(5, passage.upper())] * 2, ITEM_SCHEMA)
    )
    assert_rows(
        find_overlap(documents, benchmark).drop("item_ids"),
        [
            (1, 260, 13, True),
            (1, 261, 13, False),
            (None, 13, 13, True),
            (2, 200_013, 13, False),
            (None, 0, 0, False),
        ],
    )
    expected = with_clashing_columns(
        create_small_dataframe(spark, [rows[1], *rows[3:]] * 2, DOCUMENT_SCHEMA)
    )
    assert_results_equal(drop_contaminated(documents, benchmark), expected)


def test_empty_benchmark_has_no_overlap(spark):
    assert_rows(
        find_overlap(
            create_documents(spark, ["some words"]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        ),
        [(0, 2, 0, [], False)],
    )


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(200_000).selectExpr("id", "xxhash64(id) AS hash")
    hash_filter = broadcast_filter(hashes.where("id < 60000"), "hash")
    matched_indices = passing(
        hash_filter.value, hashes.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert matched_indices[:60_000].tolist() == list(range(60_000))
    assert len(matched_indices) < 60_100


def test_benchmark_overlap_matches_reference_sql(spark, small_portal):
    assert_results_equal(
        benchmark_overlap(spark, small_portal),
        run_sql(small_portal, BENCHMARK_OVERLAP_SQL),
    )
