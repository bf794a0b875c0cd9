import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from copydesk.llm import near_duplicates
from copydesk.llm.decontamination import ITEM_WORD_PATTERN
from copydesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_clusters,
)
from copydesk.llm.weighted_minhash import draw_samples
from copydesk.llm.words import mix64
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_clashing_columns,
    words,
)


def brute_force_classes(texts):
    shingle_counts = {}
    for text in {text or "" for text in texts}:
        tokens = re.findall(ITEM_WORD_PATTERN, text.encode().lower().decode())
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freq = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log(len(shingle_counts) / n) / math.log(len(shingle_counts))
        for shingle, n in doc_freq.items()
    }
    vectors = {
        text: Counter({s: (1 + math.log(n)) * idf[s] for s, n in term_freq.items()})
        for text, term_freq in shingle_counts.items()
    }

    clusters = {text: {text} for text in vectors}
    for (text_a, vector_a), (text_b, vector_b) in combinations(vectors.items(), 2):
        if (
            not vector_a.keys().isdisjoint(vector_b)
            and (vector_a & vector_b).total() >= 0.8 * (vector_a | vector_b).total()
        ):
            merged = clusters[text_a] | clusters[text_b]
            clusters |= dict.fromkeys(merged, merged)
    members = [
        [n for n, other in enumerate(texts) if (other or "") in clusters[text or ""]]
        for text in texts
    ]
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for doc_id, ids in enumerate(members)
    ]


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.getrandbits(40)}"
    return edited


@pytest.mark.parametrize(
    "other_weights",
    [[1, 2, 3, 4], [4, 3, 2, 1], [2, 4, 6, 8], [1, 2, 3, 0.01], [1.1, 2, 3.5, 4]],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(other_weights):
    weights = np.array([[1, 2, 3, 4], other_weights], np.float32)
    shingles = mix64(np.tile(np.arange(1, 5, dtype=np.uint64), 2))
    signature_a, signature_b = draw_samples(
        shingles, weights.ravel(), np.array([0, 4, 8]), 4_000
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


# With one sample per band, most bucket members are dissimilar to the pivot, so pivot comparisons alone would miss their edges.
@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(n_bands=8, band_samples=1)]
)
def test_clusters_match_brute_force(spark, likeness):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "Short one",
        "SHORT, one!",
        "short two",
        "la " * 40,
        "la " * 50,
    ]
    for seed in range(8):
        texts += [
            " ".join(apply_random_edits(words(seed, 120), rng.randrange(5), rng))
            for _ in range(8)
        ]
    chain = words(20, 150)
    for _ in range(12):
        chain = apply_random_edits(chain, 2, rng)
        texts.append(" ".join(chain))
    template = words(21, 150)
    texts += [
        " ".join(template),
        *[
            " ".join(apply_random_edits(template + words(30 + n // 2, 60), 1, rng))
            for n in range(20)
        ],
    ]
    texts += [generate_prose(seed, 3_000) for seed in range(50, 70)]
    rng.shuffle(texts)
    assert_rows(
        find_clusters(create_documents(spark, texts), likeness),
        brute_force_classes(texts),
    )


def test_large_clusters_need_few_comparisons_per_text(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("text_id", "other_id").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rng = random.Random(11)
    texts = [
        *[" ".join(apply_random_edits(words(1, 200), 1, rng)) for _ in range(1500)],
        *[generate_prose(2, 200)] * 1500,
    ]
    assert set(
        collect_sorted_rows(
            find_clusters(create_documents(spark, texts)), "class_id", "class_size"
        )
    ) == {(0, 1500), (1500, 1500)}
    assert sum(pair_counts) < 6 * 1500


def test_deduplication_keeps_one_full_row_for_duplicates_null_ids_and_long_texts(spark):
    long_doc_words = words(1, 100_000)
    rows = [
        (1, " ".join(long_doc_words)),
        (3, None),
        (None, "only without an id"),
        (4, "both"),
        (4, "another under that id"),
    ]
    duplicate_rows = [
        (2, " ".join(apply_random_edits(long_doc_words, 100, random.Random(1)))),
        (5, ""),
        (None, "both"),
    ]
    rows.append((6, " ".join(long_doc_words[:60_000] + words(2, 40_000))))
    documents, expected = (
        with_clashing_columns(create_small_dataframe(spark, r, DOCUMENT_SCHEMA))
        for r in (rows * 2 + duplicate_rows, rows)
    )
    assert_results_equal(drop_near_duplicates(documents), expected)
