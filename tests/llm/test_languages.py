import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from copydesk.llm.corpus import read_table
from copydesk.llm.languages import (
    LanguageFilters,
    drop_unidentified,
    fit_filters,
    identify_languages,
)
from copydesk.llm.queries import language_predictions
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    get_query_plan,
    generate_prose,
    with_clashing_columns,
    words,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
VOCABULARIES = {
    "latin": words(1, 150),
    "other": words(2, 150),
    "greek": words(3, 150, "αβγδεζηθικλμ"),
}


def generate_text(language, seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=n_words))


@pytest.fixture(scope="module")
def filters(spark):
    languages = ["latin"] * 12 + ["other", "greek"] * 10
    rows = [
        (doc_id, generate_text(language, doc_id, 300), language)
        for doc_id, language in enumerate(languages)
    ]
    rows += [
        (None, generate_text("other", 0, 100), "latin"),
        (90, None, "textless"),
        (91, "unlabelled", None),
    ]
    return fit_filters(
        with_clashing_columns(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
    )


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, filters):
    labels_by_text = {
        generate_text(language, 99, n_words): language
        for language in VOCABULARIES
        for n_words in (3, 50)
    }
    labels_by_text[generate_text("greek", 98, 9).upper()] = "greek"
    labels_by_text[
        f"{generate_text('latin', 1, 80_000)} {generate_text('other', 2, 120_000)}"
    ] = "other"
    assert_rows(
        identify_languages(create_documents(spark, labels_by_text), filters).select(
            "text", "lang_pred"
        ),
        list(labels_by_text.items()),
    )


def test_handles_edge_case_texts_and_ties(spark, filters):
    predictions = collect_by_doc_id(
        identify_languages(
            create_documents(spark, [*EDGE_CASE_TEXTS, "123 … 😀 ½", "ж"]), filters
        )
    )
    assert [
        doc_id for doc_id, row in predictions.items() if row["lang_pred"] == "und"
    ] == [0, 1, 2, 3, 4, len(EDGE_CASE_TEXTS)]
    assert all(
        0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions.values()
    )
    assert (
        predictions[len(EDGE_CASE_TEXTS) + 1]["lang_pred"],
        predictions[len(EDGE_CASE_TEXTS) + 1]["score"],
    ) == ("latin", 0)


def test_false_positives_do_not_inflate_saturated_filter_score(spark, filters):
    noise = (np.random.default_rng(0).random(filters.cells.shape) < 0.9).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(filters.languages, filters.cells | noise)
    assert saturated_filters.false_positive_rates()[0] == pytest.approx(0.729, abs=0.01)
    text = f"{generate_text('greek', 5, 500)} {generate_prose(6, 500, 'абвгдежзиклмн')}"
    (prediction,) = identify_languages(
        create_documents(spark, [text]), saturated_filters
    ).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "greek",
        pytest.approx(0.5, abs=0.05),
    )


def test_supports_more_languages_than_bits_per_mask_word(spark):
    rows = [(i, chr(0x4E00 + i) * 6, f"l{i}") for i in range(70)]
    labelled = create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    assert (
        identify_languages(labelled, fit_filters(labelled))
        .where("lang = lang_pred")
        .count()
        == 70
    )


def test_drop_unidentified_preserves_identified_rows_without_shuffle(
    spark, filters, capsys
):
    documents = with_clashing_columns(
        create_documents(
            spark,
            [
                generate_text("other", 1, 30),
                generate_prose(1, 30, "абвгд"),
                "1 2 3",
                None,
            ],
        )
    )
    identified = drop_unidentified(documents.union(documents), filters)
    assert_results_equal(identified, documents.union(documents).where("doc_id = 0"))
    assert "Exchange" not in get_query_plan(identified, capsys)


def test_without_labels_predicts_undetermined_and_drops_only_letterless_texts(spark):
    unlabelled = create_small_dataframe(
        spark, [(1, "text", None), (2, "1 2 3", None)], LABELLED_SCHEMA
    )
    assert (
        collect_sorted_rows(
            identify_languages(unlabelled, fit_filters(unlabelled)),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(
        drop_unidentified(unlabelled, fit_filters(unlabelled)), "doc_id"
    ) == [(1,)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_portal, tmp_path
):
    documents = read_table(spark, medium_portal, "documents")
    labels = dict(collect_sorted_rows(documents, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    documents.withColumn("lang", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = collect_by_doc_id(language_predictions(spark, str(tmp_path)))
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == set(
        held_out_ids
    )
    assert {row["lang_pred"] for row in predictions.values()} == set(labels.values())
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
