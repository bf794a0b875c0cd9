from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from copydesk.llm import queries
from copydesk.llm.corpus import read_table
from copydesk.session import run_concurrently, create_small_dataframe
from copydesk.sources.scratch import stored
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.llm.corpora import generate_prose, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcde"


def write_tables(spark, folder, documents, benchmark_items):
    documents.write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    create_small_dataframe(
        spark, [], "page_id long, url string, html string"
    ).write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (doc_id, generate_prose(doc_id, 200, LETTERS), "xx", "ab"[doc_id % 2], None)
        for doc_id in range(40)
    ]
    clean += [
        (None, generate_prose(40, 200, LETTERS), None, None, None),
        (41, generate_prose(41, 20_000, LETTERS), None, "b", 1),
    ]
    unknown_language = [
        (50, None, "xx", "a", 0),
        (51, "", None, "a", 0),
        (52, generate_prose(52, 50, "абвгд"), None, "a", 0),
    ]
    duplicates = [
        clean[0],
        (60, *clean[1][1:]),
        (61, f"{clean[2][1]} abc", "xx", "b", 0),
    ]
    contaminated = [
        (
            70,
            f"{generate_prose(70, 100, LETTERS)} {generate_prose(71, 20, LETTERS)}",
            "xx",
            "a",
            0,
        )
    ]
    documents = with_clashing_columns(
        create_small_dataframe(
            spark, clean + unknown_language + duplicates + contaminated, SCHEMA
        )
    )
    folder = write_tables(
        spark, tmp_path, documents, [(1, generate_prose(71, 20, LETTERS)), (None, None)]
    )

    outputs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1], folder)))
    *filtered, mixed, sharded = outputs[1:]
    for output, expected_rows in zip(
        filtered,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert_results_equal(
            output,
            with_clashing_columns(create_small_dataframe(spark, expected_rows, SCHEMA)),
        )

    assert mixed.columns == documents.columns
    assert set(collect_sorted_rows(mixed)) < set(collect_sorted_rows(filtered[-1]))
    assert set(
        Counter(collect_sorted_rows(mixed.where("source = 'a'"), "doc_id")).values()
    ) == {3}
    assert_results_equal(sharded.drop("shard", "slot"), mixed.drop("shard", "slot"))
    shard_sizes = Counter(collect_sorted_rows(sharded, "shard"))
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_results_equal(corpus_pipeline.run(spark, folder), sharded)


def test_every_shard_preserves_curriculum_order(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    documents = create_small_dataframe(
        spark,
        [(n, generate_prose(n, 5), "xx", "abc"[n % 3], None) for n in range(600)],
        SCHEMA,
    )
    corpus_pipeline.mix_sources(spark, documents, "").write.parquet(f"{tmp_path}/mixed")
    files = sorted(tmp_path.glob("mixed/*.parquet"))
    curriculum = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and len(set(curriculum)) < len(curriculum)

    sharded = corpus_pipeline.deal_into_shards(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    assignments = sorted(collect_sorted_rows(sharded, "shard", "slot", "doc_id"))
    assert len(assignments) == len(curriculum)
    remaining_by_shard = [iter(curriculum) for _ in range(16)]
    assert all(doc_id in remaining_by_shard[shard] for shard, _, doc_id in assignments)


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_handles_empty_and_all_null_tables(spark, tmp_path, rows):
    folder = write_tables(
        spark, tmp_path, create_small_dataframe(spark, rows, SCHEMA), []
    )
    per_document_queries = [
        queries.token_counts,
        queries.benchmark_overlap,
        queries.line_quality,
        queries.curriculum_mix,
        queries.language_predictions,
        queries.shard_assignments,
        queries.near_duplicate_classes,
    ]
    all_queries = [
        *per_document_queries,
        queries.archive_round_trip,
        corpus_pipeline.run,
    ]
    counts = run_concurrently(
        spark,
        *[
            lambda query=query: len(query(spark, folder).collect())
            for query in all_queries
        ],
    )
    assert counts == [len(rows)] * len(per_document_queries) + [0, 0]
