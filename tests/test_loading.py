"""Verify that loads are idempotent, order-independent and safe to retry after an interruption."""

import pytest
from pyspark.sql import functions as F

from copydesk import Sources
from copydesk.analysis.edits import compact_versions
from copydesk.operators.scoring import article_scores, evaluate_articles
from copydesk.plans.current_articles import current_articles, upsert_edits
from copydesk.plans.delivery import (
    MalformedDayError,
    VisibleDaysTable,
    validate_delivery,
)
from copydesk.plans.incremental import IncrementalScores
from copydesk.queries.defaults import MONTHLY_SPAN
from copydesk.queries.loading_sql import UPSERT_CURRENT_ARTICLES_SQL
from copydesk.queries.scoring_sql import ARTICLE_SCORES_SQL
from copydesk.session import materialize, create_small_dataframe
from copydesk.sources import files
from copydesk.sources.schemas import SCHEMAS
from tests.compare import (
    assert_rows,
    assert_results_equal,
    read_parquet_contents,
    collect_sorted_rows,
    run_sql,
    corrupt_parquet_files,
)
from tests.portals import day, shown, version, write_portal


@pytest.fixture
def messy(spark, messy_portal):
    return Sources.from_folder(spark, messy_portal)


@pytest.fixture
def log_rows(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, SCHEMAS["article_visibility"]
    )


@pytest.fixture
def edits(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, SCHEMAS["article_versions"]
    )


def test_strict_load_rejects_malformed_date_without_writing(spark, messy, store):
    with pytest.raises(MalformedDayError):
        validate_delivery(messy.visibility_delivery, messy.dim_day, store, strict=True)
    assert not files.exists(spark, store.root)


def test_strict_load_quarantines_missing_date_without_failing(messy, store):
    delivery_df = messy.visibility_delivery.where(
        "day_text IS NULL OR day_text = '' OR day_text LIKE '2025-01-%'"
    )
    accepted_df, quarantined_df = validate_delivery(
        delivery_df, messy.dim_day, store, strict=True
    )
    assert set(collect_sorted_rows(accepted_df, "status")) == {("accepted",)}
    assert ("no_day",) in collect_sorted_rows(quarantined_df, "status")


def test_merge_inserts_only_new_keys_and_completes_partial_load(store, log_rows):
    table = VisibleDaysTable(store)
    table.insert_absent(
        log_rows(
            shown(1, "2025-01-01"), shown(1, "2025-01-02"), shown(None, "2025-01-02")
        )
    )
    initial_files = read_parquet_contents(store.root)
    delivery_df = log_rows(
        *[shown(1, "2025-01-02"), shown(2, "2025-01-02"), shown(2, "2025-01-03")] * 2
    )
    table.insert_absent(delivery_df.where("day_date = '2025-01-03'"))
    table.insert_absent(delivery_df)
    merged_files = read_parquet_contents(store.root)
    table.insert_absent(delivery_df)

    assert_rows(
        table.read().select("article_id", F.day("day_date")),
        [(1, 1), (1, 2), (2, 2), (2, 3)],
    )
    assert read_parquet_contents(store.root) == merged_files
    assert initial_files.items() <= merged_files.items()
    assert {
        path.parent.name[-2:] for path in merged_files.keys() - initial_files.keys()
    } == {"02", "03"}


def test_merge_ignores_task_output_from_killed_job(store, log_rows):
    table = VisibleDaysTable(store)
    delivery_df = log_rows(shown(1, "2025-01-01"))
    # Spark stages task output under _temporary until the job commits.
    staging_path = f"{store.path(table.NAME)}/_temporary/0/task_202501020300_0001_m_000000/day_date=2025-01-01"
    delivery_df.select("article_id").write.parquet(staging_path)
    table.insert_absent(delivery_df)
    assert_rows(table.read(), [(1, day("2025-01-01"))])


def test_upserts_are_independent_of_batching_and_order(messy_portal, messy, store):
    for batch in (2, 0, 2, 1, 0):
        upsert_edits(
            store,
            messy.article_versions.where(
                F.pmod(F.hash("title", "loaded_at"), 3) == batch
            ),
        )
    assert_results_equal(
        current_articles(store).read(),
        run_sql(messy_portal, UPSERT_CURRENT_ARTICLES_SQL),
    )


def test_incremental_load_rescores_only_affected_duplicate_groups_and_is_idempotent(
    spark, tmp_path, store, edits, log_rows
):
    tables = {
        "articles": [
            (1, "Ann", "Story 1"),
            (2, "Ann", "Story 1"),
            (3, "Ann", "Story 3"),
            (4, "Ann", "Story 4"),
        ],
        "article_types": [(1, 0), (3, 0), (4, 0)],
    }
    sources = Sources.from_folder(spark, write_portal(tmp_path / "portal", tables))
    IncrementalScores(sources, store, MONTHLY_SPAN).apply(
        "first",
        edits(*[version(article_id, "2024-10-01") for article_id in (1, 3, 4)]),
        log_rows(shown(1, "2025-01-09"), shown(3, "2025-01-09")),
    )

    # Adding an author bio makes rescoring detectable: any rescored article gains a point for it.
    sources_with_bio = sources.with_tables(
        authors=create_small_dataframe(spark, [(1, 1)], SCHEMAS["authors"])
    )
    scores = IncrementalScores(sources_with_bio, store, MONTHLY_SPAN)
    assert collect_sorted_rows(
        scores.read(), "article_id", "article_completeness_score"
    ) == [(1, 3), (3, 3)]
    for _ in range(2):
        assert scores.apply(
            "second", edits(), log_rows(shown(2, "2025-01-09"), shown(4, "2025-01-20"))
        ) == {202501}
        assert collect_sorted_rows(
            scores.read(), "article_id", "article_completeness_score"
        ) == [(1, 3), (3, 3), (4, 4)]
        for table in scores.tables():
            table.compact()
        for folder in store.superseded_folders():
            corrupt_parquet_files(folder)
    assert not scores.apply("third", edits(), log_rows(shown(1, "2099-12-31")))

    # Articles 1 and 3 are scored as of January 9, so earlier visibility events and later edits do not affect them.
    earlier_visibility_df = log_rows(shown(2, "2025-01-02"), shown(3, "2025-01-02"))
    assert not IncrementalScores(sources, store, MONTHLY_SPAN).apply(
        "fourth", edits(version(1, "2025-01-10")), earlier_visibility_df
    )
    assert collect_sorted_rows(
        scores.read(), "article_id", "article_completeness_score"
    ) == [(1, 3), (3, 3), (4, 4)]


def test_incremental_load_reads_only_affected_partitions(
    spark, tmp_path, store, edits, log_rows
):
    tables = {"articles": [(1, "Ann", "Story 1")], "article_types": [(1, 0)]}
    scores = IncrementalScores(
        Sources.from_folder(spark, write_portal(tmp_path / "portal", tables)),
        store,
        MONTHLY_SPAN,
    )
    monthly_visibility = [
        shown(1, f"{month}-15")
        for month in ("2024-11", "2024-12", "2025-01", "2025-02")
    ]
    scores.apply(
        "first", edits(version(1, "2024-10-01")), log_rows(*monthly_visibility)
    )

    def corrupt_partition(period_id):
        for folder in tmp_path.glob(f"store/*/*/*={period_id}"):
            corrupt_parquet_files(folder)

    corrupt_partition(202411)
    assert scores.apply(
        "edit", edits(version(1, "2024-12-20", prominence=5)), log_rows()
    ) == {202501, 202502}
    corrupt_partition(202412)
    corrupt_partition(202502)
    assert scores.apply("sighting", edits(), log_rows(shown(1, "2025-01-15"))) == {
        202501
    }
    # The title, format and featured criteria pass. The article is logged twice that day, so it counts as a duplicate.
    assert_rows(scores.read({202501}), [(202501, 1, 0, 3)])


def test_compaction_preserves_scores_and_keeps_earliest_loaded_rows(
    messy_portal, messy
):
    versions_df = messy.article_versions
    compacted_df = materialize(compact_versions(versions_df))
    scores_df = article_scores(
        evaluate_articles(
            messy.with_tables(article_versions=compacted_df), MONTHLY_SPAN
        )
    )
    assert_results_equal(scores_df, run_sql(messy_portal, ARTICLE_SCORES_SQL))

    earliest_loaded_df = versions_df.groupBy(*versions_df.columns[:-1]).agg(
        F.min("loaded_at")
    )
    assert set(collect_sorted_rows(compacted_df)) < set(
        collect_sorted_rows(earliest_loaded_df)
    )
