"""Test that streaming output is independent of micro-batch boundaries, arrival order, restarts and replays."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from copydesk.queries import streams_sql
from copydesk.queries.defaults import WEEKLY_SPAN
from copydesk.streaming.categories import CategoryFlags
from copydesk.streaming.edits import (
    CriteriaRegressions,
    EditExposure,
    LiveStatus,
    VersionFactsJob,
)
from copydesk.streaming.runner import StreamingSources
from copydesk.streaming.scores import LiveScores
from copydesk.streaming.visibility import (
    DuplicateAlerts,
    LastVisibleDays,
    LoadMonitor,
    VisibilityIngest,
)
from tests.compare import (
    assert_rows,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    corrupt_parquet_files,
)
from tests.portals import (
    add_source_file,
    day,
    generate_messy_tables,
    parse_timestamp,
    shown,
    version,
    write_portal,
)

LOG = "article_visibility"
HISTORY = "article_versions"
JOBS = {
    "load_monitor": (LoadMonitor, [LOG]),
    "visibility_ingest": (VisibilityIngest, [LOG]),
    "last_visible_day": (LastVisibleDays, [LOG]),
    "duplicate_alerts": (DuplicateAlerts, [LOG]),
    "measured_versions": (VersionFactsJob, [HISTORY]),
    "live_status": (LiveStatus, [HISTORY]),
    "criteria_regressions": (CriteriaRegressions, [HISTORY]),
    "category_flags": (CategoryFlags, ["title_entities", "tag_entities"]),
    "edit_exposure": (EditExposure, [HISTORY, LOG]),
    "weekly_scores": (partial(LiveScores, span=WEEKLY_SPAN), [HISTORY, LOG]),
}


def inject_failure_after_write(job):
    """Run a job so it fails after writing its next micro-batch, before Spark commits that batch."""
    original_apply = job.apply

    def apply_and_fail(batch_df, label):
        original_apply(batch_df, label)
        raise RuntimeError("the job stops here")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="the job stops here"):
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, tmp_path, store, name
):
    make_job, streamed_tables = JOBS[name]
    tables = generate_messy_tables(seed=2)
    rng = random.Random(name)
    shuffled_rows = {
        table: rng.sample(tables[table], len(tables[table]))
        for table in streamed_tables
    }
    portal = write_portal(
        tmp_path / "portal",
        tables | {table: rows[0::3] for table, rows in shuffled_rows.items()},
    )

    def create_job():
        return make_job(StreamingSources(spark, portal, files_per_batch=1), store)

    create_job().catch_up()
    add_source_file(portal, streamed_tables[0], shuffled_rows[streamed_tables[0]][1::3])
    inject_failure_after_write(create_job())
    for table, rows in shuffled_rows.items():
        add_source_file(portal, table, rows[2::3])
    for table in streamed_tables[1:]:
        add_source_file(portal, table, shuffled_rows[table][1::3])
    assert_results_equal(
        create_job().catch_up(),
        run_sql(portal, getattr(streams_sql, f"STREAM_{name.upper()}_SQL")),
    )


def test_late_edits_update_and_retract_alerts(spark, tmp_path, store):
    portal = write_portal(tmp_path / "portal", {})

    def process_edits(*edits):
        add_source_file(portal, HISTORY, edits)
        return collect_sorted_rows(
            CriteriaRegressions(StreamingSources(spark, portal), store).catch_up()
        )

    def make_alerts(edit_date, previous_date):
        return [
            (
                1,
                parse_timestamp(edit_date),
                "is_featured",
                parse_timestamp(previous_date),
            )
        ]

    featured = partial(version, 1, prominence=5)
    assert process_edits(
        featured("2025-01-01"), version(1, "2025-01-09")
    ) == make_alerts("2025-01-09", "2025-01-01")
    assert process_edits(featured("2025-01-03")) == make_alerts(
        "2025-01-09", "2025-01-03"
    )
    assert process_edits(featured("2025-01-09")) == []


def test_late_visibility_event_joins_edit_from_two_days_earlier(spark, tmp_path, store):
    tables = {HISTORY: [version(1, "2025-01-01 23:00")], LOG: [shown(1, "2025-01-01")]}
    portal = write_portal(tmp_path / "portal", tables)
    job = EditExposure(StreamingSources(spark, portal), store)
    job.catch_up()
    add_source_file(portal, LOG, [shown(1, "2025-01-03"), shown(1, "2025-01-04")])
    assert_rows(
        job.catch_up(), [(1, parse_timestamp("2025-01-01 23:00"), 2, day("2025-01-01"))]
    )


def test_invalid_rows_are_quarantined_once_with_their_reason(spark, tmp_path, store):
    rows = [
        shown(None, "2025-01-01"),
        shown(1, None),
        shown(1, "1970-01-01"),
        shown(1, "1970-01-01"),
    ]
    sources = StreamingSources(spark, write_portal(tmp_path / "portal", {LOG: rows}))
    inject_failure_after_write(VisibilityIngest(sources, store))
    job = VisibilityIngest(sources, store)
    assert_rows(job.catch_up(), [])
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [
        ("bad_day",),
        ("bad_day",),
        ("no_article",),
        ("no_day",),
    ]


def test_job_rejects_existing_tables_without_checkpoint(spark, empty_portal, store):
    store.log_table("duplicate_alerts_sightings").append(spark.range(1), "batch0")
    with pytest.raises(RuntimeError, match="lost their record of progress"):
        DuplicateAlerts(StreamingSources(spark, empty_portal), store).start()


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path, store):
    portal = write_portal(
        tmp_path / "portal", {LOG: [shown(1, "2025-01-01", "2025-01-02 12:00")]}
    )
    job = LoadMonitor(StreamingSources(spark, portal), store)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        add_source_file(
            portal, LOG, [shown(2, "2025-01-01", "2025-01-02 12:00:00.000001")]
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "row_count", "n_late") == [(2, 1)]


@pytest.mark.parametrize(
    "make_job", [DuplicateAlerts, CriteriaRegressions, EditExposure]
)
def test_late_batch_reads_only_affected_partitions_of_deduplicated_log(
    spark, tmp_path, store, make_job
):
    portal = write_portal(
        tmp_path / "portal",
        {"articles": [(n, "Ann", f"Story {n // 2}") for n in range(24)]},
    )
    for month in range(12):
        duplicate_ids, date = (2 * month, 2 * month + 1), f"2024-{month + 1:02}-15"
        add_source_file(
            portal, LOG, [shown(article_id, date) for article_id in duplicate_ids] * 5
        )
        add_source_file(
            portal,
            HISTORY,
            [version(article_id, date, prominence=5) for article_id in duplicate_ids]
            * 5,
        )
    job = make_job(StreamingSources(spark, portal), store)
    job.catch_up()
    log_df = job.log.read()
    assert log_df.count() == log_df.distinct().count()

    affected_partitions = job.log.parts_of(log_df.where(log_df[0] == 0))
    unaffected_partitions = job.log.folders().keys() - affected_partitions
    assert len(unaffected_partitions) > 8
    for partition in unaffected_partitions:
        for folder in tmp_path.glob(f"store/*/*/*={partition}"):
            corrupt_parquet_files(folder)
    count_before = job.log.read(affected_partitions).count()
    add_source_file(portal, LOG, [shown(0, "2024-01-15")])
    add_source_file(portal, HISTORY, [version(0, "2024-01-15 08:00")])
    job.start().awaitTermination()
    assert job.log.read(affected_partitions).count() > count_before


def test_job_uses_rocksdb_state_store_in_default_session_and_compaction_preserves_rows(
    spark, tmp_path, store
):
    portal = write_portal(tmp_path / "portal", {LOG: [shown(1, "2025-01-01")]})
    add_source_file(portal, LOG, [shown(1, "2025-01-02"), shown(2, "2025-01-01")])
    job = LastVisibleDays(StreamingSources(spark, portal, files_per_batch=1), store)
    query = job.start(compact_every=2)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert [len(folders) for folders in job.table.folders().values()] == [1]
    assert_rows(
        job.result(), [(1, 202501, day("2025-01-02")), (2, 202501, day("2025-01-01"))]
    )
