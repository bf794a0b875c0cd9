"""Test that sources are validated and cast on load, and that a report reads each file of article bodies once."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from copydesk import Grain, Sources, Span
from copydesk.plans.measured_history import VersionFactsCache
from copydesk.queries.reports_sql import MONTHLY_REPORT_SQL
from copydesk.sources.conforming import MissingColumnError, SourceError
from copydesk.streaming.edits import VersionFactsJob
from copydesk.streaming.runner import StreamingSources
from tests.compare import assert_rows, assert_results_equal, collect_sorted_rows
from tests.portals import (
    add_source_file,
    day,
    parse_timestamp,
    shown,
    version,
    write_portal,
)

LOG = "article_visibility"
HISTORY = "article_versions"
JANUARY = Span.previous(Grain.MONTH, day("2025-02-01"))


def rewrite_latest_file(portal, table_name, transform):
    """Apply `transform` to the latest Parquet file of a source table in place and return its path."""
    path = max(Path(portal, f"{table_name}.parquet").iterdir())
    pq.write_table(transform(pq.read_table(path)), path)
    return path


def make_string_cast(column):
    return lambda table: table.drop_columns(column).append_column(
        column.upper(), table[column].cast(pa.string())
    )


def rename_rating_column(table):
    return table.rename_columns({"rating": "stars"})


def test_reads_files_with_different_column_types(spark, tmp_path):
    portal = write_portal(tmp_path, {LOG: [shown(1, "2025-01-01")]})
    add_source_file(portal, LOG, [shown(2, "2025-01-02")])
    rewrite_latest_file(portal, LOG, make_string_cast("day_date"))
    assert_rows(
        Sources.from_folder(spark, portal)[LOG],
        [shown(1, "2025-01-01"), shown(2, "2025-01-02")],
    )


def test_reads_date_from_partition_directory(spark, tmp_path, example_portal):
    visibility_df = Sources.from_folder(spark, example_portal)[LOG]
    visibility_df.write.parquet(f"{tmp_path}/{LOG}.parquet", partitionBy="day_date")
    assert_results_equal(Sources.from_folder(spark, tmp_path)[LOG], visibility_df)


@pytest.mark.parametrize("text", ["2025-02-30", "2025", ""])
def test_malformed_date_raises_with_ansi_mode_disabled(spark, tmp_path, settings, text):
    settings({"spark.sql.ansi.enabled": False})
    portal = write_portal(tmp_path, {LOG: [shown(1, None)]})
    rewrite_latest_file(
        portal, LOG, lambda table: table.set_column(1, "day_date", [[text]])
    )
    with pytest.raises(
        PySparkException, match="article_visibility has a malformed day_date"
    ):
        Sources.from_folder(spark, portal)[LOG].where(JANUARY.holds()).count()


def test_rejects_catalog_table_with_missing_column(spark):
    spark.range(1).createOrReplaceTempView("bare_ids")
    with pytest.raises(
        MissingColumnError, match="articles lacks the column author_name"
    ):
        Sources.from_catalog(spark, {"articles": "bare_ids"}).require(["articles"])


def test_stream_casts_column_types_and_fails_on_missing_column(spark, tmp_path, store):
    portal = write_portal(
        tmp_path / "portal", {HISTORY: [version(1, "2025-01-01 02:03:04.000005")]}
    )
    path = rewrite_latest_file(portal, HISTORY, make_string_cast("updated_at"))
    job = VersionFactsJob(StreamingSources(spark, portal), store)
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    pq.write_table(rename_rating_column(pq.read_table(path)), tmp_path / "late.parquet")
    (tmp_path / "late.parquet").rename(path.with_name("late.parquet"))
    with pytest.raises(StreamingQueryException, match="lacks the column rating"):
        query.awaitTermination(60)
    with pytest.raises(MissingColumnError):
        job.start()
    assert collect_sorted_rows(job.result(), "updated_at") == [
        (parse_timestamp("2025-01-01 02:03:04.000005"),)
    ]


def test_replaced_single_file_is_reprocessed_by_reports_and_rejected_by_streams(
    spark, tmp_path, store
):
    def replace_source_file(*article_ids):
        add_source_file(
            tmp_path / "made",
            HISTORY,
            [version(article_id, "2025-01-01") for article_id in article_ids],
        )
        (staged_file,) = (tmp_path / "made" / f"{HISTORY}.parquet").iterdir()
        staged_file.replace(tmp_path / f"{HISTORY}.parquet")

    def refresh_cached_ids():
        return collect_sorted_rows(
            VersionFactsCache(
                Sources.from_folder(spark, tmp_path).history_files, store
            ).update(),
            "id",
        )

    replace_source_file(1, 2)
    assert refresh_cached_ids() == collect_sorted_rows(
        VersionFactsJob(StreamingSources(spark, str(tmp_path)), store).catch_up(), "id"
    )
    replace_source_file(2, 3, 4)
    assert refresh_cached_ids() == refresh_cached_ids() == [(2,), (3,), (4,)]
    with pytest.raises(SourceError, match="was replaced"):
        VersionFactsJob(StreamingSources(spark, str(tmp_path)), store).start()
