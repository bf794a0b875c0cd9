"""Test version history compaction: shuffle volume, output compression and deduplication."""

import re

import pyarrow.parquet as pq
import pytest

from copydesk import Sources
from copydesk.analysis.edits import compact_versions
from copydesk.operators import joins
from copydesk.queries.timelines import compact_version_history
from tests.compare import assert_rows, read_parquet_contents
from tests.portals import parse_timestamp, version, write_portal

FIRST = "2024-02-01"
SECOND = "2024-02-02"
THIRD = "2024-02-03"
LATE_TIMESTAMP = parse_timestamp("2024-03-01")


@pytest.fixture
def compacted(spark, tmp_path, settings):
    """Return a function that compacts version rows, with auto-broadcast disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def compact(rows):
        portal = write_portal(tmp_path, {"article_versions": rows})
        return compact_versions(Sources.from_folder(spark, portal).article_versions)

    return compact


def test_shuffles_only_noop_edits_and_duplicates(compacted, capsys):
    original_rows = [version(article_id, FIRST) for article_id in range(500)]
    compacted_df = compacted(
        [
            *original_rows,
            version(1, SECOND),
            version(2, FIRST, loaded_at=LATE_TIMESTAMP),
        ]
    )
    assert sorted(map(tuple, compacted_df.collect())) == original_rows
    compacted_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 3


@pytest.mark.parametrize("filter_words", [1, 16, joins.FILTER_WORDS])
def test_result_is_independent_of_bloom_filter_saturation(
    compacted, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    expected, redundant = [], []
    for edited_id, noop_id, tied_id, undated_id in (
        range(start, start + 4) for start in range(0, 400, 4)
    ):
        expected += [
            version(edited_id, FIRST),
            version(edited_id, SECOND, content=None),
            version(edited_id, None),
        ]
        expected += [version(noop_id, FIRST)]
        redundant += [
            version(noop_id, SECOND),
            version(noop_id, THIRD),
            version(noop_id, THIRD, loaded_at=LATE_TIMESTAMP),
        ]
        expected += [
            version(tied_id, FIRST),
            version(tied_id, SECOND),
            version(tied_id, SECOND, content="y"),
            version(tied_id, THIRD),
        ]
        redundant += [
            version(tied_id, FIRST),
            version(tied_id, SECOND, loaded_at=LATE_TIMESTAMP),
        ]
        expected += [version(undated_id, None), version(undated_id, None, content=None)]
        redundant += [
            version(undated_id, None),
            version(undated_id, None, content=None, loaded_at=LATE_TIMESTAMP),
        ]
    assert_rows(compacted(redundant + expected), expected)


def test_compacted_history_uses_zstd_compression(spark, store, messy_portal):
    compact_version_history(spark, messy_portal, store.root)
    footers = [pq.read_metadata(path) for path in read_parquet_contents(store.root)]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
