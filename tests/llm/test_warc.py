import hashlib
import io
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from copydesk.llm.bundles import BundleConfig, read_index
from copydesk.llm.queries import archive_round_trip
from copydesk.llm.queries_sql import ARCHIVE_ROUND_TRIP_SQL
from copydesk.llm.seekable import CorruptBundleError, FrameReader
from copydesk.llm.warc import audit_payloads, fetch_records, read_archive, write_archive
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, run_sql
from tests.llm.corpora import generate_prose, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FRAME_LAYOUT = BundleConfig(frame_bytes=2_000, frames_per_bundle=3)
# The last two rows mimic a record boundary and an injected header.
ROWS = [
    *[
        (page_id, f"https://example.com/{page_id}", generate_prose(page_id, 40))
        for page_id in range(100, 160)
    ],
    *[(page_id, "https://example.com/same", "é" * 50) for page_id in (7, 3, 9, None)],
    *[(page_id, "https://example.com/short", "x" * 99) for page_id in (10, 11)],
    (12, None, None),
    (13, "", ""),
    (14, "https://example.com/long", generate_prose(1, 100_000)),
    (15, "https://example.com/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (16, "https://example.com/\r\nWARC-Type: revisit", "a: b"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl 100%"
    pages = with_clashing_columns(create_small_dataframe(spark, ROWS, PAGE_SCHEMA))
    write_archive(
        pages,
        str(archive_dir),
        datetime(2025, 1, 2, 3, tzinfo=UTC),
        layout=SMALL_FRAME_LAYOUT,
    )
    return archive_dir


def test_payloads_round_trip_and_only_large_duplicates_are_revisits(spark, archive):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_revisit = page_id in (7, 9, None)
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
                True,
            )
        )
    assert_rows(audit_payloads(read_archive(spark, str(archive))), expected)


def test_malformed_urls_do_not_corrupt_headers(spark, archive):
    records = read_archive(spark, str(archive)).where("page_id IN (12, 13, 16)")
    assert_rows(
        records.selectExpr("url", "unix_seconds(captured_at)"),
        [
            (url, 1_735_786_800)
            for url in (
                "about:blank",
                "",
                "https://example.com/%0D%0AWARC-Type: revisit",
            )
        ],
    )


def test_bundles_are_valid_zstandard_and_index_offsets_are_frame_relative(
    spark, archive
):
    index = read_index(spark, str(archive)).collect()
    assert max(entry.frame for entry in index) == 2 and any(
        entry.offset for entry in index
    )
    for entry in index:
        compressed = (archive / "bundles" / entry.bundle).read_bytes()
        reader = FrameReader(pa.BufferReader(compressed))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(compressed), read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(reader.frame, range(reader.n_frames)))
        record = reader.frame(entry.frame)[entry.offset : entry.offset + entry.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"\r\nWARC-Record-ID: {entry.record_id}\r\n".encode() in record


def test_fetch_reads_only_requested_frames(spark, archive, tmp_path):
    archive_dir = str(shutil.copytree(archive, tmp_path / "damaged"))
    intact_ids = read_index(spark, archive_dir).where("frame > 0").select("record_id")
    # Deliberately corrupt the first frame of every bundle.
    for path in (tmp_path / "damaged" / "bundles").iterdir():
        path.write_bytes(bytes(40) + path.read_bytes()[40:])
    requested_ids = intact_ids.union(intact_ids).union(
        create_small_dataframe(spark, [[None], ["unknown"]], "record_id string")
    )
    assert_results_equal(
        fetch_records(requested_ids, archive_dir),
        read_archive(spark, str(archive)).join(intact_ids, "record_id"),
    )
    with pytest.raises(PySparkException):
        read_archive(spark, archive_dir).count()


def test_ignores_orphan_bundles_from_failed_tasks(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive, tmp_path / "retried")
    shutil.copy(
        next((archive_dir / "bundles").iterdir()),
        archive_dir / "bundles" / "orphan.warc.zst",
    )
    assert read_archive(spark, str(archive_dir)).count() == len(ROWS)


@pytest.mark.parametrize("n_bytes", [3, -1])
def test_rejects_truncated_bundle(archive, n_bytes):
    with pytest.raises(CorruptBundleError):
        FrameReader(
            pa.BufferReader(
                next((archive / "bundles").iterdir()).read_bytes()[:n_bytes]
            )
        )


def test_write_preserves_duplicate_rows_and_rejects_overwrite(spark, tmp_path):
    pages = create_small_dataframe(
        spark, [(1, "u", "x" * 100), (2, "u", "x" * 100)] * 2, PAGE_SCHEMA
    )
    write_archive(pages, str(tmp_path))
    with pytest.raises(PySparkException, match="already exists"):
        write_archive(pages, str(tmp_path))
    audited = audit_payloads(read_archive(spark, str(tmp_path)))
    assert_rows(audited.select("page_id", "refers_to"), [(1, None), (2, 1)] * 2)


def test_query_matches_reference_sql(spark, small_portal):
    assert_results_equal(
        archive_round_trip(spark, small_portal),
        run_sql(small_portal, ARCHIVE_ROUND_TRIP_SQL),
    )
