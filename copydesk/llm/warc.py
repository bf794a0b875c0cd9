"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication.

Records are serialized and parsed with Spark expressions; `bundles` handles the file I/O.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copydesk.llm import bundles
from copydesk.llm.bundles import BundleConfig, read_frames
from copydesk.llm.corpus import null_to_empty
from copydesk.llm.seekable import CorruptBundleError
from copydesk.operators.joins import join_hot_keys, with_group_aggregates
from copydesk.sources import files
from copydesk.sources.scratch import stored

LINE_END, HEAD_END = "\r\n", "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
PARTS_SCHEMA = "head string, payload binary"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    layout: BundleConfig = BundleConfig(),
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive, dated `captured_at` (default: now).

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the smallest id is written as a response and the others as revisits of it. Smaller payloads are always responses.

    Null HTML becomes an empty payload, and a frame grows to fit an oversized payload. A null URL is written as
    `about:blank`, and line breaks in a URL are percent-encoded. A null id is omitted from the record and sorts last.
    Rows identical in all three columns are all written and share a record id; ties between different rows with the
    same page id go to the smaller record id. Other columns are ignored. Empty input gives an archive with no bundles.
    """
    payload = null_to_empty("html").cast("binary")
    url = F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "record_id",
        _make_record_id(F.concat_ws(" ", null_to_empty("page_id"), "digest", "url")),
    )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with_originals = join_hot_keys(
        captures, _find_revisits(captures, min_revisit_bytes), ["record_id"], "left"
    )
    bundles.write_bundles(
        with_originals.withColumn("record", _serialize_record(warc_date)),
        folder,
        ".warc.zst",
        layout,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as `record_id`, `record_type`, `page_id`, `url`, `captured_at`, `refers_to_record`,
    `payload_digest` (as declared in the header) and `payload` (null for revisits)."""
    read_partition = partial(_read_bundles, files.qualify_path(spark, folder))
    return _parse_records(
        bundles.list_bundles(spark, folder).mapInArrow(read_partition, PARTS_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by `record_id` using seeks, in the `read_archive` schema. Null and unknown ids are skipped."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_records(b"".join(batch["record"].to_pylist())) for batch in batches
        )

    return _parse_records(
        bundles.fetch(record_ids, folder).mapInArrow(split_batches, PARTS_SCHEMA)
    )


def audit_payloads(records: DataFrame) -> DataFrame:
    """Compute the size and digest of each record's stored payload, resolving revisits to their responses.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the response's page id, for
    revisits) and `is_intact` (whether the payload exists and matches the record's declared digest).
    """
    payload_stats = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    with_stats = stored(
        records.withColumn("found", payload_stats).drop("payload", "url")
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = with_stats.where(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), "found"
    ).distinct()
    revisits = join_hot_keys(
        with_stats.where(is_revisit).drop("found"),
        originals,
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(revisits).select(
        "page_id",
        "found.payload_bytes",
        "found.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("found.page_id")).alias("refers_to"),
        F.col("found.payload_digest")
        .eqNullSafe(F.col("payload_digest"))
        .alias("is_intact"),
    )


def _make_record_id(name: Column) -> Column:
    """Build a name-based version 8 UUID from a SHA-256 hash."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `record_id` and `original` of each revisit, without shuffling payloads."""
    sort_key = F.struct(
        F.col("page_id").isNull().alias("lacks_id"), "page_id", "record_id", "url"
    )
    eligible = stored(
        captures.where(F.octet_length("payload") >= min_bytes).drop("payload")
    )
    aggregates = F.min(sort_key).alias("original"), F.count("*").alias("n_captures")
    duplicates = with_group_aggregates(
        eligible, ["digest"], "record_id", *aggregates, having="n_captures > 1"
    )
    return stored(
        duplicates.where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _serialize_record(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        _serialize_header("WARC/1.1", fields),
        http_header,
        body,
        F.lit(HEAD_END.encode()),
    )


def _serialize_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block as UTF-8, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(HEAD_END)
    ).cast("binary")


def _parse_records(raw_records: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    return raw_records.withColumn(
        "fields", F.str_to_map("head", F.lit(LINE_END), F.lit(": "))
    ).select(
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("record_type"),
        get_field("WARC-Page-ID").cast("long").alias("page_id"),
        get_field("WARC-Target-URI").alias("url"),
        get_field("WARC-Date").cast("timestamp").alias("captured_at"),
        get_field("WARC-Refers-To").alias("refers_to_record"),
        F.substring_index(get_field("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        F.when(get_field("WARC-Type") != "revisit", F.col("payload")).alias("payload"),
    )


def _read_bundles(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_split_records, read_frames(folder, batches))


def _split_records(content: bytes) -> pa.RecordBatch:
    """Split concatenated records into WARC headers and HTTP payloads by Content-Length, never by payload content."""
    header_pattern = re.compile(
        rb"(WARC/1\.1\r\n.*?\r\nContent-Length: (\d+))\r\n\r\n", re.DOTALL
    )
    headers = []
    payloads = []
    start = 0
    separator = HEAD_END.encode()
    while start < len(content):
        header_match = header_pattern.match(content, start)
        if not header_match or not content.startswith(
            separator, end := header_match.end() + int(header_match[2])
        ):
            raise CorruptBundleError(
                f"No whole WARC record begins at byte {start} of its frame"
            )
        headers.append(header_match[1])
        payloads.append(
            content[
                content.index(separator, header_match.end(), end) + len(separator) : end
            ]
        )
        start = end + len(separator)
    return pa.record_batch(
        {
            "head": pa.array(headers, pa.string()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
