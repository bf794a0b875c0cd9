"""Record storage in seekable Zstandard bundles, with a Parquet index that maps record IDs to their locations.

Tasks stream bundles directly to the folder, which can be on any shared file system that Arrow can access. A bundle is
renamed to its final name, which ends in a hash of its seek table, only once complete, and is visible only if listed in
the index. Spark commits the index, so failed or retried tasks cannot lose or duplicate records.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from copydesk.llm.seekable import FrameReader, FrameWriter
from copydesk.llm.words import slice_batches
from copydesk.sources import files

INDEX_SCHEMA = "record_id string, frame long, offset long, length long, bundle string"


@dataclass(frozen=True)
class BundleConfig:
    frame_bytes: int = 1 << 20
    """Target frame size. Records never span frames, and fetching a record decompresses its entire frame."""
    frames_per_bundle: int = 512
    level: int = 3


def write_bundles(
    records: DataFrame, folder: str, suffix: str, layout: BundleConfig
) -> None:
    """Write each binary `record`, indexed by `record_id`. Fails if the folder already has an index."""
    folder = files.qualify_path(records.sparkSession, folder)
    index_entries = records.select("record_id", "record").mapInArrow(
        partial(_write, folder, suffix, layout), INDEX_SCHEMA
    )
    index_entries.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `bundle` and `frame`, and its `offset` and `length` in the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def list_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """List the committed bundles, repartitioned into as many partitions as there are bundles."""
    bundles = read_index(spark, folder).select("bundle").distinct()
    return bundles.repartition(max(bundles.count(), 1))


def read_frames(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield every decompressed frame of the given bundles, using their seek tables. Runs inside a task."""
    file_system, root = _resolve_bundle_folder(folder)
    for bundle in chain.from_iterable(batch["bundle"].to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{bundle}") as file:
            reader = FrameReader(file)
            yield from map(reader.frame, range(reader.n_frames))


def fetch(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the binary `record` for each `record_id` found in the index. Reads only the required frames, once each."""
    spark = record_ids.sparkSession
    index_entries = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    # Index rows are tiny compared with the frames they reference, so their partitions must not be coalesced.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_entries = index_entries.repartition(
        n_partitions, "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return sorted_entries.mapInArrow(
        partial(_fetch_batches, files.qualify_path(spark, folder)), "record binary"
    )


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{folder}/bundles".replace("s3a://", "s3://"), safe="/:@")
    )


def _write(
    folder: str, suffix: str, layout: BundleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_bundle_folder(folder)
    file_system.create_dir(root)
    frames = slice_batches(batches, layout.frame_bytes, "record")
    for bundle_index, first_frame in enumerate(frames):
        temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
        entries = []
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            writer = FrameWriter(stream, layout.level)
            for frame in chain(
                [first_frame], islice(frames, layout.frames_per_bundle - 1)
            ):
                records = frame["record"].to_pylist()
                frame_index, offset = writer.add(b"".join(records)), 0
                for record_id, record in zip(frame["record_id"].to_pylist(), records):
                    entries.append(
                        {
                            "record_id": record_id,
                            "frame": frame_index,
                            "offset": offset,
                            "length": len(record),
                        }
                    )
                    offset += len(record)
            digest = hashlib.sha256(writer.finish()).hexdigest()[:24]
        name = (
            f"{TaskContext.get().partitionId():06}-{bundle_index:04}-{digest}{suffix}"
        )
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(entries).append_column(
            "bundle", pa.repeat(name, len(entries))
        )


def _fetch_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_bundle_folder(folder)
    for bundle, bundle_entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("bundle"),
    ):
        with file_system.open_input_file(f"{root}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                records = [
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.record_batch({"record": records})
