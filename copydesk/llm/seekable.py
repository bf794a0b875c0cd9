"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers, the checksum flag, and struct formats for the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEAD, ENTRY, FOOTER = "<II", "<III", "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a bundle is truncated or its contents do not match its metadata."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> bytes:
        """Append the seek table and return it."""
        table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(HEAD, SKIPPABLE_MAGIC, len(table)) + table)
        return table


class FrameReader:
    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_start = file.size() - struct.calcsize(FOOTER)
        if footer_start < 0:
            raise CorruptBundleError("The file is too short for a seek table")
        self.n_frames, flags, magic = struct.unpack(
            FOOTER, file.read_at(struct.calcsize(FOOTER), footer_start)
        )
        table_size = self.n_frames * struct.calcsize(ENTRY)
        if (flags, magic) != (
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        ) or table_size > footer_start:
            raise CorruptBundleError(
                "The file does not end in a seek table with checksums"
            )
        self._entries = list(
            struct.iter_unpack(
                ENTRY, file.read_at(table_size, footer_start - table_size)
            )
        )
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate it against the seek table, without reading any other frame."""
        compressed_size, content_size, checksum = self._entries[index]
        content = zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), content_size
        )
        if (len(content), _checksum(content)) != (content_size, checksum):
            raise CorruptBundleError(f"Frame {index} does not match the seek table")
        return content
