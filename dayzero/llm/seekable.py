"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a trailing skippable frame, so any zstd tool can decompress the whole file. It
stores each frame's compressed size, decompressed size and checksum (the low 32 bits of the
content's XXH64).
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from dayzero.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and little-endian struct layouts for the format.
METADATA_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8
ENTRY, ENTRY_BYTES = "<III", 12
FOOTER, FOOTER_BYTES = "<IBI", 9


class CorruptFileError(OSError):
    """Raised when a file is truncated or its contents do not match its seek table."""


class SeekableWriter:
    """Appends frames to a stream, keeping only their seek table in memory."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Write one frame that can be decompressed independently."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame, which standard decompression skips, then the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._write(_pack_skippable_frame(METADATA_MAGIC, compressed), b"")
        footer = struct.pack(
            FOOTER, len(self._entries) // ENTRY_BYTES, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Random-access reader for `SeekableWriter` files that fetches only the requested frames.

    Attributes:
        sizes: The decompressed size of each frame.
        note: The metadata stored after the data frames.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._length = stream.seek(0, 2)
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = self._length - FOOTER_BYTES
        frame_count, flags, magic = struct.unpack(
            FOOTER, self._read(table_end, self._length)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError("The file does not end with a seek table.")
        seek_table = self._read(table_end - frame_count * ENTRY_BYTES, table_end)
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.sizes = sizes[:-1].astype(np.int64)
        self.note = self._decompress(
            self._read(*self._offsets[-2:])[SKIPPABLE_HEADER_BYTES:]
        )

    def frames(self, start: int, end: int) -> list[bytes]:
        """Fetch frames `[start, end)` in one read and return their decompressed contents."""
        compressed = self._read(self._offsets[start], self._offsets[end])
        offsets = self._offsets[start : end + 1] - self._offsets[start]
        contents = [
            self._decompress(compressed[a:b]) for a, b in zip(offsets, offsets[1:])
        ]
        if list(map(_checksum, contents)) != self._checksums[start:end].tolist():
            raise CorruptFileError(
                f"A frame among {start}..{end - 1} does not match its checksum."
            )
        return contents

    def _read(self, start: int, end: int) -> bytes:
        if start < 0 or end > self._length:
            raise CorruptFileError("The file is shorter than its seek table needs.")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"A frame can't be decompressed: {error}") from error


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
