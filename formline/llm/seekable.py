"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self.bytes_written = 0
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self.bytes_written += len(frame)
        self._pending.clear()


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        source.seek(-_FOOTER_BYTES, os.SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER, source.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        source.seek(-_FOOTER_BYTES - num_frames * _ENTRY_BYTES, os.SEEK_END)
        entries = struct.iter_unpack(_ENTRY, source.read(num_frames * _ENTRY_BYTES))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress the frame at `index` and verify its checksum."""
        start, end = self._starts[index : index + 2]
        self._source.seek(start)
        return self._decompressor.decompress(self._source.read(end - start))
