"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

Any zstd tool decompresses such a file to the concatenated contents of its frames. A reader that
uses the seek table can decompress and verify a single frame. Metadata is stored between the data
and the seek table in one skippable frame, which other tools ignore.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from spreadloom.llm.arrays import lengths_to_offsets

# Magic numbers, descriptor bit and record layouts defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame is corrupt."""


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata with its own checksum, followed by the seek table."""
        payload = metadata + _checksum(metadata).to_bytes(4, "little")
        self._write(_build_skippable_frame(_METADATA_MAGIC, payload), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC, b"".join([*self._entries, footer])
            )
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class FrameReader:
    """Reads frames via the trailing seek table. ``sizes`` holds their uncompressed sizes."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        entry_bytes = struct.calcsize(_ENTRY_FORMAT)
        table_end = stream.seek(0, 2) - footer_bytes
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(table_end, footer_bytes)
        )
        if (descriptor, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._read(
            table_end - n_frames * entry_bytes, n_frames * entry_bytes
        )
        self._lengths, sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(self._lengths)
        self.sizes = sizes[:-1].astype(np.int64)
        payload = self._frame(n_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        self.metadata = payload[:-4]
        if _checksum(self.metadata) != int.from_bytes(payload[-4:], "little"):
            raise CorruptFileError("the metadata fails its checksum")

    def content(self, frame_index: int) -> bytes:
        """Read, decompress and verify one frame without reading any others."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return content

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._lengths[frame_index])
        )

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is cut short")
        self._stream.seek(start)
        return self._stream.read(length)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
