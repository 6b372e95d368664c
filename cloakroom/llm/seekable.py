"""The Zstandard seekable format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard tool can read these files as a single stream. Format-aware readers get random access to frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from cloakroom.errors import SourceError

# Magic numbers and struct layouts from version 0.1 of the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_ENTRY_WITH_CHECKSUM = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self.size = 0
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        self.size += len(frame)
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-_FOOTER.size, 2)
        num_frames, flags, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise SourceError("the file ends without a seek table")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        stream.seek(-_FOOTER.size - num_frames * entry_format.size, 2)
        frame_sizes = (
            fields[0]
            for fields in entry_format.iter_unpack(
                stream.read(num_frames * entry_format.size)
            )
        )
        self._starts = [0, *accumulate(frame_sizes)]

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        self._stream.seek(self._starts[index])
        return zstandard.decompress(
            self._stream.read(self._starts[index + 1] - self._starts[index])
        )
