"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can also decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class BundleWriter:
    """Groups records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self.compressed_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self._pending = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self._frames), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytes:
        """Flush pending records and return the file contents, including the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._frames), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        return b"".join(
            [
                *self._frames,
                struct.pack(_PAIR_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._frames.append(frame)
        self._entries.append(struct.pack(_PAIR_FORMAT, len(frame), len(self._pending)))
        self.compressed_bytes += len(frame)
        self._pending = bytearray()


class BundleReader:
    """Provides random access to the frames of an open file using its seek table."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-_FOOTER_BYTES, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file doesn't end in a seek table")
        entry = struct.Struct("<III" if flags & _CHECKSUM_FLAG else "<II")
        file.seek(-_FOOTER_BYTES - n_frames * entry.size, 2)
        frame_sizes = (
            fields[0] for fields in entry.iter_unpack(file.read(n_frames * entry.size))
        )
        self._starts = list(accumulate(frame_sizes, initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. A corrupt frame fails checksum validation."""
        self._file.seek(self._starts[index])
        compressed = self._file.read(self._starts[index + 1] - self._starts[index])
        return zstandard.decompress(compressed)
