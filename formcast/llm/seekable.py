"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Random-access frame reader. A truncated file or corrupt frame raises ``ValueError``."""

    def __init__(self, file: pa.NativeFile):
        table_end = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, table_end).rjust(_FOOTER_BYTES)
        self.frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = self.frames * _ENTRY_BYTES
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _CHECKSUM_FLAG,
        ) or table_size > table_end:
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(table_size, table_end - table_size)
        self._file = file
        self._entries = list(struct.iter_unpack(_ENTRY, seek_table))
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"frame {index} does not match the seek table")
        return content
