"""List archive files in a folder and stream their contents, decompressing them if needed."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfhouse.sources.files import open_file

GZIP_WBITS = 31

_CHUNK_BYTES = 1 << 20
# Keep reads small: each record is a gzip member, and zlib copies any input past a member's end.
_COMPRESSED_CHUNK_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the ``path`` of each file under ``folder`` with ``extension`` and an optional .gz."""
    glob_pattern = f"*.{{{extension},{extension}.gz}}"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return reader.load(folder).select("path")


class _DecompressingReader(io.RawIOBase):
    def __init__(self, path: str):
        self.is_damaged = False
        self._file = io.BufferedReader(open_file(path), _CHUNK_BYTES)
        self._is_compressed = self._file.peek(2).startswith(b"\x1f\x8b")
        self._member = zlib.decompressobj(GZIP_WBITS)
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        read = self._inflate if self._is_compressed else self._file.read
        try:
            data = b"" if self.is_damaged else read(len(buffer))
        except (EOFError, zlib.error):
            data, self.is_damaged = b"", True
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, size: int) -> bytes:
        """Decompress up to ``size`` bytes (empty at EOF), skipping zero padding between members."""
        while True:
            compressed, self._waiting = (
                self._waiting or self._file.read(_COMPRESSED_CHUNK_BYTES),
                b"",
            )
            if self._member.eof:
                if not compressed:
                    return b""
                if not (compressed := compressed.lstrip(b"\0")):
                    continue
                self._member = zlib.decompressobj(GZIP_WBITS)
            data = self._member.decompress(compressed, size)
            self._waiting = self._member.unused_data or self._member.unconsumed_tail
            if data:
                return data
            if not compressed and not self._member.eof:
                raise EOFError

    def close(self) -> None:
        self._file.close()
        super().close()


class ArchiveStream(io.BufferedReader):
    """Stream of an archive's uncompressed bytes. Ends early if the compressed data is corrupt."""

    def __init__(self, path: str):
        super().__init__(_DecompressingReader(path), 64 << 10)

    @property
    def is_damaged(self) -> bool:
        """Whether a read has encountered corrupt or truncated compressed data."""
        return self.raw.is_damaged

    def read_block(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so an oversized length is never preallocated."""
        chunks = []
        while length > 0 and (chunk := self.read(min(length, _CHUNK_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (status line, headers, blank line), if any, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of a few megabytes each."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 1024 + len(record.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
