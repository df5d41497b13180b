"""Read records from ARC files, the web archive format that preceded WARC.

A file starts with a ``filedesc:`` record, whose content begins with the version. Each record is a
header line followed by a block whose byte length is the last header field. The fields are:

- version 1: URL, IP address, date, content type, length;
- version 2: URL, IP address, date, content type, result code, checksum, location, offset, file
  name, length.

Old crawlers left spaces in URLs and content types and wrote short dates, so fields are matched by
their position relative to the date rather than by splitting on spaces.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from shelfhouse.llm.archive_files import ArchiveStream

_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<address>[0-9A-Fa-f.:-]+) (?P<date>\d{8,17}) "
)
_HEADER_SUFFIX_PATTERN = rb" (?P<length>\d{1,18}) *\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb"(?P<type>.*)" + _HEADER_SUFFIX_PATTERN),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?P<type>.*?) (?:\d+|-) \S+ .+ (?:\d+|-) \S+"
        + _HEADER_SUFFIX_PATTERN
    ),
}
_MAX_LINE_BYTES = 16 << 20
_UNPARSED_CHUNK_BYTES = 1 << 20
_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record, or a chunk of unparsed bytes if ``url`` is None."""

    offset: int
    """Start offset in the uncompressed file, in bytes."""
    date: datetime
    block: bytes
    url: bytes | None = None
    address: str | None = None
    content_type: str | None = None
    is_truncated: bool = False
    """Whether the file ended before the declared length."""


def read_arc_records(stream: ArchiveStream) -> Iterator[ArcRecord]:
    """Yield all records in order. Concatenated files may use different ARC versions.

    Lines that are not valid headers (e.g. after an understated length) are yielded as unparsed
    chunks with the previous record's date, and parsing resumes at the next header.
    """
    version = 1
    offset = 0
    date = _EPOCH
    unparsed = bytearray()
    while line := stream.readline(_MAX_LINE_BYTES):
        is_filedesc = line.startswith(b"filedesc:")
        header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
        fetched_at = header and _parse_date(header["date"].decode())
        if unparsed and (fetched_at or len(unparsed) >= _UNPARSED_CHUNK_BYTES):
            yield ArcRecord(offset - len(unparsed), date, bytes(unparsed))
            unparsed.clear()
        if fetched_at:
            date, length = fetched_at, int(header["length"])
            block = stream.read_block(length)
            if is_filedesc:
                version = 2 if block.startswith(b"2 ") else 1
            address = header["address"].decode()
            content_type = header["type"].decode("latin-1")
            is_truncated = len(block) < length
            yield ArcRecord(
                offset, date, block, header["url"], address, content_type, is_truncated
            )
            offset += len(block)
        elif unparsed or line.strip():
            unparsed += line
        offset += len(line)
    if unparsed:
        yield ArcRecord(offset - len(unparsed), date, bytes(unparsed))


def _parse_date(digits: str) -> datetime | None:
    """Parse YYYYMMDDhhmmss as UTC, zero-padded or truncated to fit. Return None if invalid."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}Z")
    except ValueError:
        return None
