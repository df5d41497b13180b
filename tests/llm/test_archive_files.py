"""Tests for reading multi-member gzip files as one stream. The corrupt files are synthetic."""

import gzip
import random

import pytest

from shelfhouse.llm.archive_files import ArchiveStream


@pytest.fixture
def read(tmp_path):
    def read_archive(file_bytes):
        (tmp_path / "archive").write_bytes(file_bytes)
        with ArchiveStream(f"file:{tmp_path}/archive") as stream:
            return stream.read_block(10**15), stream.is_damaged

    return read_archive


@pytest.mark.parametrize("padding", [0, 1, 20_000])
def test_reads_members_of_any_size_as_one_stream(read, padding):
    rng = random.Random(0)
    parts = [
        b"",
        bytes(5 << 20),
        *(rng.randbytes(rng.randrange(9000)) for _ in range(300)),
        b"",
    ]
    file_bytes = b"".join(gzip.compress(part) + bytes(padding) for part in parts)
    assert read(file_bytes) == (b"".join(parts), False)


def test_truncation_at_any_offset_preserves_preceding_content(read):
    first = gzip.compress(b"first")
    second = gzip.compress(b"second")
    for size in range(1, len(second)):
        content, is_damaged = read(first + second[:size])
        assert (
            is_damaged
            and content.startswith(b"first")
            and b"firstsecond".startswith(content)
        )
    assert read(first + second[:-1]) == (b"firstsecond", True)


def test_checksum_mismatch_or_trailing_garbage_ends_stream(read):
    valid_member = gzip.compress(b"true", 0)
    assert read(
        valid_member + valid_member.replace(b"true", b"fake") + valid_member
    ) == (b"true", True)
    assert read(valid_member + b"stray") == (b"true", True)


@pytest.mark.parametrize("stored", [b"", b"\x1f", b"plain text"])
def test_reads_uncompressed_file_unchanged(read, stored):
    assert read(stored) == (stored, False)
