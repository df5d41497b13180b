"""Write WARC records (ISO 28500), and read folders of WARC files as a DataFrame."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfhouse.llm.archive_files import (
    GZIP_WBITS,
    ArchiveStream,
    list_archives,
    to_record_batches,
    split_http_response,
)
from shelfhouse.llm.frames import join_results
from shelfhouse.sources.scratch import materialize

_COMPRESSION_LEVEL = 3

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "is_intact": pa.bool_(),
    }
)


def format_warc_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a Base32 WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def compress_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, adding the block digest and length headers."""
    digest = format_warc_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])
    return zlib.compress(record, _COMPRESSION_LEVEL, GZIP_WBITS)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, one row per record.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the payload. Revisit
    records have no payload, so they report their declared digest. ``is_intact`` is true if the
    declared length and SHA-1 digests match the content. A non-WARC file or a corrupt compressed
    stream fails the job. Each file is streamed by a single task.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch[0].to_pylist())
        rows = (
            _row(path, *record, with_payload)
            for path in paths
            for record in _iter_records(path)
        )
        return to_record_batches(rows, schema)

    return list_archives(spark, folder, "warc").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``: a struct of the referenced record for revisits, and null otherwise."""
    records = materialize(records.drop("original"))
    referenced_ids = records.select(col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id").groupBy(
        col("record_id").alias("key")
    )
    originals = originals.agg(F.min(struct(*records.columns)).alias("original"))
    join_key = when(col("record_type") == "revisit", col("refers_to"))
    return join_results(records, join_key, materialize(originals))


def _iter_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a file, with header names lowercased."""
    with ArchiveStream(path) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {line[:40]!r} where a WARC record should start"
                )
            headers = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read_block(int(headers["content-length"]))
        if stream.is_damaged:
            raise ValueError(f"the compression of {path} is damaged")


def _parse_sha1_header(header: str | None) -> bytes | None:
    algorithm, _, value = (header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(value)
        if len(value) == 40
        else base64.b32decode(value, casefold=True)
    )


def _row(path: str, headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    declared_digest = _parse_sha1_header(headers.get("warc-payload-digest"))
    digest = (
        declared_digest
        if headers["warc-type"] == "revisit"
        else hashlib.sha1(payload).digest()
    )
    is_intact = (
        len(block) == int(headers["content-length"])
        and declared_digest in (None, digest)
        and _parse_sha1_header(headers.get("warc-block-digest"))
        in (None, hashlib.sha1(block).digest())
    )
    row = {
        "path": path,
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "fetched_at": datetime.fromisoformat(headers["warc-date"]),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": digest and digest.hex(),
        "is_intact": is_intact,
    }
    return row | {"payload": payload} if with_payload else row
