"""Convert a folder of legacy ARC files to WARC, deduplicating large payloads.

The files are streamed twice. The first pass lists captures with their payload digests, and Spark
selects one original per digest. The second pass rewrites each file, converting duplicates to
revisit records. Payloads are never shuffled and stay in memory only for the current record.

Fields missing from ARC are derived deterministically, so reruns produce byte-identical output:

| In the ARC file | WARC record |
| --- | --- |
| ``filedesc:`` record | ``warcinfo`` |
| HTTP response or DNS lookup | ``response``, or ``revisit`` for a duplicate HTTP payload |
| Content without protocol headers | ``resource`` |
| Unparsed bytes outside any record | ``metadata``, to avoid data loss |
"""

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, substr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfhouse.llm.arc import ArcRecord, read_arc_records
from shelfhouse.llm.archive_files import (
    ArchiveStream,
    list_archives,
    to_record_batches,
    split_http_response,
)
from shelfhouse.llm.warc import compress_record, format_warc_digest
from shelfhouse.operators.joins import join_dimension
from shelfhouse.sources import folders
from shelfhouse.sources.files import create_file
from shelfhouse.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEDIA_TYPE_PATTERN = re.compile(r"[\w.+-]+/[\w.+-]+(; ?[!-~]+)*", re.ASCII)
_REPORT_COUNTERS = (
    "warcinfo",
    "response",
    "revisit",
    "resource",
    "metadata",
    "truncated",
)

_CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "digest": pa.binary(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "is_damaged": pa.bool_(),
        **{f"n_{n}": pa.int64() for n in _REPORT_COUNTERS},
    }
)


def convert_arc_folder(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> DataFrame:
    """Write ``<file>.warc.gz`` to the new folder ``target`` for each ARC file under ``source``.

    Complete HTTP responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the lowest ``precedence`` is kept and the others become revisits.
    ``precedence`` is an expression over ``url``, ``date`` (ISO string), ``http_head``, ``file`` and
    ``offset``, and defaults to the date. File and offset break ties, so repeated records refer to
    their first occurrence.

    Returns one row per ``file`` with record counts by type, ``n_truncated`` (records cut off by
    EOF) and ``is_damaged`` (decompression failed, and only the data before that was converted).
    Empty files are skipped, and a folder without ARC files returns no rows.
    """
    if folders.exists(spark, target):
        raise FileExistsError(target)
    source, target = folders.qualify_path(spark, source), folders.qualify_path(
        spark, target
    )
    relative_path = substr("path", lit(len(source.rstrip("/")) + 2))
    files = list_archives(spark, source, "arc").select(relative_path.alias("file"))
    captures = _list_captures(files, source, min_revisit_bytes)
    revisits = _find_revisits(
        captures, col("date") if precedence is None else precedence
    )
    folders.make_folder(spark, target)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file, file_rows in groupby(rows, itemgetter("file")):
            report = _convert_file(
                source, target, file, filter(itemgetter("original"), file_rows)
            )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    manifest = files.unionByName(revisits, allowMissingColumns=True)
    manifest = manifest.repartition(max(1, files.count()), "file").sortWithinPartitions(
        "file", "offset"
    )
    return materialize(
        manifest.mapInArrow(convert_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def _list_captures(files: DataFrame, source: str, min_bytes: int) -> DataFrame:
    """List responses eligible for deduplication.

    Payloads are hashed with SHA-256 because SHA-1 is vulnerable to collision attacks.
    """

    def read_captures(file: str) -> Iterator[dict]:
        with ArchiveStream(f"{source}/{file}") as stream:
            for record in read_arc_records(stream):
                _, _, http_head, payload = _classify_record(record)
                if http_head and len(payload) >= min_bytes and not record.is_truncated:
                    values = (
                        file,
                        record.offset,
                        _format_uri(record),
                        _format_date(record),
                    )
                    digest = hashlib.sha256(payload).digest()
                    yield dict(
                        zip(
                            _CAPTURE_SCHEMA.names,
                            (*values, http_head.decode("latin-1"), digest),
                        )
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (file for batch in batches for file in batch[0].to_pylist())
        return to_record_batches(
            (row for file in paths for row in read_captures(file)), _CAPTURE_SCHEMA
        )

    return files.mapInArrow(read_partition, from_arrow_schema(_CAPTURE_SCHEMA))


def _find_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``file`` and ``offset`` of each duplicate capture, along with its ``original``."""
    capture = struct(precedence.alias("precedence"), "file", "offset", "url", "date")
    candidates = materialize(captures.select("digest", capture.alias("capture")))
    digest_groups = candidates.groupBy("digest").agg(
        F.min("capture").alias("first"), count("*").alias("n")
    )
    originals = materialize(digest_groups.where(col("n") > 1).drop("n"))
    duplicates = join_dimension(candidates, originals, "digest").where(
        col("capture") != col("first")
    )
    original = col("first").dropFields("precedence").alias("original")
    return duplicates.select("capture.file", "capture.offset", original)


def _convert_file(
    source: str, target: str, file: str, revisits: Iterator[dict]
) -> dict:
    """Convert one ARC file to WARC. ``revisits`` must be sorted by offset to match record order."""
    counts = Counter()
    next_revisit = next(revisits, None)
    with (
        ArchiveStream(f"{source}/{file}") as stream,
        create_file(f"{target}/{file}.warc.gz") as output,
    ):
        for record in read_arc_records(stream):
            original = None
            if next_revisit and next_revisit["offset"] == record.offset:
                original, next_revisit = next_revisit["original"], next(revisits, None)
            headers, block = _to_warc_record(file, record, original)
            output.write(compress_record(headers, block))
            counts[headers["WARC-Type"]] += 1
            counts["truncated"] += record.is_truncated
        report = {"file": file, "is_damaged": stream.is_damaged}
    return report | {f"n_{name}": counts[name] for name in _REPORT_COUNTERS}


def _classify_record(record: ArcRecord) -> tuple[str, str, bytes, bytes]:
    """Return a record's WARC type, content type, HTTP head (empty if absent) and payload."""
    scheme = (record.url or b"").partition(b":")[0].lower()
    if scheme in (b"http", b"https") and record.block.startswith(b"HTTP/"):
        return (
            "response",
            _HTTP_RESPONSE_CONTENT_TYPE,
            *split_http_response(record.block),
        )
    warc_type = {b"": "metadata", b"filedesc": "warcinfo", b"dns": "response"}.get(
        scheme, "resource"
    )
    type_match = _MEDIA_TYPE_PATTERN.match(record.content_type or "")
    return (
        warc_type,
        type_match[0] if type_match else "application/octet-stream",
        b"",
        record.block,
    )


def _to_warc_record(
    file: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    warc_type, content_type, http_head, payload = _classify_record(record)
    date = _format_date(record)
    url = _format_uri(record)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": _make_record_id(file, record.offset, date, url),
        "WARC-Date": date,
        "Content-Type": content_type,
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
    }
    if warc_type in ("response", "resource"):
        headers |= {
            "WARC-Target-URI": url,
            "WARC-IP-Address": record.address if record.address.strip("0.-") else None,
            "WARC-Payload-Digest": format_warc_digest(hashlib.sha1(payload).digest()),
        }
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(**original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _make_record_id(file: str, offset: int, date: str, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file} {offset} {date} {url}').urn}>"


def _format_uri(record: ArcRecord) -> str:
    return quote(record.url or b"", safe="%/:=&?~#+!$,;'@()*[]")


def _format_date(record: ArcRecord) -> str:
    return record.date.isoformat().replace("+00:00", "Z")
