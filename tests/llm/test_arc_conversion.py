"""Round-trip tests for ARC to WARC conversion. All archives, valid or corrupt, are synthetic."""

import gzip
import hashlib
import random
from operator import attrgetter

import pytest
from pyspark.sql.functions import col

from shelfhouse.llm.arc_conversion import convert_arc_folder
from shelfhouse.llm.warc import read_warc, resolve_revisits
from tests.compare import assert_same_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE_PAYLOAD = random.Random(0).randbytes(1000)


def make_arc_record(
    url, block, version=1, date="19990102030405", kind="text/html", length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    length = len(block) if length is None else length
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {length}\n".encode() + block + b"\n"
    )


def make_arc_file_header(version):
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Crawler\nURL and so on\n" % version, version
    )


def convert(spark, base_dir, files, **options):
    (base_dir / "arc").mkdir(parents=True)
    for name, content in files.items():
        (base_dir / "arc" / name).parent.mkdir(exist_ok=True)
        (base_dir / "arc" / name).write_bytes(content)
    report = convert_arc_folder(spark, f"{base_dir}/arc", f"{base_dir}/warc", **options)
    return {row.file: row for row in report.collect()}, read_warc(
        spark, f"{base_dir}/warc"
    )


def compress_records(*records):
    return b"".join(map(gzip.compress, records))


def test_v1_and_v2_preserve_payloads_and_add_types_dates_and_digests(spark, tmp_path):
    ambiguous_payload = (
        b"\n\r\n\r\n"
        + make_arc_record("http://inner.example/", b"x")
        + b"WARC/1.1\r\n\x00\xff"
    )
    huge_payload = random.Random(1).randbytes(3 << 20)

    def make_records(version):
        return [
            make_arc_file_header(version),
            make_arc_record(
                "http://a.example/a b/é",
                HTTP_HEADER + ambiguous_payload,
                version,
                kind="text/html; charset=x",
            ),
            make_arc_record(
                "http://a.example/empty", HTTP_HEADER, version, date="199901020304"
            ),
            make_arc_record(
                "dns:a.example",
                b"a.example. 1 IN A 192.0.2.1",
                version,
                kind="text/dns",
            ),
            make_arc_record(
                "ftp://a.example/file", huge_payload, version, kind="no-type"
            ),
        ]

    concatenated = compress_records(*make_records(2), *make_records(1))
    files = {"one.arc": b"".join(make_records(1)), "a 100%/two.arc.gz": concatenated}
    report, records = convert(spark, tmp_path, files)
    assert report["one.arc"][1:] == (False, 1, 3, 0, 1, 0, 0)
    rows = records.withColumn("date", col("fetched_at").cast("string")).collect()
    assert len({row.record_id for row in rows}) == 15 and all(
        row.is_intact for row in rows
    )
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in rows
    )
    expected = [
        (
            "http://a.example/a%20b/%C3%A9",
            "response",
            "1999-01-02 03:04:05",
            ambiguous_payload,
        ),
        ("http://a.example/empty", "response", "1999-01-02 03:04:00", b""),
        (
            "dns:a.example",
            "response",
            "1999-01-02 03:04:05",
            b"a.example. 1 IN A 192.0.2.1",
        ),
        ("ftp://a.example/file", "resource", "1999-01-02 03:04:05", huge_payload),
    ]
    actual = [
        (row.url, row.record_type, row.date, bytes(row.payload))
        for row in rows
        if row.url
    ]
    assert_same_rows(actual, expected * 3)


def test_large_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, nothing_is_small
):
    def make_capture(n):
        payload = (LARGE_PAYLOAD, LARGE_PAYLOAD[:999], LARGE_PAYLOAD + b"%d" % n)[n % 3]
        return make_arc_record(
            f"http://a.example/{n}", HTTP_HEADER + payload, date=f"{2100 - n}0101"
        )

    files = {
        f"{k}.arc.gz": compress_records(
            make_arc_file_header(1), *map(make_capture, range(k, 90, 4))
        )
        for k in range(4)
    }
    _, records = convert(spark, tmp_path, files)
    revisits = resolve_revisits(records).filter("record_type = 'revisit'")
    same_digest = col("payload_digest") == col("original.payload_digest")
    actual = revisits.select(
        "url", "payload_bytes", "original.url", same_digest, "is_intact"
    )
    *revisit_urls, original_url = (f"http://a.example/{n}" for n in range(0, 90, 3))
    assert_same_rows(
        actual, [(url, 0, original_url, True, True) for url in revisit_urls]
    )


def test_precedence_selects_original_and_output_is_deterministic(spark, tmp_path):
    captures = [
        make_arc_record(f"http://{host}/", HTTP_HEADER + LARGE_PAYLOAD)
        for host in ("b.test", "a.test", "a.test")
    ]
    files = {"old.arc": make_arc_file_header(1) + b"".join(captures)}
    for run in ("first", "second"):
        _, records = convert(spark, tmp_path / run, files, precedence=col("url"))
        record_types = [row.record_type for row in records.collect()]
        assert record_types == ["warcinfo", "revisit", "response", "revisit"]
    assert len({path.read_bytes() for path in tmp_path.glob("*/warc/*")}) == 1
    with pytest.raises(FileExistsError):
        convert_arc_folder(spark, f"{tmp_path}/first/arc", f"{tmp_path}/first/warc")


def test_reports_corruption_and_preserves_readable_bytes(spark, tmp_path):
    valid_record = make_arc_record("http://a.example/", HTTP_HEADER + b"fine")
    files = {
        "short.arc": make_arc_file_header(1)
        + make_arc_record("ftp://a.example/", b"abcdef", length=2)
        + valid_record,
        "long.arc": make_arc_file_header(1)
        + valid_record
        + make_arc_record("ftp://a.example/", b"abc", length=10**15),
        "date.arc": make_arc_file_header(1)
        + make_arc_record("ftp://a.example/", b"abc", date="19991399")
        + valid_record,
        "cut.arc.gz": compress_records(
            make_arc_file_header(1),
            valid_record,
            make_arc_record("ftp://a.example/", LARGE_PAYLOAD),
        )[:-500],
        "nothing.arc": b"",
        "notes.txt": b"no archive",
    }
    report, records = convert(spark, tmp_path, files)
    get_stats = attrgetter("n_response", "n_metadata", "n_truncated", "is_damaged")
    assert {name: get_stats(row) for name, row in report.items()} == {
        "short.arc": (1, 1, 0, False),
        "long.arc": (1, 0, 1, False),
        "date.arc": (1, 1, 0, False),
        "cut.arc.gz": (1, 0, 1, True),
    }
    unparsed = {
        bytes(row.payload)
        for row in records.filter("record_type = 'metadata'").collect()
    }
    assert unparsed == {
        b"cdef\n",
        make_arc_record("ftp://a.example/", b"abc", date="19991399"),
    }


def test_reader_detects_modified_payload(spark, tmp_path):
    convert(
        spark,
        tmp_path,
        {
            "old.arc": make_arc_file_header(1)
            + make_arc_record("http://a.test/", HTTP_HEADER + b"true")
        },
    )
    warc_path = tmp_path / "warc" / "old.arc.warc.gz"
    warc_path.write_bytes(
        gzip.decompress(warc_path.read_bytes()).replace(b"true", b"fake")
    )
    records = read_warc(spark, f"{tmp_path}/warc").collect()
    assert [row.is_intact for row in records] == [True, False]


def test_empty_input_directory(spark, tmp_path):
    report, records = convert(spark, tmp_path, {})
    assert report == {} and resolve_revisits(records).collect() == []
