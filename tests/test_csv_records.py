"""Tests for CSV ingestion. All records are synthetic, and some are deliberately malformed."""

import random

import pytest

from shelfhouse.model import DOUBLE, LONG, TEXT, columns
from shelfhouse.sources.csv_records import (
    CsvFormat,
    filter_accepted,
    build_load_report,
    filter_rejected,
)
from shelfhouse.sources.stage import list_files
from tests.builders import write_stage
from tests.compare import assert_same_rows

FORMAT = CsvFormat(columns(id=LONG, name=TEXT, score=DOUBLE, note=TEXT))


def loaded(spark, stage, file_name=None):
    return filter_accepted(FORMAT.read(list_files(spark, stage, file_name))).select(
        FORMAT.schema.names
    )


def skipped(spark, stage):
    return filter_rejected(FORMAT.read(list_files(spark, stage)))


def _random_field(rng: random.Random) -> tuple[str, str | None]:
    """Return a random CSV-encoded text field and its expected parsed value."""
    fragments = [
        "a",
        " ",
        '"',
        "\\",
        "\u00e9",
        "#",
        "\t",
        "'",
        "\U0001f4da",
        "words " * 20,
    ]
    if rng.random() < 0.5:
        value = "".join(rng.choices(fragments, k=rng.randint(0, 4))).lstrip('"')
        return value, value or None
    value = "".join(
        rng.choices([*fragments, ",", "\n", "\r\n", "\r"], k=rng.randint(0, 4))
    )
    return '"' + value.replace('"', '""') + '"', value or None


def test_random_records_round_trip(spark, tmp_path, monkeypatch):
    """Cover records that span batch boundaries and files that start with an empty line."""
    monkeypatch.setattr("shelfhouse.sources.csv_records._BYTES_PER_BATCH", 50_000)
    rng = random.Random(7)
    files = {}
    valid = []
    rejected = []
    for file_index, row_count in enumerate([40_000, 0, 1, 50]):
        lines = [("id,name,score,note", "", '"open', "")[file_index]]
        for row_id in range(row_count):
            (name, name_value), (note, note_value) = _random_field(rng), _random_field(
                rng
            )
            fields = [str(row_id), name, "1.5", note]
            fault = rng.choice([None, None, "short", "long", "number"])
            fields = {"short": fields[:3], "long": [*fields, ""]}.get(fault, fields)
            fields[2] = "high" if fault == "number" else fields[2]
            lines.append(",".join(fields))
            if fault:
                rejected.append(
                    ("bad_number" if fault == "number" else "field_count", lines[-1])
                )
            else:
                valid.append((row_id, name_value, 1.5, note_value))
        endings = rng.choices(["\n", "\r\n", "\n\n", "\r\n\r\n"], k=len(lines) - 1)
        files[f"{file_index}.csv"] = "".join(map(str.__add__, lines, [*endings, ""]))

    stage = write_stage(tmp_path, files)
    assert_same_rows(loaded(spark, stage), valid)
    assert_same_rows(skipped(spark, stage).select("reason", "record_text"), rejected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_strips_only_header_and_line_endings(spark, tmp_path, ending):
    lines = ["", "1,a,1,first", '2,a,1,"x\r"', '3,a,1,"NULL\r"', "4,a\rb,1,NULL"]
    lines += ["5,\0,1,\uffff!", " "]
    stage = write_stage(tmp_path, {"a.csv": ending.join(lines) + ending})
    expected = [
        ("a", "first"),
        ("a", "x\r"),
        ("a", "NULL\r"),
        ("a\rb", None),
        ("\0", "\uffff!"),
    ]
    assert_same_rows(loaded(spark, stage).select("name", "note"), expected)
    assert_same_rows(skipped(spark, stage).select("record_text"), [(" ",)])


def test_numeric_columns_accept_only_finite_decimal_literals(spark, tmp_path):
    bad_ids = ["1.0", "1e3", "0x1", "\u0661", "9223372036854775808", "Null", "-"]
    bad_scores = ["NaN", "Infinity", "-inf", "1e999", "1d", "0x1p3", ".", '"1,5"']
    lines = [f"{value},,1," for value in bad_ids] + [
        f"1,,{value}," for value in bad_scores
    ]
    lines += ["-9223372036854775808,,-.5,", '"+07",,"5.",', 'NULL,null,"NULL",""']
    stage = write_stage(tmp_path, {"a.csv": "header\n" + "\n".join(lines)})
    expected = [(-(2**63), None, -0.5, None), (7, None, 5.0, None), (None,) * 4]
    assert_same_rows(loaded(spark, stage), expected)
    error_counts_df = skipped(spark, stage).groupBy("bad_column").count()
    assert_same_rows(
        error_counts_df, [("id", len(bad_ids)), ("score", len(bad_scores))]
    )


def test_count_excludes_malformed_records(spark, tmp_path):
    stage = write_stage(tmp_path, {"a.csv": "header\n1,a,1,a\n2,short\n3,a,1,a,long\n"})
    assert (
        loaded(spark, stage).count()
        == loaded(spark, stage).select("id").distinct().count()
        == 1
    )


@pytest.mark.parametrize(
    "broken",
    ['2,"a"b"c,x,d\n', '2,"never closed,1,d\n', "2" + "," * 300_000],
    ids=["stray quotes", "open quote", "endless fields"],
)
def test_malformed_record_does_not_abort_load(spark, tmp_path, broken):
    stage = write_stage(
        tmp_path, {"a.csv": f"header\n1,a,1,a\n{broken}", "b.csv": "h\n3,b,1,b"}
    )
    assert_same_rows(loaded(spark, stage).select("id"), [(1,), (3,)])
    assert skipped(spark, stage).count() == 1


def test_file_name_filter_requires_exact_match(spark, tmp_path):
    names = ["1/a[1].csv", "2/2~a[1].csv", "3/a1.csv", "4/4~old_a[1].csv", "5/A[1].csv"]
    stage = write_stage(tmp_path, {name: f"header\n{name[0]},,," for name in names})
    assert_same_rows(loaded(spark, stage, "a[1].csv").select("id"), [(1,), (2,)])
    assert loaded(spark, stage, "*.csv").count() == 0


def test_non_matching_files_are_not_opened(spark, tmp_path):
    stage = write_stage(
        tmp_path, {"a.csv": "header\n1,,,", "draft.csv.gz": "not compressed"}
    )
    assert loaded(spark, stage, "a.csv").count() == 1


def test_plain_directory_can_be_used_as_stage(spark, tmp_path):
    files = {
        "a b+c.csv": "h\n1,,,\nx,,,",
        "empty.csv": "",
        "semi.csv": "h\n1;;;",
        "_SUCCESS": "",
    }
    files["blank.csv"] = "h\n\r\n\n"
    stage = write_stage(tmp_path / "plain folder", files)
    assert_same_rows(
        build_load_report(
            list_files(spark, stage), FORMAT.read(list_files(spark, stage))
        ),
        [
            (None, "a b+c.csv", 2, 1, 1, "partly_loaded"),
            (None, "blank.csv", 0, 0, 0, "loaded"),
            (None, "empty.csv", 0, 0, 0, "loaded"),
            (None, "semi.csv", 1, 0, 1, "failed"),
        ],
    )
