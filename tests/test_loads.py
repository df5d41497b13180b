"""Tests for full and incremental loads against hand-calculated tables."""

import pytest
from pyspark.errors import PythonException

from shelfhouse import Warehouse, model
from shelfhouse.jobs.audits import (
    audit_foreign_keys,
    audit_primary_keys,
    row_counts,
    read_silver_snapshot,
)
from shelfhouse.jobs.bronze import append_stage
from shelfhouse.jobs.gold import get_gold_overview
from shelfhouse.jobs.loads import full_load, run_incremental_load, rebuild
from shelfhouse.jobs.reporting import REPORTS
from shelfhouse.jobs.silver import extend_silver
from shelfhouse.plans.silver import FULL_LABELS
from shelfhouse.sources import scans
from tests import example
from tests.builders import write_stage
from tests.compare import assert_same_rows, to_multiset

# Row counts in the order of model.CORE_TABLES.
INITIAL_LOAD_COUNTS = [6, 3, 4, 6, 3, 6, 6, 3, 3, 4, 3]
INCREMENTAL_LOAD_COUNTS = [11, 5, 7, 9, 5, 10, 10, 5, 5, 7, 5]


@pytest.fixture(scope="module")
def stage(tmp_path_factory):
    return write_stage(
        tmp_path_factory.mktemp("first"), {"books.csv": example.INITIAL_CSV}
    )


@pytest.fixture(scope="module")
def later_stage(tmp_path_factory):
    files = {
        "book_incremental.csv": example.INCREMENTAL_CSV,
        "draft.csv": example.INITIAL_CSV,
    }
    return write_stage(tmp_path_factory.mktemp("later"), files)


@pytest.fixture
def loaded(warehouse, stage):
    full_load(warehouse, stage)
    return warehouse


def counts(warehouse):
    counts_by_table = dict(row_counts(warehouse).drop("layer").collect())
    return [counts_by_table[table.name] for table in model.CORE_TABLES]


def collect_silver_rows(warehouse):
    return {
        table: to_multiset(df) for table, df in read_silver_snapshot(warehouse).items()
    }


def test_full_load_builds_expected_gold_tables(loaded, stage):
    full_load(loaded, stage)
    assert counts(loaded) == INITIAL_LOAD_COUNTS
    assert_same_rows(
        loaded.read(model.AUTHOR_PERFORMANCE).drop("author_key"),
        [
            ("Ann Lee", 3, 4.0, 3.0, 5.0, 2.0, 1990, 1999, 9),
            ("Bo Ray", 2, 3.0, 2.0, 4.0, 2.0, 1999, 1999, 0),
            ("Cy Orr", 1, 3.5, 3.5, 3.5, 0.0, -725, -725, 0),
        ],
    )
    assert_same_rows(
        loaded.read(model.LANGUAGE_SUMMARY).drop("language_key"),
        [
            ("eng", "English", 3, 4.5, 4.0, 5.0, 0.71, 1.0),
            ("fre", "French", 1, 3.0, 3.0, 3.0, None, -0.5),
            ("xx", "xx", 1, 3.5, 3.5, 3.5, None, 0.0),
        ],
    )
    assert_same_rows(
        loaded.read(model.PUBLICATION_TRENDS).drop("year_key"),
        [
            (-725, "-730s", "BC", 1, 3.5, 3.5, 3.5, None),
            (1990, "1990s", "20th", 1, 3.0, 3.0, 3.0, None),
            (1999, "1990s", "20th", 2, 4.5, 4.0, 5.0, 0.71),
            (2000, "2000s", "21st", 1, None, None, None, None),
        ],
    )
    # The decade summary averages over years, whereas the Silver query averages over fact rows.
    assert REPORTS["best_decades"](loaded).first() == (1, "1990s", "20th", 3, 3.75)
    assert REPORTS["highest_rated_decade"](loaded).collect() == [(1, "1990s", 4.0)]
    assert REPORTS["top_authors"](loaded).collect() == [(1, "Ann Lee", 3, 4.0, 9)]
    by_language = [("English", 4.5), ("French", 3.0), ("xx", 3.5)]
    assert_same_rows(REPORTS["rating_by_language"](loaded), by_language)
    by_author = [("Ann Lee", 3), ("Bo Ray", 2), ("Cy Orr", 1)]
    assert_same_rows(REPORTS["books_per_author"](loaded), by_author)


@pytest.mark.parametrize(
    "small_scan_bytes", [scans.SMALL_SCAN_BYTES, 0], ids=["small", "large"]
)
def test_incremental_load_is_insert_only(
    loaded, later_stage, monkeypatch, small_scan_bytes
):
    monkeypatch.setattr(scans, "SMALL_SCAN_BYTES", small_scan_bytes)
    before = collect_silver_rows(loaded)
    audit_df = run_incremental_load(loaded, later_stage, "week-1").filter(
        "table_name = 'raw_books'"
    )
    assert_same_rows(
        audit_df.drop("table_name"), [("BEFORE LOAD", 6), ("AFTER LOAD", 11)]
    )
    assert counts(loaded) == INCREMENTAL_LOAD_COUNTS

    after = collect_silver_rows(loaded)
    assert all(before[table] <= after[table] for table in model.SILVER)
    gold_rows = get_gold_overview(loaded).collect()
    metrics = {row.label: (row.total_books, row.avg_rating) for row in gold_rows}
    assert metrics["Ann Lee"] == (4, 4.13)
    assert metrics["Di Fox"] == (2, 3.83)
    assert metrics["2020s/21st"] == (2, 4.0)
    assert "1850s/20th" in metrics and "Low Id" not in metrics
    for report_name, expected in (
        ("new_authors_in_gold", ["Di Fox", "Ed Kim"]),
        ("new_years_in_gold", [2023, 2024]),
        ("new_decade_in_gold", ["2020s"]),
    ):
        assert (
            sorted(row[0] for row in REPORTS[report_name](loaded).collect()) == expected
        )

    extend_silver(loaded, loaded.read(model.RAW_BOOKS, ["week-1"]), "the-same-again")
    assert collect_silver_rows(loaded) == after


def test_gold_checks_detect_skipped_refresh(loaded, later_stage):
    load_id = append_stage(loaded, later_stage, "week-1")
    extend_silver(loaded, loaded.read(model.RAW_BOOKS, [load_id]), load_id)
    authors_df = REPORTS["new_authors_in_gold"](loaded).select(
        "author_name", "total_books"
    )
    assert_same_rows(authors_df, [("Di Fox", None), ("Ed Kim", None)])
    assert REPORTS["new_years_in_gold"](loaded).isEmpty()
    assert REPORTS["new_decade_in_gold"](loaded).isEmpty()


def test_incremental_load_of_new_books_with_full_load_rules_matches_rebuild(
    loaded, later_stage
):
    run_incremental_load(loaded, later_stage, "week-1", first_id=0, labels=FULL_LABELS)
    gold_df = get_gold_overview(loaded)
    languages_df = loaded.read(model.DIM_LANGUAGE).drop("language_key")
    rebuild(loaded)
    assert_same_rows(get_gold_overview(loaded), gold_df)
    assert_same_rows(loaded.read(model.DIM_LANGUAGE).drop("language_key"), languages_df)


def test_incremental_load_resumes_after_failure_at_each_step(loaded, later_stage):
    class FailingWarehouse(Warehouse):
        """A warehouse that simulates a crash just before writing a given table."""

        def _write(self, table, *args):
            if table == failing_table:
                raise InterruptedError
            return super()._write(table, *args)

    previous_rows = collect_silver_rows(loaded)
    for failing_table in (
        model.RAW_BOOKS,
        model.DIM_AUTHOR,
        model.FACTS,
        model.DECADE_SUMMARY,
    ):
        with pytest.raises(InterruptedError):
            run_incremental_load(
                FailingWarehouse(loaded.spark, loaded.location), later_stage, "week-1"
            )
        current_rows = collect_silver_rows(loaded)
        assert all(
            previous_rows[table] <= current_rows[table] for table in model.SILVER
        )
        previous_rows = current_rows

    resumed = Warehouse(loaded.spark, loaded.location)
    run_incremental_load(resumed, later_stage, "week-1")
    assert counts(resumed) == INCREMENTAL_LOAD_COUNTS
    silver_tables = read_silver_snapshot(resumed)
    assert (
        audit_primary_keys(silver_tables)
        .filter("null_keys + repeated_keys > 0")
        .isEmpty()
    )
    assert audit_foreign_keys(silver_tables).filter("orphan_rows > 0").isEmpty()


@pytest.mark.parametrize("second_id", ["week-1", "week-2"])
def test_second_load_from_same_stage_ingests_only_new_files(
    loaded, tmp_path, second_id
):
    stage = write_stage(
        tmp_path / "s", {"1/book_incremental.csv": "h\n1,60001,New,,,,2,,"}
    )
    run_incremental_load(loaded, stage, "week-1")
    write_stage(tmp_path / "s", {"2/book_incremental.csv": "h\n1,60002,New,,,,4,,"})
    run_incremental_load(loaded, stage, second_id)
    inserted_df = loaded.read(model.RAW_BOOKS).filter("authors = 'New'")
    assert_same_rows(inserted_df.select("book_id"), [(60001,), (60002,)])
    assert get_gold_overview(loaded).filter("label = 'New'").first()[2:4] == (2, 3.0)


def test_failed_load_does_not_mark_files_as_ingested(warehouse, tmp_path):
    # The second file is corrupt on purpose.
    stage = write_stage(
        tmp_path / "s", {"a.csv": "h\n1,1,,,,,,,", "b.csv.gz": "not compressed"}
    )
    with pytest.raises(PythonException):
        append_stage(warehouse, stage, "failed", None)
    assert append_stage(warehouse, stage, "again", "a.csv") == "again"
    warehouse.update_once(model.RAW_BOOKS, "rewritten", lambda df: df)
    warehouse.reclaim(model.RAW_BOOKS)
    assert append_stage(warehouse, stage, "failed", "a.csv") is None
    assert warehouse.read(model.RAW_BOOKS).count() == 1
