"""Test warehouse workflows end to end through the CLI."""

import pytest

from shelfhouse import Warehouse
from shelfhouse.cli import main
from shelfhouse.model import DIM_AUTHOR
from tests import example
from tests.builders import write_inputs, write_stage


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_load_search_and_audit_workflow(spark, run, tmp_path):
    initial_stage = write_stage(tmp_path / "first", {"books.csv": example.INITIAL_CSV})
    incremental_stage = write_stage(
        tmp_path / "later", {"book_incremental.csv": example.INCREMENTAL_CSV}
    )
    word_lists_dir = write_inputs(tmp_path / "words", **example.WORD_LISTS)
    common_args = ["--warehouse", tmp_path / "warehouse", "--name", "shop"]

    assert "|bronze|raw_books|6|" in run(
        "full-load", *common_args, "--stage", initial_stage
    )
    assert "|bad_number|book_id|6,bad,X" in run(
        "quarantine", *common_args, "--stage", initial_stage
    )
    assert "|6|" in run("index", *common_args)
    assert "|AFTERLOAD|dim_book|9|" in run(
        "increment", *common_args, "--stage", incremental_stage, "--load-id", "w1"
    )
    assert "|10|" in run("index", *common_args, "--load-id", "w1")
    assert "|11|4|4|" in run("enrich", *common_args, "--word-lists", word_lists_dir)
    assert "|romance|1|50001|" in run("search", *common_args, "romance")
    request = '{"query": "romance", "columns": ["title"], "limit": 1}'
    assert "|1|true|1|50001|" in run("search", *common_args, "--json", request, "{")
    run("index", *common_args, "--load-id", "w1", "--relations")
    assert "|romance|1|50001|" in run(
        "search", *common_args, "romance", "--by-meaning", "--column", "title"
    )
    assert "|year|2023|21st|true|" in run(
        "expect", *common_args, "--author", "Di Fox", "--year", 2023
    )
    assert "notinGold:1700s" in run(
        "expect", *common_args, "--decade", "1700s", status=1
    )
    assert "|1|AnnLee|4|4.13|33|" in run("report", *common_args, "top_authors")
    assert "|kor|kor|w1|" in run(
        "sql", *common_args, "SELECT * FROM shop_silver.dim_language"
    )

    run("audit", *common_args)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "shop")
    warehouse.append_once(DIM_AUTHOR, "doubled", warehouse.read(DIM_AUTHOR))
    assert "dim_author.author_key" in run("audit", *common_args, status=1)


def test_run_command_uses_built_in_word_lists(run, tmp_path):
    initial_stage = write_stage(tmp_path / "first", {"books.csv": example.INITIAL_CSV})
    incremental_stage = write_stage(
        tmp_path / "later", {"book_incremental.csv": example.INCREMENTAL_CSV}
    )
    common_args = ["--warehouse", tmp_path / "warehouse", "--name", "whole"]
    output = run(
        "run",
        *common_args,
        "--stage",
        initial_stage,
        "--increment-stage",
        incremental_stage
    )
    assert "|most_positive|1|Alpha|0.5|" in output and "|search_3|1|Beta|" in output


def test_lists_and_runs_built_in_query(spark, run, sample_dir, tmp_path):
    assert "top_authors:Thetenbest-rated" in run("queries")
    run("query", "top_authors", "--data", sample_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
