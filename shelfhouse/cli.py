"""Load, audit, search and query a book warehouse from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfhouse.jobs import audits, bronze, gold, loads, reporting, search_index
from shelfhouse.model import RAW_BOOKS, REJECTED_RECORDS
from shelfhouse.operators.ranking import RANK
from shelfhouse.plans import records, search, semantic_search, silver
from shelfhouse.plans.enrichment import Enricher
from shelfhouse.queries import all_queries, common
from shelfhouse.session import build_session
from shelfhouse.sources import english
from shelfhouse.sources.scratch import materialize
from shelfhouse.sources.warehouse import Warehouse
from shelfhouse.streaming.loading import start_stage_ingestion

_EXPECTED_KINDS = ("author", "year", "decade")


class AuditFailedError(Exception):
    """Raised when a key constraint is violated or an expected value is missing."""


def _create_enricher(spark: SparkSession, word_lists_dir: str | None) -> Enricher:
    if word_lists_dir:
        return common.create_enricher(spark, word_lists_dir)
    return Enricher(english.opinion_words(spark), english.stop_words(spark))


def _cmd_full_load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Create or overwrite Bronze, Silver and Gold from a directory of CSV files."""
    return loads.full_load(warehouse, options.stage)


def _cmd_increment(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Incrementally load new staged files. If interrupted, rerun with the same load id."""
    labels = silver.FULL_LABELS if options.full_labels else silver.SHORT_LABELS
    load_kwargs = {"first_id": options.first_id, "labels": labels}
    stage, load_id = options.stage, options.load_id
    return loads.run_incremental_load(
        warehouse, stage, load_id, options.file_name, **load_kwargs
    )


def _cmd_rebuild(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Rebuild Silver and Gold from all of Bronze. Surrogate keys are reassigned."""
    loads.rebuild(warehouse)
    return audits.row_counts(warehouse)


def _cmd_watch(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Ingest each file that lands in a stage exactly once."""
    stream_args = options.every, options.to_gold, options.reclaim
    start_stage_ingestion(warehouse, options.stage, *stream_args).awaitTermination()
    return audits.row_counts(warehouse, warehouse.tables())


def _cmd_quarantine(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Quarantine and show the staged records that a load rejects."""
    bronze.quarantine_stage(warehouse, options.stage)
    return warehouse.read(REJECTED_RECORDS)


def _cmd_enrich(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Add missing sentiment scores and summaries for the descriptions in Bronze."""
    bronze.enrich_bronze(
        warehouse, _create_enricher(warehouse.spark, options.word_lists)
    )
    return reporting.REPORTS["enrichment_coverage"](warehouse)


def _cmd_index(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build the search index from Bronze, or add a single Bronze load to it."""
    if options.load_id:
        new_books_df = warehouse.read(RAW_BOOKS, [options.load_id])
        search_index.refresh_index(warehouse, new_books_df, options.load_id)
    else:
        search_index.build_index(warehouse, warehouse.read(RAW_BOOKS))
    if options.relations:
        search_index.build_term_relations(warehouse)
    return search_index.open_index(warehouse).doc_total.toDF("documents")


def _cmd_search(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find books by keyword or semantic search, or serve JSON requests."""
    queries_df = search.create_query_table(warehouse.spark, options.text)
    if options.json:
        requests_df = queries_df.toDF("request_id", "request_json")
        return search_index.serve_requests(warehouse, requests_df).orderBy("request_id")
    index = search_index.open_index(warehouse)
    if options.by_meaning:
        queries_df = queries_df.withColumn("limit", lit(options.limit))
        relations_df = warehouse.read(search_index.RELATIONS)
        hits_df = semantic_search.search_with_expansion(index, relations_df, queries_df)
    else:
        hits_df = index.search(queries_df, options.limit)
    output_cols = [
        "query",
        RANK,
        "book_id",
        "score",
        *(options.column or search.SEARCHED_COLUMNS),
    ]
    return hits_df.orderBy("query_id", RANK).select(output_cols)


def _cmd_report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a predefined report against the warehouse tables."""
    return reporting.REPORTS[options.report](warehouse)


def _cmd_audit(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Validate Silver's primary and foreign keys. Exit with status 1 on any violation."""
    snapshot = audits.read_silver_snapshot(warehouse)
    pk_df = audits.audit_primary_keys(snapshot).selectExpr(
        "*", "null_keys + repeated_keys AS faults"
    )
    fk_df = audits.audit_foreign_keys(snapshot).selectExpr("*", "orphan_rows AS faults")
    results_df = materialize(pk_df.unionByName(fk_df, allowMissingColumns=True))
    if violations := results_df.filter("faults > 0").collect():
        keys = ", ".join(f"{row.table_name}.{row.key_column}" for row in violations)
        raise AuditFailedError(f"broken keys: {keys}")
    return results_df


def _cmd_expect(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Check that authors, years and decades exist in Gold. Exit with status 1 if any is missing."""
    values = [
        (kind, value) for kind in _EXPECTED_KINDS for value in getattr(options, kind)
    ]
    expected_df = warehouse.spark.createDataFrame(
        values, "kind string, expected_value string"
    )
    results_df = gold.check_expected_values(warehouse, expected_df)
    if missing := results_df.filter("NOT found").collect():
        raise AuditFailedError(
            f"not in Gold: {', '.join(row.expected_value for row in missing)}"
        )
    return results_df


def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run SQL over the tables <name>_bronze.*, <name>_silver.* and <name>_gold.*."""
    return warehouse.spark.sql(options.statement)


def _cmd_run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run the full and incremental loads, enrichment and indexing, then show the main reports."""
    enricher = _create_enricher(warehouse.spark, options.word_lists)
    df = reporting.run_full_pipeline(
        warehouse, options.stage, options.increment_stage, enricher
    )
    return df.orderBy("report", RANK)


def _build_parser() -> ArgumentParser:
    base_parser = ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    base_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print (default: 50)"
    )
    parser = ArgumentParser(prog="shelfhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[base_parser], help=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--name", default="books", help="prefix of the three schemas"
        )
        for option in ("--warehouse", *path_options):
            subparser.add_argument(option, required=True, metavar="FOLDER")
        return subparser

    run_cmd = add_command("run", _cmd_run, "--stage", "--increment-stage")
    add_command("full-load", _cmd_full_load, "--stage")
    increment_cmd = add_command("increment", _cmd_increment, "--stage")
    increment_cmd.add_argument(
        "--load-id", required=True, help="a name for this increment"
    )
    increment_cmd.add_argument("--file-name", default=bronze.INCREMENT_FILE)
    increment_cmd.add_argument(
        "--first-id", type=int, default=records.FIRST_INCREMENT_ID
    )
    increment_cmd.add_argument(
        "--full-labels", action="store_true", help="label as a full load does"
    )
    watch_cmd = add_command("watch", _cmd_watch, "--stage")
    watch_cmd.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    watch_cmd.add_argument(
        "--to-gold", action="store_true", help="apply each file as an increment"
    )
    watch_cmd.add_argument(
        "--reclaim", action="store_true", help="remove the Gold that it replaces"
    )
    add_command("rebuild", _cmd_rebuild)
    add_command("quarantine", _cmd_quarantine, "--stage")
    for enrichment_cmd in (run_cmd, add_command("enrich", _cmd_enrich)):
        help_text = "holds opinion_words.parquet and stop_words.parquet (default: small English lists)"
        enrichment_cmd.add_argument("--word-lists", metavar="FOLDER", help=help_text)
    index_cmd = add_command("index", _cmd_index)
    index_cmd.add_argument("--load-id")
    index_cmd.add_argument(
        "--relations", action="store_true", help="prepare for search by meaning"
    )
    search_cmd = add_command("search", _cmd_search)
    search_cmd.add_argument("text", nargs="+", help="one or more queries")
    search_cmd.add_argument("--limit", type=int, default=5)
    search_cmd.add_argument(
        "--column", action="append", choices=search.SEARCHED_COLUMNS
    )
    mode_group = search_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--by-meaning", action="store_true", help="needs 'index --relations'"
    )
    mode_group.add_argument(
        "--json", action="store_true", help="each text is a JSON request"
    )
    expect_cmd = add_command("expect", _cmd_expect)
    for kind in _EXPECTED_KINDS:
        expect_cmd.add_argument(f"--{kind}", action="append", default=[])
    add_command("report", _cmd_report).add_argument("report", choices=reporting.REPORTS)
    add_command("audit", _cmd_audit)
    add_command("sql", _sql).add_argument("statement")

    query_cmd = subparsers.add_parser(
        "query", parents=[base_parser], help="Run a ready-made query."
    )
    query_cmd.add_argument("query", choices=all_queries(), metavar="query")
    query_cmd.add_argument(
        "--data", required=True, metavar="FOLDER", help="folder of input tables"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    spark = build_session()
    try:
        if options.command == "query":
            result_df = all_queries()[options.query](spark, options.data)
        else:
            result_df = options.action(
                Warehouse(spark, options.warehouse, options.name), options
            )
    except AuditFailedError as error:
        print(error)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)
    return 0
