"""Build small input tables for tests."""

from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfhouse.model import BOOK_RECORD_SCHEMA
from shelfhouse.sources.inputs import INPUT_SCHEMAS
from shelfhouse.sources.scratch import materialize

HEADER = ",".join(BOOK_RECORD_SCHEMA.names)


def book(
    book_id, authors=None, year=None, rating=None, language=None, **extra_columns
) -> dict:
    """Build a catalogue record. Omitted columns are null."""
    return {
        "book_id": book_id,
        "authors": authors,
        "original_publication_year": year,
        "average_rating": rating,
        "language_code": language,
        **extra_columns,
    }


def _make_arrow_table(table_name: str, rows: list) -> pyarrow.Table:
    schema = INPUT_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list, table_name: str = "raw_books"
) -> DataFrame:
    """Create a DataFrame from dicts or tuples using the schema of an input table."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def generate_books(spark: SparkSession, count: int) -> DataFrame:
    """Materialize ``count`` books with ids from 0, each with 20 words hash-sampled from 500."""
    words = "transform(sequence(1, 20), n -> concat('word', pmod(hash(id, n), 500)))"
    description = f"array_join({words}, ', ') AS description"
    books_df = spark.range(0, count, 1, 1).selectExpr("id AS book_id", description)
    return materialize(books_df.to(BOOK_RECORD_SCHEMA))


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        table = _make_arrow_table(table_name, tables.get(table_name, []))
        pyarrow.parquet.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "raw_books") -> list[dict]:
    """Read an input table as a list of dicts."""
    return pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_stage(stage_dir: Path, files: dict[str, str]) -> str:
    """Write ``files`` verbatim. Keys are paths relative to ``stage_dir``."""
    stage_dir.mkdir(parents=True, exist_ok=True)
    for relative_path, text in files.items():
        (stage_dir / relative_path).parent.mkdir(exist_ok=True)
        (stage_dir / relative_path).write_bytes(text.encode())
    return str(stage_dir)


def names_of(record: dict) -> set[str]:
    """Return the distinct author names in a record."""
    return {name.strip(" ") for name in (record["authors"] or "").split(",")} - {""}
