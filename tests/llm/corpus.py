"""Synthetic texts and small tables for the corpus operator tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba co de fi gu ha ke li mo nu pa re si to vu wa yo zé an er ön os".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS\n",
    "ÉCOLE École no break \x1c \x85 \x00 nul\x00",
    "😀 👩‍👩‍👧 漢字かな交じり文 İstanbul ß",
    "a b c a b c a b c\na b c\na b c\n\n\n a b c\r\na b c\r\n",
    "x" * 70_000,
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, determined by ``seed``."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not words or "." in words[-1] else word
        words.append(word + rng.choice(["", "", "", "", "", "", "", ",", ".", ".\n"]))
    return " ".join(words).replace("\n ", "\n")


def generate_low_quality_text(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or formatted like a navigation menu."""
    words = generate_prose(seed).split()
    variants = (
        " ".join(f"{word.upper()}!!" for word in words),
        "### ".join(words),
        " | ".join(words),
    )
    return variants[seed % 3]


def split_on_whitespace(text: str | None, lowered: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace, optionally lowercasing A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lowered else text
    )


def table(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def run_on_documents(sql: str, rows: list[dict]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with ``rows`` as ``documents`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows))
        result = connection.sql(sql)
        return result.columns, result.fetchall()
