"""Table definitions for the book warehouse: layers, schemas and keys."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfhouse.sources.warehouse import Table

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by nullable ``extra_columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in extra_columns.items()]
    )


# Schema of a catalogue record, in CSV column order.
BOOK_RECORD_SCHEMA = columns(
    row_index=LONG,
    book_id=LONG,
    authors=TEXT,
    original_publication_year=DOUBLE,
    title=TEXT,
    language_code=TEXT,
    average_rating=DOUBLE,
    image_url=TEXT,
    description=TEXT,
)
ENRICHMENT_SCHEMA = columns(ai_sentiment=DOUBLE, ai_summary=TEXT)

RAW_BOOKS = Table("bronze", "raw_books", BOOK_RECORD_SCHEMA)
REJECTED_RECORDS = Table(
    "bronze",
    "rejected_records",
    columns(
        file_id=LONG, file_name=TEXT, reason=TEXT, bad_column=TEXT, record_text=TEXT
    ),
)

DIM_LANGUAGE = Table(
    "silver",
    "dim_language",
    columns(language_key=LONG, language_code=TEXT, language_name=TEXT),
)
DIM_YEAR = Table(
    "silver",
    "dim_publication_year",
    columns(year_key=LONG, publication_year=LONG, decade=TEXT, century=TEXT),
)
DIM_BOOK = Table(
    "silver",
    "dim_book",
    columns(book_key=LONG, book_id=LONG, title=TEXT, image_url=TEXT, description=TEXT),
)
DIM_AUTHOR = Table("silver", "dim_author", columns(author_key=LONG, author_name=TEXT))
BRIDGE = Table("silver", "bridge_book_author", columns(book_key=LONG, author_key=LONG))
FACTS = Table(
    "silver",
    "fact_book_ratings",
    columns(
        fact_key=LONG,
        book_key=LONG,
        language_key=LONG,
        year_key=LONG,
        average_rating=DOUBLE,
    ),
)

_METRICS_SCHEMA = columns(
    total_books=LONG, avg_rating=DOUBLE, min_rating=DOUBLE, max_rating=DOUBLE
)
AUTHOR_PERFORMANCE = Table(
    "gold",
    "gold_author_performance",
    columns(
        DIM_AUTHOR.schema,
        _METRICS_SCHEMA,
        rating_range=DOUBLE,
        first_publication_year=LONG,
        last_publication_year=LONG,
        career_span_years=LONG,
    ),
)
LANGUAGE_SUMMARY = Table(
    "gold",
    "gold_language_summary",
    columns(
        DIM_LANGUAGE.schema,
        _METRICS_SCHEMA,
        rating_stddev=DOUBLE,
        rating_vs_overall_avg=DOUBLE,
    ),
)
PUBLICATION_TRENDS = Table(
    "gold",
    "gold_publication_trends",
    columns(DIM_YEAR.schema, _METRICS_SCHEMA, rating_stddev=DOUBLE),
)
DECADE_SUMMARY = Table(
    "gold",
    "gold_decade_summary",
    columns(columns(decade=TEXT, century=TEXT), _METRICS_SCHEMA),
)

DIMENSIONS = (DIM_LANGUAGE, DIM_YEAR, DIM_BOOK, DIM_AUTHOR)
SILVER = (*DIMENSIONS, BRIDGE, FACTS)
GOLD = (AUTHOR_PERFORMANCE, LANGUAGE_SUMMARY, PUBLICATION_TRENDS, DECADE_SUMMARY)
CORE_TABLES = (RAW_BOOKS, *SILVER, *GOLD)

PRIMARY_KEYS = {
    DIM_LANGUAGE: "language_key",
    DIM_YEAR: "year_key",
    DIM_BOOK: "book_key",
    DIM_AUTHOR: "author_key",
    FACTS: "fact_key",
}

# The dimensions each table references. A foreign key has the same name as its primary key.
FOREIGN_KEYS = {
    BRIDGE: (DIM_BOOK, DIM_AUTHOR),
    FACTS: (DIM_BOOK, DIM_LANGUAGE, DIM_YEAR),
}
