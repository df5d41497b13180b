"""The input tables of the catalogue, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.model import BOOK_RECORD_SCHEMA, INT, LONG, TEXT, TIME, columns

INPUT_SCHEMAS = {
    "raw_books": BOOK_RECORD_SCHEMA,
    "incoming_books": columns(BOOK_RECORD_SCHEMA, delivery_no=INT, changed_at=TIME),
    "stage_files": columns(
        file_id=LONG, stage_name=TEXT, file_name=TEXT, uploaded_at=TIME, file_text=TEXT
    ),
    "sentiment_labels": columns(label_id=LONG, book_id=LONG, sentiment=INT),
    "search_log": columns(
        response_id=LONG, request_id=LONG, answered_at=TIME, response_json=TEXT
    ),
    "search_requests": columns(request_id=LONG, request_json=TEXT),
    "opinion_words": columns(word=TEXT, polarity=INT),
    "stop_words": columns(word=TEXT),
    "book_themes": columns(tag_id=LONG, book_id=LONG, theme=TEXT),
    "search_themes": columns(request_id=LONG, theme=TEXT),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
