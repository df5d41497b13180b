"""Load the corpus tables, each stored as ``<data_dir>/<name>.parquet``, and the tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from shelfhouse.llm.byte_pairs import Tokenizer
from shelfhouse.sources.scans import repartition_if_small

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning small tables to use idle cores."""
    return repartition_if_small(
        spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
