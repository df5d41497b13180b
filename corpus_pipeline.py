"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes the output of the previous stage and the corpus directory, which contains the
labelled documents and the benchmark. All stages but the last preserve their input columns. Every
stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from shelfhouse.functions.columns import get_unused_column_name
from shelfhouse.llm.byte_pairs import encode_and_decode
from shelfhouse.llm.decontamination import drop_contaminated
from shelfhouse.llm.inputs import load_tokenizer, read_corpus
from shelfhouse.llm.quality_rules import drop_low_quality_documents, fit_quality_trees
from shelfhouse.llm.queries import token_digests
from shelfhouse.llm.secret_scan import redact_secrets
from shelfhouse.llm.simhash import drop_near_duplicates
from shelfhouse.session import build_session
from shelfhouse.sources.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    training_dfs = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality_documents(docs, fit_quality_trees(*training_dfs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping each group's lowest id. Texts without words form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted rows only."""
    original_col = get_unused_column_name("before", docs)
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")))
    new_length = when(col("text") != col(original_col), length("text").cast("long"))
    return redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        original_col
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and digests to verify the round trip."""
    return encode_and_decode(docs, load_tokenizer()).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted
    once the next stage completes.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
