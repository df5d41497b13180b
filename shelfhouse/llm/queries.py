"""Predefined queries that each apply one operator to a full corpus table.

Every query takes ``(spark, data_dir)``. ``queries_sql`` provides reference DuckDB SQL for the
model-independent columns, and the tests compare the query results against it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from shelfhouse.llm.byte_pairs import encode_and_decode
from shelfhouse.llm.decontamination import find_contamination
from shelfhouse.llm.inputs import load_tokenizer, read_corpus
from shelfhouse.llm.language_model import score_texts, train_language_model
from shelfhouse.llm.neighbour_voting import fit_voting_model, score_by_neighbours
from shelfhouse.llm.quality_rules import assess_quality, fit_quality_trees
from shelfhouse.llm.simhash import find_near_duplicate_groups

MIN_QUALITY_SCORE = 0.7


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Kneser-Ney trigram model trained on an 80% split."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, 5))
    model = train_language_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10").alias("score"),
        "perplexity",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenised = encode_and_decode(_read_texts(spark, data_dir), load_tokenizer())
    return tokenised.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of comma-joined ``token_ids`` and ``decoded``."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document using the fixed rules and trees trained on the quality labels."""
    docs = _read_texts(spark, data_dir)
    forest = fit_quality_trees(docs, read_corpus(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(docs, forest)
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its labelled neighbours, with a quarter of the labels held out."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_voting_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_by_neighbours(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
