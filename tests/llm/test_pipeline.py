"""Test the corpus pipeline end to end, and each stage on edge-case rows."""

import pyarrow as pa
import pytest

import corpus_pipeline
from shelfhouse.llm.inputs import CORPUS_SCHEMAS, load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_low_quality_text, generate_prose, table

QUESTION = generate_prose(900, 30)
# This is a fake credential used only for testing.
TEXT_WITH_SECRET = f"{generate_prose(901)} password=correct-horse-9"
REDACTED_TEXT = f"{generate_prose(901)} password=[SECRET]"
CLEAN_TEXTS = {n: generate_prose(n, 400) for n in range(80) if n % 4}
DIRTY_TEXTS = {
    **{n: generate_low_quality_text(n) for n in range(0, 80, 4)},
    100: generate_low_quality_text(100),
    101: None,
    102: CLEAN_TEXTS[1],
    103: CLEAN_TEXTS[2] + " indeed",
    104: f"{generate_prose(104)} {QUESTION}",
    105: TEXT_WITH_SECRET,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (CLEAN_TEXTS | DIRTY_TEXTS).items()
    tables = {
        "documents": [(n, text, "en", "web", len(text or "")) for n, text in texts],
        "labels": [(n, int(n in CLEAN_TEXTS), 0) for n in range(70)],
        "benchmark": [(1, QUESTION)],
    }
    path = tmp_path_factory.mktemp("pipeline")
    for name, rows in tables.items():
        table(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = (
        load_tokenizer().decode(pa.array([row.token_ids for row in rows])).to_pylist()
    )
    actual = [(row.doc_id, text.decode()) for row, text in zip(rows, texts)]
    assert_same_rows(actual, (CLEAN_TEXTS | {105: REDACTED_TEXT}).items())


EDGE_CASE_SCHEMA = f"{CORPUS_SCHEMAS['documents']}, kept int, key int, n_tokens int, `a.b` map<int, int>"
TEXTS = [
    (1, CLEAN_TEXTS[1]),
    (1, CLEAN_TEXTS[1]),
    (None, generate_prose(7, 30_000)),
    (2, None),
    (3, ""),
    (500, TEXT_WITH_SECRET),
]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [1, 1, None, 500],
    "near_duplicates": [1, None, 2, 500],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = table(
        spark,
        [(*row, None, None, None, 7, 8, 9, [(1, 2)]) for row in TEXTS],
        EDGE_CASE_SCHEMA,
    )
    result_df = stage(spark, docs, folder)
    rows = result_df.collect()
    assert_same_rows(
        zip(row.doc_id for row in rows),
        zip(EXPECTED_RETAINED_IDS.get(name, [n for n, _ in TEXTS])),
    )
    if name != "byte_pair_encoding":
        assert result_df.dtypes == docs.dtypes
        assert all(row[5:] == (7, 8, 9, {1: 2}) for row in rows)
    if name == "secret_scan":
        assert {row.n_chars for row in rows} == {None, len(REDACTED_TEXT)}
    assert stage(spark, table(spark, [], EDGE_CASE_SCHEMA), folder).collect() == []
