"""Fixtures for the corpus operator tests."""

import pytest

from shelfhouse.llm.inputs import CORPUS_SCHEMAS
from tests.builders import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table


@pytest.fixture(scope="session")
def corpus_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample corpus plus edge-case texts, a very long document and near-duplicates."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 40_000),
        *(generate_prose(2, size) for size in range(300, 330, 2)),
    ]
    edge_case_rows = [(-n, text, None, None, None) for n, text in enumerate(texts, 1)]
    for name, schema in CORPUS_SCHEMAS.items():
        rows = [tuple(row.values()) for row in read_rows(sample_dir, name)]
        rows += edge_case_rows if name == "documents" else []
        table(spark, rows, schema).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Force large-table code paths: no size-based broadcast, and Bloom filters before shuffles."""
    monkeypatch.setattr("shelfhouse.sources.scans.TINY_SCAN_BYTES", -1)
    monkeypatch.setattr("shelfhouse.sources.scans.SMALL_SCAN_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
