"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF has fewer than 200 weights and is trained on a bounded sample of labelled pages, with block
features computed in Spark. Extraction is a single pass over whole pages with no shuffle.
"""

from collections.abc import Mapping
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, split, transform, xxhash64

from shelfhouse.llm.block_features import EDGE_KINDS, extract_block_features
from shelfhouse.llm.crf import SequenceBatch, Crf, fit_crf
from shelfhouse.llm.frames import (
    sample_keys_by_hash,
    sanitise_text,
    with_computed_columns,
)
from shelfhouse.llm.html_blocks import parse_page

MAX_TRAINING_PAGES = 2000


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    html_column: str = "html",
    text_column: str = "text",
) -> Crf:
    """Train a CRF on up to ``max_pages`` pages, sampled by hash and labelled with their main text.

    Blocks are aligned with the lines of that text, and a null text marks a page with no article.
    Pages are deduplicated. A model trained on empty input extracts no text from any page.
    """
    pages = labelled_pages.select(
        sanitise_text(html_column).alias("html"),
        sanitise_text(text_column).alias("text"),
    )
    pages = pages.withColumn("draw", xxhash64("html", "text"))
    sampled_keys = sample_keys_by_hash(pages.select("draw"), max_pages)
    sample = pages.join(broadcast(sampled_keys), "draw").distinct()

    schema = "blocks array<string>, features array<array<string>>, edges array<long>"
    features_df = with_computed_columns(sample, col("html"), _featurise_pages, schema)
    hashed_columns = {
        name: transform(texts, lambda text: xxhash64(text))
        for name, texts in (("blocks", col("blocks")), ("text", split("text", "\n")))
    }
    train_pdf = (
        features_df.withColumns(hashed_columns)
        .drop("html")
        .toArrow()
        .sort_by("draw")
        .to_pandas()
    )
    labels = chain.from_iterable(
        map(_align_block_labels, train_pdf["blocks"], train_pdf["text"])
    )
    return fit_crf(
        _build_sequence_batch(train_pdf), np.fromiter(labels, int), len(EDGE_KINDS)
    )


def _align_block_labels(blocks: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Label blocks that align with ``lines`` as 1 and all others as 0.

    Sequence alignment avoids matching a menu item that has the same text as a heading.
    """
    labels = np.zeros(len(blocks), int)
    for start, _, size in SequenceMatcher(
        None, list(blocks), list(lines)
    ).get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def extract_main_text(
    pages: DataFrame, model: Crf, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks in order, one per line.

    Character references are decoded and whitespace within a block is collapsed. A line break ends
    a block. Null or empty pages, and pages with no article, produce an empty string. All rows are
    preserved, including duplicates.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        page_features = _featurise_pages(htmls)
        sequences = _build_sequence_batch(page_features)
        labels = np.split(model.decode(sequences), np.cumsum(sequences.lengths))
        return {
            "text": [
                "\n".join(compress(*page))
                for page in zip(page_features["blocks"], labels)
            ]
        }

    return with_computed_columns(
        pages, sanitise_text(html_column), extract_batch, "text string"
    )


def _featurise_pages(htmls: pa.Array) -> dict[str, list]:
    page_features = {"blocks": [], "features": [], "edges": []}
    for page in map(parse_page, htmls.to_pylist()):
        features, edges = extract_block_features(page)
        page_features["blocks"].append([block.text for block in page.blocks])
        page_features["features"].append(features)
        page_features["edges"].append(edges)
    return page_features


def _build_sequence_batch(page_features: Mapping) -> SequenceBatch:
    return SequenceBatch(
        list(chain.from_iterable(page_features["features"])),
        np.fromiter(chain.from_iterable(page_features["edges"]), int),
        np.fromiter(map(len, page_features["edges"]), int),
    )
