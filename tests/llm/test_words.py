"""Test the array helpers used by the text operators against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfhouse.llm.arrays import sort_with_indices, hash_tuples
from shelfhouse.llm.words import hash_words
from tests.llm.corpus import split_on_whitespace

# Words that differ only by one byte or in length, covering all lengths around the packing limits.
NEAR_IDENTICAL_WORDS = " ".join(
    "a" * position + char + "a" * (size - position)
    for size in range(20)
    for position in range(size + 1)
    for char in "ab\0"
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0\x08\t\n\x0b\x0c\r\x0e\x1f \x85\xa0é語")))
@example([NEAR_IDENTICAL_WORDS, "", NEAR_IDENTICAL_WORDS[::-1]])
def test_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["left out", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_on_whitespace(text)]
    assert counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(2**63, 2**63 + 3)))
def test_sorts_values_that_differ_only_in_low_bits(values):
    sorted_values, indices = sort_with_indices(np.array(values, np.uint64))
    assert sorted_values.tolist() == sorted(values)
    assert indices.tolist() == sorted(range(len(values)), key=values.__getitem__)


def test_tuple_hash_extends_prefix_hash():
    columns = np.random.default_rng(0).integers(0, 2**64, (3, 50_000), np.uint64)
    hashes = hash_tuples(columns)
    assert (hashes == hash_tuples([hash_tuples(columns[:2]) + columns[2]])).all()
    assert (hashes[::-1] == hash_tuples(columns[:, ::-1])).all()
