"""Byte-pair encoding tests: parity with tiktoken and lossless round trips."""

import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfhouse.llm import queries
from shelfhouse.llm.byte_pairs import Tokenizer, decode_ids, encode_texts
from shelfhouse.llm.inputs import load_tokenizer
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, table


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def make_tiktoken_encoder(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer)


def assert_encodes(tokenizer, reference_encoder, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_encoder(text) for text in texts]
    assert tokenizer.decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab 'st\n\t\x00\x1c\x85 é1=-"), min_size=1, max_size=5)
)
def test_matches_tiktoken_on_arbitrary_text(tokenizer, expected_ids, texts):
    assert_encodes(tokenizer, expected_ids, texts)


def test_matches_tiktoken_on_assigned_code_points(tokenizer, expected_ids):
    characters = (chr(code_point) for code_point in range(0x20000))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    assert_encodes(tokenizer, expected_ids, [f"a{c}1{c}.  {c}'s" for c in assigned])


def test_matches_tiktoken_on_short_and_long_pretokens(tokenizer, expected_ids):
    rng = random.Random(0)
    sizes = [*range(1, 70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = ["".join(rng.choices("etaoinsh", k=size)) for size in sizes]
    texts += [
        char * size for char in ("a", " ", "=", "0", "漢", "\x00") for size in sizes
    ]
    assert_encodes(tokenizer, expected_ids, [*texts, "<|endoftext|>"])


def test_ties_merge_leftmost_first_and_in_vocabulary_pretokens_skip_merging():
    merges = [b"aa", b"ab", b"aab", b"xyz"]
    ranks = {
        token: n for n, token in enumerate([*(bytes([b]) for b in range(256)), *merges])
    }
    toy_tokenizer = Tokenizer.from_ranks(ranks)
    ids = toy_tokenizer.encode(pa.array(["aaa", "aaab", "xyz"]))
    assert ids.to_pylist() == [[256, 97], [256, 257], [259]]
    assert_encodes(
        toy_tokenizer,
        make_tiktoken_encoder(toy_tokenizer),
        ["aaaab", "xyzxyz", "a" * 1001 + "b"],
    )
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_ranks({b"a": 0})


def test_round_trip_query_reports_token_id_and_text_digests(
    spark, corpus_dir, expected_ids
):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        hash_inputs = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    rows = read_rows(corpus_dir, "documents")
    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"] or "")) for row in rows
    ]
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark, tokenizer):
    rows = [(1, "héllo", "old"), (1, "héllo", "old"), (None, None, None)]
    docs = table(spark, rows, "doc_id long, text string, token_ids string")
    decoded = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert_same_rows(
        decoded.selectExpr("string(decoded)"), [("héllo",), ("héllo",), ("",)]
    )
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    rows = [
        (None,),
        ([],),
        ([0, None],),
        ([-1],),
        ([2**40],),
        ([len(tokenizer.ranks)],),
    ]
    decoded = decode_ids(table(spark, rows, "token_ids array<long>"), tokenizer)
    assert [row.decoded for row in decoded.collect()] == [
        b"",
        b"",
        None,
        None,
        None,
        None,
    ]
