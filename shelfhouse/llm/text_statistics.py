"""Exact word and line statistics for each text in a batch."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfhouse.llm.arrays import run_ids_from_lengths
from shelfhouse.llm.words import WordBatch, split_words

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that occurs twice or more, the first included",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end like a sentence",
    "n_digits": "characters out of 0 to 9",
    "n_exclamations": "characters out of ! ?",
    "n_punctuation": "characters out of . , ; :",
    "n_upper_words": "words with capitals and no small letters",
    "n_letter_words": "words of letters only",
    "n_short_words": "words of at most three letters and nothing else",
    "n_stutters": "words that equal the one before",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
}

_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_punctuation": b".,;:",
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text. Words and lines are compared by exact match."""
    counts = (
        _compute_character_counts(texts)
        | _compute_word_counts(split_words(texts))
        | _compute_line_counts(texts)
    )
    return {name: counts[name].astype(np.int64) for name in STATISTICS}


def _compute_character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    class_by_byte = bytearray(256)
    for class_id, members in enumerate(_COUNTED_CHARACTERS.values(), 1):
        for byte in members:
            class_by_byte[byte] = class_id
    class_ids = np.frombuffer(b"".join(encoded).translate(class_by_byte), np.uint8)
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(class_ids == class_id), ends), prepend=0
        )
        for class_id, name in enumerate(_COUNTED_CHARACTERS, 1)
    }


def _compute_word_counts(words: WordBatch) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
    is_alpha = pc.utf8_is_alpha(words.distinct).to_numpy(zero_copy_only=False)
    text_word_codes = _factorise_pairs(words.rows, words.codes)
    occurrences = np.bincount(text_word_codes)[text_word_codes]
    top_word_count = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_count, words.rows, occurrences)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths[words.codes]),
        "n_upper_words": words.total(is_upper[words.codes]),
        "n_letter_words": words.total(is_alpha[words.codes]),
        "n_short_words": words.total((is_alpha & (lengths <= 3))[words.codes]),
        "n_stutters": words.total(np.diff(text_word_codes, prepend=-1) == 0),
        "n_distinct_words": words.total(_is_first_occurrence(text_word_codes)),
        "n_repeat_words": words.total(_in_repeated_window(text_word_codes)),
        "top_word_count": top_word_count,
    }


def _in_repeated_window(text_word_codes: np.ndarray) -> np.ndarray:
    """Flag the words that belong to a repeated trigram.

    Texts share no word codes, so a trigram that spans two texts never repeats.
    """
    trigrams = _factorise_pairs(
        _factorise_pairs(text_word_codes[:-2], text_word_codes[1:-1]),
        text_word_codes[2:],
    )
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    covered = np.zeros(len(text_word_codes), bool)
    for offset in range(3):
        covered[starts + offset] = True
    return covered


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    rows = run_ids_from_lengths(pc.list_value_length(split).to_numpy())
    trimmed = pc.ascii_rtrim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    ends_sentence = pc.not_equal(pc.utf8_rtrim(trimmed, '.!?"”。'), trimmed)
    is_first = _is_first_occurrence(
        _factorise_pairs(rows, lines.dictionary_encode().indices.to_numpy())
    )
    return {
        "n_lines": np.bincount(rows, has_word),
        "n_dup_lines": np.bincount(rows, has_word & ~is_first),
        "n_ended_lines": np.bincount(
            rows, ends_sentence.to_numpy(zero_copy_only=False)
        ),
    }


def _factorise_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair of 31-bit values, in order of appearance."""
    return pd.factorize(first << 32 | second)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code returned by ``_factorise_pairs``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
