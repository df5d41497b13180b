"""Test secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from shelfhouse.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    run_randomness_tests,
)
from tests.llm.corpus import documents, generate_prose, table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_SECRET_STRINGS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "com/example/project/src/main/java",
    "maximum_number_of_open_connections",
    "2024-01-15-release-notes-version-2",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "100000000000000000000000",
    "-" * 80,
]


def keys(encoding, length, count, seed=0):
    rng = random.Random(seed)
    alphabet = "".join(ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def reference_secret_spans(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in spans
    ]


def test_chi_squared_tail_matches_known_critical_values():
    for dof, critical_value in {
        1: 3.841,
        2: 5.991,
        8: 15.507,
        15: 24.996,
        61: 80.232,
    }.items():
        tail = chi_squared_tail(np.array([0, critical_value, 1e9]), dof)
        assert tail == pytest.approx([1, 0.05, 0], abs=1e-4)


def test_infers_narrowest_matching_encoding():
    tokens = ["123", "1f", "1F", "Z2", "z1", "Z1", "zZ1", "word", "a+1", "a_1", "a+_"]
    expected = [*list(ENCODINGS)[:7], "base62", "base64", "base64url", None]
    assert [infer_encoding(token) for token in tokens] == expected


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 40, 200])
def test_random_keys_have_uniform_p_values(encoding, length):
    p_values = run_randomness_tests(keys(encoding, length, 3000), encoding)["combined"]
    assert (p_values < 0.001).mean() < 0.01
    assert 0.45 < (p_values >= 0.5).mean() < 0.6


def test_each_randomness_test_detects_its_target_pattern():
    tokens = ["a1a1a1a1" * 8, "abcdef" * 11, "".join(sorted("0123456789abcdef" * 4))]
    p_values = run_randomness_tests(tokens, "hex")
    assert p_values["symbols"][0] < 1e-6 and p_values["kinds"][1] < 1e-6
    assert (
        p_values["symbols"][2] > 0.99
        and max(p_values["runs"][2], p_values["serial"][2]) < 1e-6
    )
