"""Statistical tests of whether tokens were drawn at random from their encoding's alphabet.

The tests follow Knuth, "The Art of Computer Programming", section 3.3.2: chi-squared frequency
tests on symbols and on character classes; a runs test on the lower and upper halves of the
alphabet; and a serial correlation test on adjacent symbols. Fisher's method combines them into one
p-value, which is uniformly distributed from 0 to 1 for generated keys and close to 0 for words,
identifiers, counters and padding.
"""

import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from shelfhouse.llm.arrays import run_ids_from_lengths

# Encoding alphabets, narrowest first, each split into character classes.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}

_ENCODING_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>[{re.escape(''.join(char_classes))}]++)"
        for name, char_classes in ENCODINGS.items()
    )
)


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding whose alphabet covers ``token``, or None.

    Letter-only tokens count as base62. A single-case word would also fit a narrower alphabet, but
    under base62 the tests detect that it lacks both digits and the other case.
    """
    match = _ENCODING_PATTERN.fullmatch(token)
    return match and ("base62" if token.isalpha() else match.lastgroup)


def bits_per_symbol(encoding: str) -> float:
    """Return the entropy, in bits, of one random symbol of an encoding."""
    return math.log2(sum(map(len, ENCODINGS[encoding])))


def chi_squared_tail(statistic: np.ndarray, dof: int) -> np.ndarray:
    """Evaluate the chi-squared survival function at ``statistic`` using its finite series."""
    half = np.maximum(statistic / 2, 1e-300)
    tail = (
        np.vectorize(math.erfc, [float])(np.sqrt(half))
        if dof % 2
        else np.zeros(len(half))
    )
    for power in np.arange(dof % 2 / 2, dof / 2):
        tail += np.exp(power * np.log(half) - half - math.lgamma(power + 1))
    return np.minimum(tail, 1)


def run_randomness_tests(tokens: Sequence[str], encoding: str) -> dict[str, np.ndarray]:
    """Return the per-test and ``combined`` p-values for tokens of at least four symbols."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes).encode()
    symbol_to_index = bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    symbols = np.frombuffer(
        "".join(tokens).encode().translate(symbol_to_index), np.uint8
    )
    lengths = np.array([len(token) for token in tokens])
    class_sizes = np.array([len(char_class) for char_class in char_classes])
    p_values = {
        "symbols": _frequency_test(symbols, lengths, np.ones(len(alphabet))),
        "kinds": _frequency_test(
            run_ids_from_lengths(class_sizes)[symbols], lengths, class_sizes
        ),
        "runs": _runs_test(symbols >= len(alphabet) / 2, lengths),
        "serial": _serial_correlation_test(symbols, lengths),
    }
    fisher_statistic = -2 * sum(
        np.log(np.maximum(p, 1e-300)) for p in p_values.values()
    )
    return p_values | {
        "combined": chi_squared_tail(fisher_statistic, 2 * len(p_values))
    }


def _frequency_test(
    categories: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    observed = np.bincount(
        run_ids_from_lengths(lengths) * len(sizes) + categories,
        None,
        len(lengths) * len(sizes),
    )
    expected = np.outer(lengths, sizes / sizes.sum())
    statistic = ((observed.reshape(expected.shape) - expected) ** 2 / expected).sum(
        axis=1
    )
    return chi_squared_tail(statistic, len(sizes) - 1)


def _runs_test(is_high: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Test the null hypothesis that each symbol starts a new run with probability 0.5."""
    transitions = _sum_adjacent_pairs(is_high[:-1] != is_high[1:], lengths)
    return chi_squared_tail((2 * transitions - (lengths - 1)) ** 2 / (lengths - 1), 1)


def _serial_correlation_test(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Test for lag-1 autocorrelation, treating a constant token as perfectly correlated."""
    rows = run_ids_from_lengths(lengths)
    n = lengths.astype(float)
    centred = symbols - (np.bincount(rows, symbols) / n)[rows]
    sum_squares = np.bincount(rows, centred**2)
    sum_products = _sum_adjacent_pairs(centred[:-1] * centred[1:], lengths)
    correlation = np.divide(
        sum_products, sum_squares, out=np.ones(len(n)), where=sum_squares > 0
    )
    variance = (n - 2) ** 2 / (n**2 * (n - 1))
    return chi_squared_tail((correlation + 1 / n) ** 2 / variance, 1)


def _sum_adjacent_pairs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values of adjacent symbol pairs per token, excluding pairs that span two tokens."""
    rows = run_ids_from_lengths(lengths)
    return np.bincount(rows[1:], values * (rows[1:] == rows[:-1]), len(lengths))
