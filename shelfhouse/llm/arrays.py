"""Small NumPy routines that several operators use within their tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_CACHE_CHUNK_SIZE = 1 << 14


def run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places where a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted unsigned 64-bit values and their ``argsort``, by way of the much faster plain sort.

    Each value carries its place in its low bits. If that displaces bits which decide the order, a
    second sort settles it, and is quick because all else is in place.
    """
    place_bits = len(values).bit_length()
    tagged = values >> max(0, int(values.max(initial=0)).bit_length() + place_bits - 64)
    tagged <<= place_bits
    tagged |= np.arange(len(values), dtype=np.uint64)
    tagged.sort()
    tagged &= (1 << place_bits) - 1
    order = tagged.view(np.int64)
    values = values[order]
    if (values[:-1] <= values[1:]).all():
        return values, order
    settled = np.argsort(values, kind="stable")
    return values[settled], order[settled]


def coalesce_matrices(
    matrices: Iterable[np.ndarray], columns: int
) -> Iterator[np.ndarray]:
    """Join narrow matrices side by side until they have ``columns`` columns or run out."""
    waiting, size = [], 0
    for matrix in matrices:
        waiting.append(matrix)
        size += matrix.shape[1]
        if size >= columns:
            waiting, size = [np.hstack(waiting)], 0
            yield waiting.pop()
    if waiting:
        waiting = [np.hstack(waiting)]
        yield waiting.pop()


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each tuple across equally long integer ``columns``.

    Every step adds a value and applies the SplitMix64 finaliser. So tuples of one value never
    collide, and a tuple hashes like the sum of its last value and the hash of the others.
    """
    hashes = np.zeros(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_CHUNK_SIZE):
        strip = hashes[start : start + _CACHE_CHUNK_SIZE]
        for column in columns:
            strip += column[start : start + len(strip)].astype(np.uint64, copy=False)
            strip += np.uint64(0x9E3779B97F4A7C15)
            strip ^= strip >> np.uint64(30)
            strip *= np.uint64(0xBF58476D1CE4E5B9)
            strip ^= strip >> np.uint64(27)
            strip *= np.uint64(0x94D049BB133111EB)
            strip ^= strip >> np.uint64(31)
    return hashes
