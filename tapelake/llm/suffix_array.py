"""Build fixed-depth suffix arrays with a two-stage sort.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999). Only *S-type* suffixes,
those smaller than their successors, are sorted by comparison. An *L-type* suffix is its first byte followed by a
smaller suffix, so one ascending scan of the buckets induces the order of all L-type suffixes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tapelake.llm.arrays import run_bounds

_SUFFIXES_PER_COMPARISON = 1024


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offset of every suffix, sorted by its first ``depth`` bytes (zero-padded past the end)."""
    if not len(data):
        return np.empty(0, np.int64)
    prefixes = _prefixes(data, depth)
    is_s_type = _is_s_type(data)
    s_buckets = {
        byte: starts[np.argsort(prefixes[starts], kind="stable")]
        for byte, starts in _bucket_by_first_byte(data, np.flatnonzero(is_s_type))
    }

    l_buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    follows_l_type = np.concatenate([[False], ~is_s_type])
    sorted_chunks = []

    def append_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        for byte, starts in _bucket_by_first_byte(
            data, suffixes[follows_l_type[suffixes]] - 1
        ):
            l_buckets[byte].append(starts)

    append_and_induce(np.array([len(data)]))
    for byte in range(256):
        # L-type suffixes come first within a bucket. Runs of the same byte enqueue more of them during the scan.
        while pending := l_buckets[byte]:
            l_buckets[byte] = []
            append_and_induce(np.concatenate(pending))
        if byte in s_buckets:
            append_and_induce(s_buckets[byte])
    return np.concatenate(sorted_chunks[1:])


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each zero-padded suffix's common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefixes(data, depth)
    lengths = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _SUFFIXES_PER_COMPARISON):
        end = start + _SUFFIXES_PER_COMPARISON
        rows = prefixes[suffixes[start - 1 : end]].view(np.uint8).reshape(-1, depth)
        mismatches = rows[1:] != rows[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[start:end] = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth
        )
    return lengths


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a sliding-window view of ``depth`` bytes at each offset, as items that NumPy compares bytewise."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    return np.ndarray(len(data), f"V{depth}", padded, strides=(1,))


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return whether each suffix is smaller than the next, based on the first byte after its run of equal bytes."""
    bounds = run_bounds(data)
    run_values = data[bounds[:-1]]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), np.diff(bounds)
    )


def _bucket_by_first_byte(
    data: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group suffixes by first byte, preserving input order within each bucket."""
    starts = starts[np.argsort(data[starts], kind="stable")]
    first_bytes = data[starts]
    for start, end in pairwise(run_bounds(first_bytes).tolist()):
        yield int(first_bytes[start]), starts[start:end]
