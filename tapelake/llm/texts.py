"""Text batches stored as flat byte arrays for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tapelake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    sliding_uint64,
    concat_ranges,
    segment_sums,
)

CHUNK_BYTES = 2**20
# Chunk size small enough for the per-word working arrays to fit in the CPU cache.
CACHED_BYTES = 2**18

_FIRST_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class TextBatch:
    """UTF-8 texts concatenated in ``data`` and delimited by the offsets in ``bounds``. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )


class Words:
    """The words of a text batch, split on ASCII whitespace.

    ``starts`` and ``lengths`` locate the words in the batch's data, ``hashes`` holds their 64-bit hashes, and
    ``bounds`` delimits each text's words. ``fold_case`` lowercases A-Z before hashing.
    """

    def __init__(self, texts: TextBatch, *, fold_case: bool = False):
        data = texts.data
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        if fold_case:
            data = data + (data - ord("A") < 26) * np.uint8(32)
        self.hashes = _hash_spans(data, self.starts, self.lengths)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and each text's window bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)

    def hash_windows(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window at each index in ``window_starts``."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(width):
            hashes ^= hashes >> 29
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset:][window_starts]
        return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def byte_table(values: Mapping[str, int], default: int = 0) -> np.ndarray:
    """Build a lookup table mapping each key's ASCII characters to its value, and all other bytes to ``default``."""
    table = np.full(256, default, np.uint8)
    for characters, value in values.items():
        table[list(characters.encode("ascii"))] = value
    return table


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield chunks of rows with about ``size`` bytes in the ``text`` column. A longer text gets its own chunk."""
    for batch in batches:
        bounds = TextBatch(batch["text"]).bounds
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1,
            )
            chunk = batch.slice(start, end - start)
            yield chunk, TextBatch(chunk["text"])
            start = end


def map_texts(
    func: Callable[..., Mapping],
    schema_ddl: str,
    text: Column | str,
    *extra_cols: Column | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the fields in ``schema_ddl``.

    ``func`` receives a chunk of about ``size`` bytes of text, followed by the matching Arrow arrays of
    ``extra_cols``, and returns an array for each field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def evaluate(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = []
        for chunk, texts in iter_text_chunks([batch], size):
            values = func(texts, *chunk.columns[1:])
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on one of the struct's fields.
    return arrow_udf(evaluate, schema).asNondeterministic()(text, *extra_cols)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail = (
        blocks[starts[span_idx] + offset]
        & _FIRST_BYTES[np.minimum(lengths[span_idx] - offset, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(tail ^ mix64(offset)).view(np.int64), lengths_to_bounds(tail_counts)
    ).view(np.uint64)
    return hashes
