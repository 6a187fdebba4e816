"""Count-based heuristics for detecting malformed or repetitive text without a model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from tapelake.llm.arrays import mix64, parent_indices, segment_sums
from tapelake.llm.texts import TextBatch, Words, byte_table

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_symbol_words",
]

_SYMBOLS = byte_table({"#*$%&|<>": 1}).tobytes()
_REPEAT_WORDS = 8


def text_counts(texts: TextBatch, words: Words) -> dict[str, np.ndarray]:
    """Count, per text: words, code points in words, symbols (``#*$%&|<>``), non-blank lines that duplicate an earlier
    line, words covered by a repeated 8-gram, and words containing a symbol.
    """
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(texts.data.tobytes().translate(_SYMBOLS), bool)
    )
    symbol_words = np.unique(np.searchsorted(words.starts, symbol_offsets, "right") - 1)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.bounds)
        - np.diff(np.searchsorted(continuation_bytes, texts.bounds)),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.bounds)),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": segment_sums(_in_repeated_run(words), words.bounds),
        "n_symbol_words": np.diff(np.searchsorted(symbol_words, words.bounds)),
    }


def violates_rules(min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    """Return whether a row's text is too short or too repetitive, based on its ``COUNT_COLUMNS``."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_run(words: Words) -> np.ndarray:
    starts, bounds = words.windows(_REPEAT_WORDS)
    keys = words.hash_windows(starts, _REPEAT_WORDS) + mix64(parent_indices(bounds))
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    starts = starts[
        pc.is_in(pa.array(keys), pa.array(duplicate_keys)).to_numpy(
            zero_copy_only=False
        )
    ]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WORDS):
        covered[starts + offset] = True
    return covered
