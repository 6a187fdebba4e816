"""Tokenize documents and split their token ids into pieces of bounded length."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tapelake.llm.arrays import (
    lengths_to_bounds,
    factorize,
    lookup,
    concat_ranges,
    segment_sums,
)
from tapelake.llm.frames import CachedBroadcast
from tapelake.llm.texts import TextBatch, Words, iter_text_chunks

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_CHUNK_BYTES = 2 * 2**20
_REMEMBERED_IDS = 10_000_000
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int, by_word: bool
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into ``PIECE_SCHEMA`` rows of up to ``max_length`` tokens.

    Only a document's last piece can be shorter. ``start`` is the piece's token offset, ``doc_tokens`` is the document's
    token count, and ``ids`` holds little-endian uint32 values. Set ``by_word`` if the tokenizer drops whitespace and
    encodes each whitespace-delimited word independently: workers then cache token ids per word, which is about ten
    times faster.

    A null or empty text produces only ``end_id``. Rows are tokenized independently, even if they share a ``doc_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = CachedBroadcast(
        docs.sparkSession, (_WordEncoder if by_word else _TextEncoder)(tokenizer)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, counts = encoder.value.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            piece_counts = -(-counts // max_length)
            doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
            starts = max_length * concat_ranges(0, piece_counts)
            lengths = np.minimum(counts[doc_idx] - starts, max_length)
            buffers = [
                None,
                pa.py_buffer((4 * lengths_to_bounds(lengths)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            columns = [
                chunk["doc_id"].take(doc_idx),
                starts,
                lengths,
                counts[doc_idx],
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids = [
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
            [len(token_ids) for token_ids in ids]
        )


class _WordEncoder:
    """Encoder that caches token ids by word hash and clears the cache when it is full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        words = Words(texts)
        hashes, codes = factorize(words.hashes)
        order = np.argsort(hashes)
        spans = np.empty(len(hashes), np.int64)
        spans[order] = lookup(self._hashes, self._spans, hashes[order], -1)
        misses = order[spans[order] < 0]
        if len(misses):
            word_idx = np.empty(len(hashes), np.int64)
            word_idx[codes] = np.arange(len(codes))
            data = texts.data.tobytes()
            starts = words.starts[word_idx[misses]]
            lengths = words.lengths[word_idx[misses]]
            byte_ranges = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
            spans[misses] = self._learn(
                hashes[misses],
                [
                    data[start:end].decode(errors="replace")
                    for start, end in byte_ranges
                ],
            )
        spans = spans[codes]
        counts = spans & 0xFFFFFFFF
        return self._ids[concat_ranges(spans >> 32, counts)], segment_sums(
            counts, words.bounds
        )

    def _forget(self) -> None:
        self._hashes, self._spans, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, np.uint32),
        )

    def _learn(self, sorted_hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """Tokenize and cache new words, and return their spans in ``_ids``, packed as ``offset << 32 | count``."""
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        counts = np.concatenate(counts)
        spans = (len(self._ids) + lengths_to_bounds(counts)[:-1]) << 32 | counts
        insert_idx = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_idx, sorted_hashes)
        self._spans = np.insert(self._spans, insert_idx, spans)
        self._ids = np.concatenate([self._ids, *ids])
        return spans
