"""Build each document's set of word shingles, ordered by document frequency.

Most shingles occur in only one document. They can't be in any intersection, so only their count is kept. Most documents
have too few shared shingles to be similar to any other document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapelake.llm.arrays import (
    lengths_to_bounds,
    lookup,
    mix64,
    parent_indices,
    run_bounds,
    segment_sums,
)
from tapelake.llm.blocks import BLOCK_SCHEMA, Shards
from tapelake.llm.frames import CachedBroadcast, num_partitions_for, settle
from tapelake.llm.texts import Words, iter_text_chunks

SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, tokens array<long>, frequencies array<long>"
)

_TOKEN_BITS = 56
_CHUNK_BYTES = 4 * 2**20
_MAX_HOT_TOKENS = 2_000_000
_HOT_TOKEN_THRESHOLD = 4


@dataclass(frozen=True)
class Sharding:
    """Controls how postings, or (token, document) pairs, are partitioned across tasks. Does not affect results.

    ``postings`` is the target number per task. One in ``probe_one_in`` postings is sampled up front to detect hot
    tokens, whose postings must be salted across all tasks to avoid skew.
    """

    postings: int = 1_200_000
    probe_one_in: int = 256


def shingle_sets(
    docs: DataFrame,
    width: int,
    min_shared_percent: int,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Return one ``SHINGLE_SET_SCHEMA`` row for each ``doc_id`` with at least one word.

    ``size`` is the number of distinct shingles. ``tokens`` holds the 56-bit hashes of those shared with other
    documents, rarest first in a global order, and ``frequencies`` holds their document frequencies. Both arrays are
    empty if shared shingles make up less than ``min_shared_percent`` of the set.
    """
    docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    hot_tokens, total_postings = _estimate_hot_tokens(
        docs, width, sharding.probe_one_in
    )
    shards = Shards.for_records(total_postings, sharding.postings)

    def shard_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, ids in _iter_postings(batches, width):
            salt = np.where(
                lookup(*hot_tokens.value, tokens, 0) > 0, mix64(ids).view(np.int64), 0
            )
            yield from shards.pack(tokens + salt, tokens, ids).to_batches()

    def count_and_shard_by_doc(tokens: np.ndarray, ids: np.ndarray) -> pa.Table:
        ids, values, frequencies = _count_document_frequencies(
            tokens, ids, *hot_tokens.value
        )
        return shards.pack(mix64(ids), ids, values, frequencies)

    counts = shards.each(
        docs.mapInArrow(shard_by_token, BLOCK_SCHEMA),
        2,
        count_and_shard_by_doc,
        BLOCK_SCHEMA,
    )
    return settle(
        shards.each(
            counts,
            3,
            partial(_assemble_sets, min_shared_percent=min_shared_percent),
            SHINGLE_SET_SCHEMA,
        )
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shingle tokens and their document ids. A text shorter than ``width`` words forms a single shingle."""
    for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        words = Words(texts, fold_case=True)
        starts, bounds = words.windows(width)
        hashes = [words.hash_windows(starts, width)]
        doc_indices = [parent_indices(bounds)]
        for n_words in range(1, width):
            doc_indices.append(np.flatnonzero(words.counts == n_words))
            hashes.append(words.hash_windows(words.bounds[doc_indices[-1]], n_words))
        tokens = (np.concatenate(hashes) >> (64 - _TOKEN_BITS)).view(np.int64)
        yield tokens, rows["doc_id"].to_numpy()[np.concatenate(doc_indices)]


def _estimate_hot_tokens(
    docs: DataFrame, width: int, sample_one_in: int
) -> tuple[CachedBroadcast, int]:
    """Return a broadcast of the sorted hot tokens and their estimated frequencies, and the estimated posting count."""

    def count_sampled_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens, ids in _iter_postings(batches, width):
            sampled, counts = np.unique(
                tokens[mix64(mix64(ids).view(np.int64) + tokens) % sample_one_in == 0],
                return_counts=True,
            )
            yield pa.record_batch({"token": sampled, "count": counts})

    token_counts = docs.mapInArrow(count_sampled_tokens, "token long, count long")
    token_counts = settle(
        token_counts.groupBy("token").agg(
            (F.sum("count") * sample_one_in).alias("frequency")
        )
    )
    total_postings = token_counts.agg(F.sum("frequency")).first()[0] or 0
    # At most _MAX_HOT_TOKENS tokens can reach this frequency, which bounds the broadcast size.
    min_frequency = max(
        _HOT_TOKEN_THRESHOLD * sample_one_in,
        num_partitions_for(total_postings, _MAX_HOT_TOKENS),
    )
    hot = (
        token_counts.filter(col("frequency") >= min_frequency)
        .toArrow()
        .sort_by("token")
    )
    return (
        CachedBroadcast(
            docs.sparkSession, (hot["token"].to_numpy(), hot["frequency"].to_numpy())
        ),
        total_postings,
    )


def _count_document_frequencies(
    tokens: np.ndarray,
    ids: np.ndarray,
    hot_tokens: np.ndarray,
    hot_frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document, token, frequency) records for shared tokens and (document, count, 1) for unshared ones."""
    distinct_tokens, token_ranks = np.unique(tokens, return_inverse=True)
    doc_ids, doc_ranks = np.unique(ids, return_inverse=True)
    pairs = np.sort(doc_ranks << 32 | token_ranks)
    pairs = pairs[run_bounds(pairs)[:-1]]
    doc_ranks = pairs >> 32
    token_ranks = pairs & 0xFFFFFFFF
    frequencies = lookup(
        hot_tokens, hot_frequencies, distinct_tokens, np.bincount(token_ranks)
    )[token_ranks]
    is_shared = frequencies > 1
    unshared_counts = np.bincount(doc_ranks[~is_shared], minlength=len(doc_ids))
    return (
        np.concatenate([doc_ids[doc_ranks[is_shared]], doc_ids[unshared_counts > 0]]),
        np.concatenate(
            [
                distinct_tokens[token_ranks[is_shared]],
                unshared_counts[unshared_counts > 0],
            ]
        ),
        np.concatenate(
            [
                frequencies[is_shared],
                np.ones(np.count_nonzero(unshared_counts), np.int64),
            ]
        ),
    )


def _assemble_sets(
    ids: np.ndarray,
    values: np.ndarray,
    frequencies: np.ndarray,
    min_shared_percent: int,
) -> pa.Table:
    order = np.argsort(ids)
    ids = ids[order]
    values = values[order]
    frequencies = frequencies[order]
    bounds = run_bounds(ids)
    is_shared = frequencies > 1
    sizes = segment_sums(np.where(is_shared, 1, values), bounds)
    is_shared &= np.repeat(
        100 * segment_sums(is_shared, bounds) >= min_shared_percent * sizes,
        np.diff(bounds),
    )
    tokens = values[is_shared]
    frequencies = frequencies[is_shared]
    order = np.lexsort([tokens, frequencies, ids[is_shared]])
    offsets = pa.array(lengths_to_bounds(segment_sums(is_shared, bounds)), pa.int32())
    return pa.table(
        {
            "doc_id": ids[bounds[:-1]],
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(offsets, tokens[order]),
            "frequencies": pa.ListArray.from_arrays(offsets, frequencies[order]),
        }
    )
