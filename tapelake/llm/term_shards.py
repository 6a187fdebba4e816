"""Distributed n-gram lookups in a language model term that is too large for a single task.

The term is partitioned into fixed-size hash arrays, and n-grams are shuffled to them in compressed blocks, as in
Brants, Popat, Xu, Och and Dean, "Large Language Models in Machine Translation" (2007). Each array is replicated in
proportion to the number of n-grams, and texts are hashed across the replicas (the ``lane`` column), so lookups of a
hot key are spread over many tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size

from tapelake.llm.arrays import factorize, mix64
from tapelake.llm.blocks import BLOCK_SCHEMA, Shards
from tapelake.llm.frames import num_partitions_for
from tapelake.llm.kneser_ney import HashArray, SurprisalTerm
from tapelake.session import shuffle_partitions

_NO_TEXT = -1
# N-grams per hash array entry. This ratio keeps the replicated arrays a small fraction of the shuffle.
_NGRAMS_PER_ENTRY = 8


def sum_term_bits(
    term: SurprisalTerm,
    texts: DataFrame,
    variants: Sequence[int],
    lookups_per_task: int = 1_000_000,
) -> DataFrame:
    """Sum the term's ``bits`` over each text's n-grams, grouped by ``copy`` and ``variant``.

    ``texts`` must be staged and have a unique, non-negative ``copy`` id and an ``ngrams`` array. ``variants`` holds
    XOR masks that flip the n-grams' language bits, and ``variant`` is an index into it.

    Groups with nothing to sum are omitted. A lookup is one n-gram in one variant; the sums do not depend on how
    lookups are partitioned across tasks.
    """
    ngrams_per_task = num_partitions_for(lookups_per_task, len(variants))
    total_ngrams = texts.agg(F.sum(size("ngrams"))).first()[0]
    num_arrays = num_partitions_for(term.entries * _NGRAMS_PER_ENTRY, ngrams_per_task)
    num_replicas = num_partitions_for(total_ngrams, num_arrays * ngrams_per_task)
    shards = Shards.for_records(num_arrays * num_replicas, 1)
    key_mask = term.mask
    invariant_mask = ~reduce(or_, variants)

    def pack_records(records: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for replica_ids, keys, copy_ids, bits in _batch_records(
            records, ngrams_per_task
        ):
            array_ids = mix64(keys & invariant_mask).view(np.int64) % num_arrays
            yield from shards.pack(
                replica_ids * num_arrays + array_ids, keys, copy_ids, bits
            ).to_batches()

    def to_entry_records(batch: pa.RecordBatch) -> np.ndarray:
        replica_ids, keys, bits = (column.to_numpy() for column in batch.columns)
        return np.stack(
            [replica_ids, keys, np.full(len(keys), _NO_TEXT), bits.view(np.int32)]
        )

    def iter_query_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            ngrams = batch["ngrams"].flatten().to_numpy()
            ends = np.cumsum(batch["ngrams"].value_lengths().to_numpy())
            for start in range(0, len(ngrams), ngrams_per_task):
                keys = ngrams[start : start + ngrams_per_task] & key_mask
                copy_ids = batch["copy"].to_numpy()[
                    np.searchsorted(ends, start + np.arange(len(keys)), "right")
                ]
                yield np.stack(
                    [
                        mix64(copy_ids).view(np.int64) % num_replicas,
                        keys,
                        copy_ids,
                        np.zeros_like(keys),
                    ]
                )

    def sum_shard_bits(
        keys: np.ndarray, copy_ids: np.ndarray, bits: np.ndarray
    ) -> pa.Table:
        is_entry = copy_ids == _NO_TEXT
        hash_array = HashArray.of(
            keys[is_entry], bits[is_entry].astype(np.int32).view(np.float32)
        )
        query_keys, (unique_ids, codes) = keys[~is_entry], factorize(
            copy_ids[~is_entry]
        )
        totals = np.array(
            [
                np.bincount(codes, hash_array.get(query_keys ^ xor_mask, 0))
                for xor_mask in variants
            ],
            np.float64,
        )
        variant, copy_idx = np.nonzero(totals)
        return pa.table(
            {
                "copy": unique_ids[copy_idx],
                "variant": variant.astype(np.int32),
                "bits": totals[variant, copy_idx],
            }
        )

    replica_col = explode(sequence(lit(0), lit(num_replicas - 1))).alias("lane")
    repartitioned = term.rows.repartition(shuffle_partitions(texts.sparkSession), "key")
    replicated = repartitioned.select(replica_col, "key", col("bits").cast("float"))
    entries = replicated.mapInArrow(
        lambda batches: pack_records(map(to_entry_records, batches)), BLOCK_SCHEMA
    )
    queries = texts.select("copy", "ngrams").mapInArrow(
        lambda batches: pack_records(iter_query_records(batches)), BLOCK_SCHEMA
    )
    partial_sums = shards.each(
        entries.union(queries), 3, sum_shard_bits, "copy long, variant int, bits double"
    )
    return partial_sums.groupBy("copy", "variant").agg(F.sum("bits").alias("bits"))


def _batch_records(
    records: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays (one record per column) until they reach ``batch_size`` records, to avoid small blocks."""
    buffer, num_buffered = [], 0
    for chunk in records:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= batch_size:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)
