"""Score texts with an n-gram model of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform,
)

from tapelake.llm.arrays import lengths_to_bounds, factorize, segment_sums
from tapelake.llm.frames import (
    CachedBroadcast,
    once,
    row_key,
    settle,
    with_struct_fields,
    join_results,
)
from tapelake.llm.kneser_ney import (
    BYTES_PER_ENTRY,
    ModelTables,
    HashArray,
    SurprisalTerm,
    find_count_threshold,
)
from tapelake.llm.term_shards import sum_term_bits
from tapelake.llm.texts import CACHED_BYTES, CHUNK_BYTES, TextBatch, map_texts


class NgramReader(NamedTuple):
    """Defines how to extract n-grams from rows.

    ``read`` receives a chunk of ``columns``, with the text column first. It returns the n-grams, their bounds per text,
    and an array for each of the extra ``fields`` it computes. If only some n-grams contribute bits to variants after
    the first, it may also return their indices, so that lookups for the others are skipped.
    """

    read: Callable[
        ...,
        tuple[np.ndarray, np.ndarray, Mapping]
        | tuple[np.ndarray, np.ndarray, Mapping, np.ndarray],
    ]
    fields: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Scorer:
    """Sums a model's surprisal over each text for each of ``variants``, the language bitmasks XORed into its n-grams.

    A model within the broadcast limit is broadcast in full. For a larger model, only the smallest terms and the
    precomputed surprisals of the most frequent n-grams are broadcast. Only the remaining n-grams are shuffled to the
    shards of the ``remote`` terms, one term at a time. Both strategies produce the same sums.

    Tasks deduplicate the n-grams of a large chunk before lookup, unless the model ``is_flat``: a single hash array
    lookup is cheaper than deduplication.
    """

    variants: Sequence[int]
    local: CachedBroadcast
    remote: Sequence[SurprisalTerm] | None = None
    is_flat: bool = False

    @classmethod
    def of(
        cls, model: ModelTables, variants: Sequence[int], max_broadcast_bytes: int
    ) -> Scorer:
        spark = model.ngrams.sparkSession
        if not variants or model.size() <= max_broadcast_bytes:
            return cls(variants, CachedBroadcast(spark, model.in_memory()))
        half_capacity = max_broadcast_bytes // (2 * BYTES_PER_ENTRY)
        terms = sorted(model.terms, key=lambda term: term.entries)
        num_local_terms = np.count_nonzero(
            np.cumsum([term.entries for term in terms]) <= half_capacity
        )
        variant_masks = sorted({0, *variants})
        frequent = model.most_frequent(half_capacity // len(variant_masks))
        partial_model = _PartialModel(
            HashArray.collect(
                settle(
                    model.with_surprise(
                        _expand_language_variants(frequent, variant_masks)
                    )
                ),
                "surprise",
            ),
            math.log2(model.alphabet),
            [
                (term.mask, HashArray.collect(term.rows, "bits"))
                for term in terms[:num_local_terms]
            ],
        )
        return cls(
            variants, CachedBroadcast(spark, partial_model), terms[num_local_terms:]
        )

    @classmethod
    def of_addends(
        cls, addends: DataFrame, variants: Sequence[int], max_broadcast_bytes: int
    ) -> Scorer:
        """Build a scorer that sums the ``bits`` of each extracted ``key``, using 0 for unknown keys. The keys with the
        highest ``count``, which must be the same across variants, are broadcast and the rest are sharded.
        """
        is_local = col("count") >= find_count_threshold(
            addends, max_broadcast_bytes // BYTES_PER_ENTRY
        )
        partial_model = _PartialModel(
            HashArray.collect(addends.filter(is_local), "bits"), 0.0, []
        )
        remote = SurprisalTerm(-1, addends.filter(~is_local))
        return cls(
            variants,
            CachedBroadcast(addends.sparkSession, partial_model),
            [remote] if remote.entries else None,
            is_flat=True,
        )

    def score(
        self,
        df: DataFrame,
        reader: NgramReader,
        result_fn: Callable[[Column], Column] = lambda x: x,
    ) -> DataFrame:
        """Add the fields returned by ``result_fn``, given a struct of the reader's fields and per-variant ``bits``."""
        if not self.remote:
            return with_struct_fields(
                df,
                once(
                    self._measure(reader), lambda x: result_fn(x.dropFields("missed"))
                ),
            )
        key = row_key("doc_id", *reader.columns)
        local_scores = df.select(
            key,
            monotonically_increasing_id().alias("copy"),
            self._measure(reader).alias("it"),
        )
        local_scores = settle(local_scores.select("row", "copy", "it.*"))
        bits = transform(
            "bits",
            lambda local, variant: local + coalesce(col("rest")[variant], lit(0.0)),
        )
        scores = local_scores.join(
            self._remote_bits(local_scores), "copy", "left"
        ).withColumn("bits", bits)
        return join_results(
            df,
            key,
            settle(scores.drop("copy", "missed", "rest").dropDuplicates(["row"])),
            result_fn,
        )

    def _measure(self, reader: NgramReader) -> Column:
        """Compute the reader's fields, the local ``bits``, and the ``missed`` n-grams that need a remote lookup."""
        variants = self.variants
        local = self.local
        read = reader.read
        is_fully_local = not self.remote
        is_flat = self.is_flat
        schema = f"{reader.fields}, bits array<double>, missed array<long>"

        def score_batch(texts: TextBatch, *extra_columns: pa.Array) -> dict:
            ngrams, bounds, fields, *varying_indices = read(texts, *extra_columns)
            keys, inverse = (ngrams, slice(None)) if is_flat else factorize(ngrams)
            bits = np.empty((len(texts), len(variants)))
            for i, variant in enumerate(variants):
                if i and varying_indices:
                    surprisals = local.value.surprise(
                        ngrams.take(varying_indices[0]) ^ variant
                    )
                    bits[:, i] = segment_sums(
                        surprisals, np.searchsorted(varying_indices[0], bounds)
                    )
                else:
                    surprisals = local.value.surprise(keys ^ variant)
                    bits[:, i] = segment_sums(
                        surprisals if is_flat else surprisals.take(inverse), bounds
                    )
            missed = (
                np.empty(0, np.int64)
                if is_fully_local
                else np.flatnonzero(local.value.lacks(keys)[inverse])
            )
            missed_per_text = pa.ListArray.from_arrays(
                np.searchsorted(missed, bounds), ngrams[missed]
            )
            bits_per_text = pa.ListArray.from_arrays(
                lengths_to_bounds([len(variants)] * len(texts)), bits.ravel()
            )
            return {**fields, "bits": bits_per_text, "missed": missed_per_text}

        return map_texts(
            score_batch,
            schema,
            *reader.columns,
            size=CACHED_BYTES if is_flat else CHUNK_BYTES,
        )

    def _remote_bits(self, local_scores: DataFrame) -> DataFrame:
        """Sum the bits of ``missed`` n-grams found in remote terms per ``copy``, as a ``rest`` map keyed by variant."""
        missed = local_scores.select("copy", col("missed").alias("ngrams"))
        by_term = reduce(
            DataFrame.union,
            (
                settle(sum_term_bits(term, missed, self.variants))
                for term in self.remote
            ),
        )
        totals = by_term.groupBy("copy", "variant").agg(F.sum("bits").alias("bits"))
        bits_by_variant = map_from_entries(collect_list(struct("variant", "bits")))
        return settle(totals.groupBy("copy").agg(bits_by_variant.alias("rest")))


@dataclass(frozen=True)
class _PartialModel:
    """The broadcast subset of a model. ``finished`` holds precomputed surprisals for all variants of some n-grams.
    Other n-grams get the ``uniform`` bits plus the contributions of ``terms``, each a (mask, hash array) pair.
    """

    finished: HashArray
    uniform: float
    terms: Sequence[tuple[int, HashArray]]

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        return np.isnan(self.finished.get(keys, np.nan))

    def surprise(self, keys: np.ndarray) -> np.ndarray:
        if not self.terms:
            return self.finished.get(keys, np.float64(self.uniform))
        bits = self.finished.get(keys, np.nan).astype(np.float64)
        missing = np.flatnonzero(np.isnan(bits))
        bits[missing] = self.uniform
        for mask, term in self.terms:
            bits[missing] += term.get(keys[missing] & mask, 0)
        return bits


def _expand_language_variants(
    ngrams: DataFrame, variant_masks: Sequence[int]
) -> DataFrame:
    """Return the distinct keys formed by replacing the language bits that ``variant_masks`` cover with each mask."""
    base_keys = ngrams.select(
        col("key").bitwiseAND(~reduce(or_, variant_masks)).alias("plain")
    ).distinct()
    exploded = base_keys.select(
        "plain", explode(lit(list(variant_masks)).cast("array<long>")).alias("form")
    )
    return exploded.select(col("plain").bitwiseXOR(col("form")).alias("key"))
