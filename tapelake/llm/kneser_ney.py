"""Per-language interpolated Kneser-Ney n-gram models, counted with Spark and stored in sorted hash arrays.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Symbols are small positive integers, so an n-gram and its language fit one 64-bit key. For words, see ``word_model``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, shiftright, when

from tapelake.folders import staging_scope
from tapelake.llm.arrays import mix64, tally
from tapelake.llm.frames import settle
from tapelake.llm.texts import TextBatch, iter_text_chunks

LANGUAGE_SHIFT = 53
MAX_LANGUAGES = 1024
BYTES_PER_ENTRY = 12

_LANGUAGE_MASK = (MAX_LANGUAGES - 1) << LANGUAGE_SHIFT
_EXACT_COUNTS = 64
_END_OF_HASHES = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class KeyLayout:
    """Bit layout of an n-gram key: language in the high bits, last symbol in the low bits. 0 pads the start of text."""

    order: int

    @property
    def bits(self) -> int:
        return min(LANGUAGE_SHIFT // self.order, 24)

    def ngrams(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the key of the n-gram ending at each symbol of the texts, without the language bits."""
        shifted = symbols.astype(np.int64)
        keys = shifted.copy()
        for _ in range(self.order - 1):
            shifted = np.roll(shifted, 1) << self.bits
            shifted[offsets[offsets < len(shifted)]] = 0
            keys |= shifted
        return keys

    def mask(self, length: int) -> int:
        """Return a bitmask that selects the language and the last ``length`` symbols."""
        return _LANGUAGE_MASK | (1 << self.bits * length) - 1

    @property
    def context_mask(self) -> int:
        """A bitmask that selects everything except the last symbol."""
        return -1 << self.bits


@dataclass(frozen=True)
class HashArray:
    """A read-only map from integer keys to floats, stored as parallel arrays of sorted hashes and values.

    Hashes are uniformly distributed, so their leading bits locate an entry to within one or two positions. A lookup
    takes a few memory accesses, compared with about twenty for a binary search.
    """

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = np.append(mix64(keys), _END_OF_HASHES)
        values = values[np.argsort(hashes[:-1])].astype(np.float32, copy=False)
        hashes.sort()
        return cls(hashes, np.append(values, np.float32(0)))

    @classmethod
    def collect(cls, df: DataFrame, value_col: str) -> "HashArray":
        """Collect a map from ``key`` to ``value_col`` on the driver. The caller must check the row count first."""
        return cls.of(
            *_collect_numpy_columns(
                df.select("key", col(value_col).cast("float"))
            ).values()
        )

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        key_hashes = mix64(keys)
        indices = self._first_places.take(
            (key_hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        pending = np.flatnonzero(self.hashes.take(indices) < key_hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.hashes.take(indices[pending]) < key_hashes[pending]]
        return np.where(
            self.hashes.take(indices) == key_hashes, self.values.take(indices), default
        )

    @property
    def _shift(self) -> int:
        return 64 - len(self.hashes).bit_length()

    @cached_property
    def _first_places(self) -> np.ndarray:
        """For each hash prefix, the index of the first hash with an equal or greater prefix."""
        counts = np.bincount((self.hashes >> self._shift).view(np.int64))
        offsets = np.zeros(len(counts), np.min_scalar_type(len(self.hashes)))
        offsets[1:] = np.cumsum(counts, out=counts)[:-1]
        return offsets


@dataclass(frozen=True)
class Model:
    """An in-memory model with discounted n-gram probabilities and context backoff weights for each length from 1 up."""

    layout: KeyLayout
    alphabet: int
    levels: Sequence[tuple[HashArray, HashArray]]

    def surprise(self, keys: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log2 probability) of each key's last symbol given its context."""
        probability = np.full(len(keys), 1 / self.alphabet)
        for length, (ngram_probs, backoffs) in enumerate(self.levels, 1):
            ngrams = keys & self.layout.mask(length)
            probability = (
                ngram_probs.get(ngrams, 0)
                + backoffs.get(ngrams & self.layout.context_mask, 1) * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class SurprisalTerm:
    """An additive surprisal term: the ``bits`` of the row whose ``key`` equals ``ngram & mask``, or 0 if none does."""

    mask: int
    rows: DataFrame

    @cached_property
    def entries(self) -> int:
        return self.rows.count()


@dataclass(frozen=True)
class ModelTables:
    """A model stored as two staged tables keyed by ``length`` and ``key``: the ``count`` and discounted probability
    (``share``) of each stored n-gram, and the ``backoff`` weight of each context.
    """

    layout: KeyLayout
    alphabet: int
    ngrams: DataFrame
    contexts: DataFrame

    def size(self) -> int:
        """Return the size of the model's hash arrays in bytes."""
        return BYTES_PER_ENTRY * (
            self.ngrams.count() + self.contexts.count() + 2 * self.layout.order
        )

    def in_memory(self) -> Model:
        """Collect the entire model into hash arrays on the driver. Check its ``size`` first."""
        levels = [
            (HashArray.collect(ngrams, "share"), HashArray.collect(contexts, "backoff"))
            for ngrams, contexts in self._levels()
        ]
        return Model(self.layout, self.alphabet, levels)

    @cached_property
    def terms(self) -> list[SurprisalTerm]:
        """Staged terms that, added to the surprisal of the uniform distribution, equal ``Model.surprise``.

        At each length, the context adds a backoff penalty and a stored n-gram subtracts a correction for its own
        discounted probability. The terms are independent, so each can be looked up wherever it is stored.
        """
        terms = []
        for length, (ngrams, contexts) in enumerate(self._levels(), 1):
            mask = self.layout.mask(length)
            backoff_penalties = contexts.selectExpr("key", "-log2(backoff) AS bits")
            terms.append(
                SurprisalTerm(
                    mask & self.layout.context_mask, settle(backoff_penalties)
                )
            )
            backoff_surprisal = self._with_sum(ngrams.select("key", "share"), terms)
            corrections = backoff_surprisal.selectExpr(
                "key", "-log2(1 + share * pow(2, surprise)) AS bits"
            )
            terms.append(SurprisalTerm(mask, settle(corrections)))
        return terms

    def with_surprise(self, keys: DataFrame) -> DataFrame:
        """Add a ``surprise`` column equal to ``Model.surprise`` for each ``key``, using one join per term."""
        return self._with_sum(keys, self.terms)

    def most_frequent(self, at_most: int) -> DataFrame:
        """Return the highest-order n-grams that meet the lowest count threshold keeping up to ``at_most`` rows."""
        highest_order = self.ngrams.filter(col("length") == self.layout.order)
        return highest_order.filter(
            col("count") >= find_count_threshold(highest_order, at_most)
        )

    def _with_sum(self, keys: DataFrame, terms: Sequence[SurprisalTerm]) -> DataFrame:
        df = keys.withColumn("surprise", lit(math.log2(self.alphabet)))
        for term in terms:
            df = (
                df.withColumn("masked", col("key").bitwiseAND(term.mask))
                .join(term.rows.selectExpr("key AS masked", "bits"), "masked", "left")
                .selectExpr(*keys.columns, "surprise + coalesce(bits, 0) AS surprise")
            )
        return df

    def _levels(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        for length in range(1, self.layout.order + 1):
            yield self.ngrams.filter(col("length") == length), self.contexts.filter(
                col("length") == length
            )


def collect_languages(df: DataFrame, at_most: int = MAX_LANGUAGES) -> list[str]:
    """Return the sorted distinct ``lang`` values, which must be non-null. Raise if there are more than ``at_most``."""
    languages = sorted(
        row.lang for row in df.select("lang").distinct().limit(at_most + 1).collect()
    )
    if len(languages) > at_most:
        raise ValueError(f"The model holds at most {at_most} languages")
    return languages


def language_bits(
    text_langs: pa.Array, languages: Sequence[str], offsets: np.ndarray
) -> np.ndarray:
    """Return the language bits of the key for each symbol, given the language of each text."""
    language_ids = (
        pc.index_in(text_langs, pa.array(languages, text_langs.type))
        .to_numpy()
        .astype(np.int64)
    )
    return np.repeat(language_ids << LANGUAGE_SHIFT, np.diff(offsets))


def count_keys(
    df: DataFrame, extract_keys: Callable[[TextBatch, pa.Array], np.ndarray]
) -> DataFrame:
    """Count each ``key`` that ``extract_keys`` returns for ``text`` and ``lang``, with map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in tally(
            extract_keys(texts, chunk["lang"])
            for chunk, texts in iter_text_chunks(batches)
        ):
            yield from pa.table({"key": keys, "count": counts}).to_batches(100_000)

    partial_counts = df.select("text", "lang").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@staging_scope()
def estimate(
    counts: DataFrame,
    layout: KeyLayout,
    alphabet: int,
    *,
    modified: bool,
    min_count: int,
) -> ModelTables:
    """Estimate a model from the counts of all highest-order n-grams over ``alphabet`` symbols.

    ``modified`` uses separate discounts for counts of 1, 2 and 3+. Totals, continuation counts and discounts are
    computed before pruning. All n-grams with a count of at least ``min_count`` are stored, with no size limit. The
    probability mass of pruned n-grams goes to the shorter context, so probabilities still sum to one.
    """
    levels = [settle(counts).withColumn("length", lit(layout.order))]
    for length in range(layout.order - 1, 0, -1):
        continuation_counts = (
            levels[-1]
            .groupBy(col("key").bitwiseAND(layout.mask(length)).alias("key"))
            .count()
        )
        levels.append(settle(continuation_counts).withColumn("length", lit(length)))
    ngrams = reduce(DataFrame.unionByName, levels).withColumn(
        "context", col("key").bitwiseAND(layout.context_mask)
    )

    ngrams = ngrams.withColumns(
        {"language": shiftright("key", LANGUAGE_SHIFT), "class": least("count", lit(5))}
    )
    discounts = counts.sparkSession.createDataFrame(
        estimate_discounts(ngrams, layout.order, modified)
    )

    totals = ngrams.groupBy("length", "context").agg(F.sum("count").alias("total"))
    stored = ngrams.filter(col("count") >= min_count).join(
        broadcast(discounts), ["length", "language", "class"]
    )
    discounted_prob = ((col("count") - col("discount")) / col("total")).alias("share")
    stored = settle(
        stored.join(totals, ["length", "context"]).select(
            "length", "key", "count", discounted_prob
        ),
        result=True,
    )
    contexts = stored.groupBy(
        "length", col("key").bitwiseAND(layout.context_mask).alias("key")
    )
    return ModelTables(
        layout,
        alphabet,
        stored,
        settle(contexts.agg((1 - F.sum("share")).alias("backoff")), result=True),
    )


def find_count_threshold(df: DataFrame, at_most: int) -> int:
    """Return the lowest bucketed ``count`` threshold that keeps no more than ``at_most`` rows."""
    histogram = _collect_numpy_columns(
        df.groupBy(_bucket_count(col("count")).alias("floor")).count()
    )
    descending_order = np.argsort(-histogram["floor"])
    valid_thresholds = histogram["floor"][descending_order][
        np.cumsum(histogram["count"][descending_order]) <= at_most
    ]
    return int(valid_thresholds.min(initial=np.iinfo(np.int64).max))


def _collect_numpy_columns(df: DataFrame) -> dict[str, np.ndarray]:
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _bucket_count(count: Column) -> Column:
    """Keep small counts exact and round larger ones down to a power of two, to bound the histogram size."""
    power_of_two = F.pow(lit(2), F.length(F.bin(count)) - 1).cast("long")
    return when(count <= _EXACT_COUNTS, count).otherwise(power_of_two)


def estimate_discounts(ngrams: DataFrame, order: int, modified: bool) -> pa.Table:
    """Estimate the ``discount`` for each ``length``, ``language`` and count ``class`` (1 to 4, or 5 for 5+)."""
    histogram = _collect_numpy_columns(
        ngrams.groupBy("length", "language", "class").agg(F.count("*").alias("ngrams"))
    )
    lengths, languages, classes = (
        histogram[name] for name in ("length", "language", "class")
    )
    count_of_counts = np.zeros((order, MAX_LANGUAGES, 5))
    count_of_counts[lengths - 1, languages, classes - 1] = histogram["ngrams"]
    discounts = discounts_by_count(count_of_counts[..., :4], modified)[
        lengths - 1, languages, np.minimum(classes, 3) - 1
    ]
    return pa.table(
        {
            "length": lengths,
            "language": languages,
            "class": classes,
            "discount": discounts,
        }
    )


def discounts_by_count(count_of_counts: np.ndarray, modified: bool) -> np.ndarray:
    """Compute the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    # A tiny or repetitive corpus may lack some of these counts, but discounts must still lie between 0 and the count.
    count_of_counts = np.maximum(count_of_counts, 1)
    count = np.arange(1, 4)
    base_discount = count_of_counts[..., :1] / (
        count_of_counts[..., :1] + 2 * count_of_counts[..., 1:2]
    )
    if modified:
        return np.clip(
            count
            - (count + 1)
            * base_discount
            * count_of_counts[..., 1:]
            / count_of_counts[..., :-1],
            0.05,
            count - 0.05,
        )
    return np.repeat(np.clip(base_discount, 0.05, 0.95), 3, axis=-1)
