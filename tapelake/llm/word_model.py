"""Per-language modified Kneser-Ney trigram models for scoring the corpus they were trained on.

Scoring is leave-one-out: each word's occurrence is held out together with all its duplicates. Its trigram count is
decremented; if that reaches zero, so is its bigram count, and likewise its unigram count. Discounts and vocabulary size
stay fixed.

A text's surprisal is then a sum of terms that can be looked up by key in any order. Every token starts at the
unknown-word cost. Each stored n-gram subtracts its gain over backing off and adds its own backoff cost as a context.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    try_divide,
    when,
)

from tapelake.llm.frames import settle
from tapelake.llm.kneser_ney import discounts_by_count
from tapelake.llm.word_counts import (
    SUCCESSOR_COUNT_COLUMNS,
    HIGH_USAGE_THRESHOLD,
    SYMBOL_BITS,
    WORD_COLUMNS,
    NgramCounts,
    ngram_key,
)
from tapelake.operators.versions import union_all, union_labelled
from tapelake.session import settings

# Flipping this bit in a text's keys gives its unigram surprisal, which ignores word order.
WITHOUT_CONTEXT = 1 << 62

# The JVM does not JIT-compile methods above this size. The limit makes Spark generate several smaller ones instead.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Joins on word use a shuffled hash join, avoiding a sort, when every partition of one side is below this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


class WordModel(NamedTuple):
    """``addends`` holds each ``key`` with its ``bits``, its ``wave`` (batch) and its lookup ``count``.
    A trigram belongs to the wave of its suffix bigram. ``unknown_bits`` holds each language's base cost per token,
    before the addends are applied.
    """

    addends: DataFrame
    unknown_bits: list[float]


def estimate_word_model(counts: NgramCounts, num_languages: int) -> WordModel:
    """Estimate the model from n-gram counts. Its rows are staged with ``result=True`` so they can outlive the counts."""
    smoothing = _Smoothing.of(counts, max(num_languages, 1))
    num_waves = len(counts.bigrams)
    words = settle(counts.words.filter(f"total > 1 OR uses >= {HIGH_USAGE_THRESHOLD}"))
    words = words.withColumn("wave", pmod(ngram_key(1), num_waves))
    unigram_bits = -log2(
        smoothing.unigram(col("count")).held_out
    ) - _lookup_by_language(smoothing.unknown_bits())
    bits_with_backoff = unigram_bits - log2(smoothing.context(2).backoff())
    no_context_addends = _select_addends(
        words, ngram_key(1).bitwiseXOR(WITHOUT_CONTEXT), unigram_bits, "wave"
    )
    with settings(words.sparkSession, _CODEGEN_CONF | _HASH_JOIN_CONF):
        tables = [
            settle(
                _select_addends(words, ngram_key(1), bits_with_backoff, "wave").union(
                    no_context_addends
                ),
                result=True,
            )
        ]
        for wave in range(num_waves):
            # A literal wave column lets Spark prune the tables of all other waves.
            higher_order = settle(
                _build_higher_order_addends(smoothing, words, counts, wave), result=True
            )
            tables.append(higher_order.withColumn("wave", lit(wave)))
    return WordModel(union_all(tables), smoothing.unknown_bits().tolist())


def _build_higher_order_addends(
    smoothing: "_Smoothing", words: DataFrame, counts: NgramCounts, wave: int
) -> DataFrame:
    """Build the addends for a wave's bigrams and for the trigrams whose suffix bigram is in that wave."""
    bigrams = counts.bigrams[wave]
    num_waves = len(counts.bigrams)
    context = smoothing.context(3)
    stat_columns = "uses", "total", context.mass.alias("mass")
    trigrams = counts.trigrams.filter(pmod(ngram_key(2), num_waves) == wave).select(
        *WORD_COLUMNS, "count", *stat_columns
    )
    bigrams = bigrams.select(
        *WORD_COLUMNS[:2], col("count").alias("pair_count"), *stat_columns
    )
    context_words = words.select("word0", "total", smoothing.context(2).mass).toDF(
        "word1", "word_total", "word_mass"
    )
    ngrams = (
        union_all(
            [
                bigrams,
                trigrams.join(
                    bigrams.select(*WORD_COLUMNS[:2], "pair_count"),
                    WORD_COLUMNS[:2],
                    "left",
                ),
            ]
        )
        .join(words.select("word0", col("count").alias("word_count")), "word0", "left")
        .join(context_words, "word1", "left")
        .fillna(1, ["pair_count", "word_count", "word_total"])
    )
    mass = coalesce("word_mass", smoothing.discount(2, lit(1)))
    word_context = _ContextStats(smoothing, 2, col("word_total"), mass)
    pair_context = _ContextStats(smoothing, 3, col("total"), col("mass"))
    ngrams, unigram = _with_estimate_columns(
        ngrams, "unigram", smoothing.unigram(col("word_count"))
    )
    ngrams, bigram = _with_estimate_columns(
        ngrams, "bigram", word_context.estimate(col("pair_count"), unigram)
    )
    trigram = pair_context.estimate(col("count"), bigram)

    is_bigram = col("word2").isNull()
    gain = when(
        is_bigram,
        bigram.held_out
        / unigram.held_out
        / word_context.backoff()
        * pair_context.backoff(),
    )
    gain = gain.otherwise(trigram.held_out / bigram.held_out / pair_context.backoff())
    return _select_addends(
        ngrams, when(is_bigram, ngram_key(2)).otherwise(ngram_key(3)), -log2(gain)
    )


def _select_addends(
    ngrams: DataFrame, key: Column, bits: Column, *keep_columns: str
) -> DataFrame:
    return ngrams.select(
        *keep_columns,
        key.alias("key"),
        bits.cast("float").alias("bits"),
        col("uses").alias("count"),
    )


class _ProbabilityEstimate(NamedTuple):
    """A word's conditional probability, from the full counts (``whole``) and leave-one-out (``held_out``)."""

    whole: Column
    held_out: Column


def _with_estimate_columns(
    df: DataFrame, prefix: str, estimate: _ProbabilityEstimate
) -> tuple[DataFrame, _ProbabilityEstimate]:
    columns = {
        f"{prefix}_{field}": value for field, value in estimate._asdict().items()
    }
    return df.withColumns(columns), _ProbabilityEstimate(*map(col, columns))


@dataclass(frozen=True)
class _ContextStats:
    """The ``total`` count and discount ``mass`` of the n-grams of order ``length`` that share a context."""

    smoothing: "_Smoothing"
    length: int
    total: Column
    mass: Column

    def estimate(
        self, count: Column, lower_order: _ProbabilityEstimate
    ) -> _ProbabilityEstimate:
        discount, held_out_discount = (
            self.smoothing.discount(self.length, n) for n in (count, count - 1)
        )
        full_prob = (count - discount + self.mass * lower_order.whole) / self.total
        held_out_prob = try_divide(
            count
            - 1
            - held_out_discount
            + (self.mass - discount + held_out_discount) * lower_order.whole,
            self.total - 1,
        )
        return _ProbabilityEstimate(
            full_prob,
            when(count > 1, held_out_prob).otherwise(
                self.backoff() * lower_order.held_out
            ),
        )

    def backoff(self) -> Column:
        """Return the backoff weight after holding out a singleton n-gram.

        If the context has no singletons, the weight cancels out for all its n-grams, so any positive value works.
        """
        remaining_mass = self.mass - self.smoothing.discount(self.length, lit(1))
        return when(remaining_mass > 0, remaining_mass / (self.total - 1)).otherwise(
            1.0
        )


@dataclass(frozen=True)
class _Smoothing:
    """Per-language smoothing parameters: ``discounts`` by order and count, and unigram counts-of-counts and totals."""

    discounts: np.ndarray
    words_by_count: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts: NgramCounts, num_languages: int) -> "_Smoothing":
        """Estimate the parameters. Singleton n-grams may not be stored, so their number comes from successor counts."""
        ngrams = union_labelled(
            "level",
            dict(enumerate([counts.words, union_all(counts.bigrams), counts.trigrams])),
        )
        histogram = array(
            *(count_if(least("count", lit(5)) == count) for count in range(1, 6))
        )
        stats = ngrams.groupBy("level", _language_id()).agg(
            histogram, F.sum("count"), F.sum("once")
        )
        counts_of_counts, (totals, singletons) = np.zeros(
            (3, num_languages, 5)
        ), np.zeros((2, 3, num_languages))
        for level, language, *sums in stats.collect():
            (
                counts_of_counts[level, language],
                totals[level, language],
                singletons[level, language],
            ) = sums
        pruned_bigrams = singletons[0] - counts_of_counts[1, :, 0]
        counts_of_counts[1:, :, 0] = singletons[0], singletons[1] + pruned_bigrams
        words_by_count = np.column_stack(
            [counts_of_counts[0, :, :2], counts_of_counts[0, :, 2:].sum(axis=1)]
        )
        return cls(
            discounts_by_count(counts_of_counts[..., :4], modified=True),
            words_by_count,
            totals[0],
        )

    def discount(self, length: int, count: Column) -> Column:
        d1, d2, d3_plus = (
            _lookup_by_language(values) for values in self.discounts[length - 1].T
        )
        return when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)

    def context(self, length: int) -> _ContextStats:
        """Build context statistics from a row's ``SUCCESSOR_COUNT_COLUMNS``."""
        mass1, mass2, mass3_plus = (
            col(name) * self.discount(length, lit(i))
            for i, name in enumerate(SUCCESSOR_COUNT_COLUMNS[1:], 1)
        )
        return _ContextStats(self, length, col("total"), mass1 + mass2 + mass3_plus)

    def unigram(self, count: Column) -> _ProbabilityEstimate:
        uniform = _lookup_by_language(self._uniform())
        context = _ContextStats(
            self,
            1,
            _lookup_by_language(self.totals),
            _lookup_by_language(self._masses()),
        )
        return context.estimate(count, _ProbabilityEstimate(uniform, uniform))

    def unknown_bits(self) -> np.ndarray:
        """Return the surprisal of a singleton word, which is out of vocabulary once it is held out."""
        backoff = (self._masses() - self.discounts[0, :, 0]) / np.maximum(
            self.totals - 1, 1
        )
        return -np.log2(
            np.where(self.words_by_count[:, 0] > 0, backoff, 1) * self._uniform()
        )

    def _masses(self) -> np.ndarray:
        return (self.words_by_count * self.discounts[0]).sum(axis=1)

    def _uniform(self) -> np.ndarray:
        return 1 / np.maximum(self.words_by_count.sum(axis=1), 1)


def _language_id() -> Column:
    return shiftright("word0", SYMBOL_BITS).cast("int")


def _lookup_by_language(values: np.ndarray) -> Column:
    return get(lit(values.tolist()), _language_id())
