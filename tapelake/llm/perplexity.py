"""Filter out documents whose perplexity is too high or too low under a per-language word n-gram model."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    try_divide,
    when,
)

from tapelake.folders import staging_scope
from tapelake.functions.numbers import zero_if_null
from tapelake.llm.arrays import concat_ranges
from tapelake.llm.frames import CachedBroadcast, num_partitions_for, row_key, settle
from tapelake.llm.kneser_ney import collect_languages
from tapelake.llm.rules import COUNT_COLUMNS, violates_rules, text_counts
from tapelake.llm.scoring import NgramReader, Scorer
from tapelake.llm.texts import TextBatch, Words
from tapelake.llm.word_counts import (
    BOUNDARY_MARKS,
    Rings,
    estimate_bigram_splits,
    count_ngrams,
    get_wave_indices,
    ngram_keys,
)
from tapelake.llm.word_model import WITHOUT_CONTEXT, WordModel, estimate_word_model
from tapelake.operators.quantiles import exact_quantiles
from tapelake.operators.versions import union_all


@dataclass(frozen=True)
class PerplexityBands:
    """Thresholds on how far a document's log perplexity may deviate from its language's median.

    Each limit is ``spreads`` interquartile ranges beyond the nearer quartile. In perplexity terms, it is also at least
    a factor of ``below`` or ``above`` from the median, so nothing is dropped from a language of uniformly good quality.
    Short texts have higher variance, so limits widen as if each text had ``typical_words`` more words at the median.
    """

    spreads: float = 1.5
    below: float = 2.5
    above: float = 2.5
    typical_words: int = 30


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. None of them affects the result.

    N-grams are counted and looked up in sequential passes (waves). Each handles at most ``1 / waves`` of the text,
    unless fewer passes of ``wave_bytes`` are enough. More passes use less disk. A text is tokenized only in the passes
    for its own language. Each counting task processes about ``shard_size`` words. The most frequently used
    ``broadcast_bytes`` of a pass's hash array are broadcast, and the rest is sharded.
    """

    waves: int = 5
    wave_bytes: int = 32 * 2**20
    shard_size: int = 1_000_000
    broadcast_bytes: int = 64 * 2**20


def filter_by_perplexity(
    docs: DataFrame,
    *,
    bands: PerplexityBands = PerplexityBands(),
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Evaluate each row by the heuristic rules and its perplexity under a modified Kneser-Ney model of its ``lang``.

    The models are trained on every n-gram of all rows and use leave-one-out scoring for each word (see ``word_model``).
    Exact duplicates don't lower a text's perplexity, but many near-duplicates do. The bands are derived from the exact
    quartiles of the rows that pass the rules. A row is ``kept`` if it passes them and is within the bands (inclusive).

    Returns one row per input row, including duplicates, with ``doc_id``, the counts from ``rules.text_counts``,
    ``base_failed``, ``kept``, ``perplexity``, ``lower_band``, ``upper_band`` and ``unigram_perplexity``, a baseline
    that randomly ordered words don't beat. Other input columns are ignored. Rows without a ``lang`` are treated as a
    separate language, and more than 1024 languages raise an error. A text that is null or has no words gets zero counts
    and a null perplexity, and fails the rules. Each text is loaded in full and must fit in a task's memory. Empty input
    gives empty output.
    """
    scored = _score_documents(
        docs.select("doc_id", "text", coalesce("lang", lit("")).alias("lang")), sizes
    )
    scored = scored.withColumn("base_failed", violates_rules())
    band_scale = 1 + try_divide(lit(bands.typical_words), "n_words")
    lower = col("median") - band_scale * col("below")
    upper = col("median") + band_scale * col("above")
    return scored.join(
        broadcast(_compute_entropy_limits(scored.filter("NOT base_failed"), bands)),
        "lang",
        "left",
    ).select(
        "doc_id",
        *COUNT_COLUMNS[:-1],
        "base_failed",
        (~col("base_failed") & col("entropy").between(lower, upper)).alias("kept"),
        F.pow(2.0, "entropy").alias("perplexity"),
        F.pow(2.0, lower).alias("lower_band"),
        F.pow(2.0, upper).alias("upper_band"),
        F.pow(2.0, "unigram_entropy").alias("unigram_perplexity"),
        COUNT_COLUMNS[-1],
    )


@staging_scope()
def _score_documents(docs: DataFrame, sizes: PartitionConfig) -> DataFrame:
    """Compute each row's text counts, plus its ``entropy`` and ``unigram_entropy`` in bits per token."""
    languages = collect_languages(docs)
    bytes_by_language = dict(
        docs.groupBy("lang").agg(zero_if_null(F.sum(octet_length("text")))).collect()
    )
    total_bytes = sum(bytes_by_language.values())
    bytes_per_pass = num_partitions_for(
        total_bytes, min(sizes.waves, num_partitions_for(total_bytes, sizes.wave_bytes))
    )
    bigram_splits = CachedBroadcast(
        docs.sparkSession, estimate_bigram_splits(docs, languages, sizes.shard_size)
    )
    scored_groups = []
    for group in _group_languages(bytes_by_language, bytes_per_pass) or [[]]:
        group_docs = docs.filter(col("lang").isin(group))
        group_bytes = sum(bytes_by_language[language] for language in group)
        waves = num_partitions_for(group_bytes, bytes_per_pass)
        with staging_scope():
            with staging_scope():
                counts = count_ngrams(
                    group_docs,
                    languages,
                    bigram_splits,
                    group_bytes,
                    waves,
                    sizes.shard_size,
                )
                model = estimate_word_model(counts, len(languages))
            scored_groups.append(
                settle(
                    _compute_entropies(
                        group_docs, languages, model, waves, sizes.broadcast_bytes
                    ),
                    result=True,
                )
            )
    bigram_splits.release()
    return settle(union_all(scored_groups), result=True)


def _group_languages(
    bytes_by_language: Mapping[str, int], bytes_per_pass: int
) -> list[list[str]]:
    """Group languages to model together. They share no n-grams, so one joins a group only if that adds no pass."""

    def count_passes(group: Sequence[str]) -> int:
        return num_partitions_for(
            sum(bytes_by_language[language] for language in group), bytes_per_pass
        )

    groups = []
    for language in sorted(
        bytes_by_language, key=lambda name: (-bytes_by_language[name], name)
    ):
        if candidates := [
            group
            for group in groups
            if count_passes([*group, language]) == count_passes(group)
        ]:
            min(candidates, key=count_passes).append(language)
        else:
            groups.append([language])
    return groups


def _compute_entropies(
    docs: DataFrame,
    languages: Sequence[str],
    model: WordModel,
    waves: int,
    broadcast_bytes: int,
) -> DataFrame:
    scored, *later_passes = (
        _score_pass(docs, languages, model, wave, waves, broadcast_bytes)
        for wave in range(waves)
    )
    if later_passes:
        # Duplicate rows have the same key and bits, so scale the mean instead of summing to count each pass once.
        total_bits = array(*(waves * avg(col("bits")[variant]) for variant in (0, 1)))
        row_totals = (
            union_all([scored, *later_passes])
            .groupBy("row")
            .agg(total_bits.alias("bits"))
        )
        scored = scored.drop("bits").join(settle(row_totals), "row")
    unknown_bits = map_from_arrays(lit(languages or [""]), lit(model.unknown_bits))[
        col("lang")
    ]

    def compute_entropy(variant: int) -> Column:
        # Rounding lets tasks pre-aggregate equal values before the quartile shuffle.
        mean = F.round(
            unknown_bits + col("bits")[variant] / (col("n_words") + BOUNDARY_MARKS), 4
        )
        return when(col("n_words") > 0, mean)

    return scored.withColumns(
        {"entropy": compute_entropy(0), "unigram_entropy": compute_entropy(1)}
    ).drop("row", "bits")


@staging_scope()
def _score_pass(
    docs: DataFrame,
    languages: Sequence[str],
    model: WordModel,
    wave: int,
    waves: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Compute each row's ``bits`` for one pass's keys, with and without context. The first pass adds text counts."""

    def read_ngrams(texts: TextBatch, text_languages: pa.Array) -> tuple:
        words = Words(texts)
        keys, bounds, unigram_positions = _get_pass_keys(
            Rings.of(words, text_languages, languages), wave, waves
        )
        return (
            keys,
            bounds,
            {"n_words": words.counts} if wave else text_counts(texts, words),
            unigram_positions,
        )

    reader = NgramReader(
        read_ngrams,
        ", ".join(f"{name} long" for name in (["n_words"] if wave else COUNT_COLUMNS)),
        ["text", "lang"],
    )
    scorer = Scorer.of_addends(
        model.addends.filter(col("wave") == wave), [0, WITHOUT_CONTEXT], broadcast_bytes
    )
    scored = scorer.score(docs.select("*", row_key("doc_id", "text", "lang")), reader)
    scored = settle(scored.drop("text"), result=True)
    scorer.local.release()
    return scored


def _get_pass_keys(
    rings: Rings, wave: int, waves: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one pass's n-gram keys, the bounds of each text's keys, and the positions of the unigram keys."""
    history = rings.history(3)
    unigrams = ngram_keys(history[:1])
    bigrams = ngram_keys(history[:2])
    unigram_indices = get_wave_indices(unigrams, wave, waves)
    bigram_indices = get_wave_indices(bigrams, wave, waves)
    unigram_bounds = np.searchsorted(unigram_indices, rings.bounds)
    bigram_bounds = np.searchsorted(bigram_indices, rings.bounds)
    bounds = unigram_bounds + 2 * bigram_bounds
    unigram_positions = concat_ranges(bounds[:-1], np.diff(unigram_bounds))
    bigram_positions = np.arange(0, 2 * len(bigram_indices), 2) + np.repeat(
        unigram_bounds[1:], np.diff(bigram_bounds)
    )
    keys = np.empty(bounds[-1], np.int64)
    keys[unigram_positions], keys[bigram_positions] = unigrams.take(
        unigram_indices
    ), bigrams.take(bigram_indices)
    keys[bigram_positions + 1] = ngram_keys(
        [symbols.take(bigram_indices) for symbols in history]
    )
    return keys, bounds, unigram_positions


def _compute_entropy_limits(scored: DataFrame, bands: PerplexityBands) -> DataFrame:
    """Return a small table of each language's ``median`` entropy and the allowed deviation ``below`` and ``above``."""
    quartiles = exact_quantiles(
        scored, ["lang"], "entropy", {"low": 0.25, "median": 0.5, "high": 0.75}
    )
    q1 = col("low")
    median = col("median")
    q3 = col("high")
    iqr_margin = bands.spreads * (q3 - q1)
    below = greatest(median - q1 + iqr_margin, lit(math.log2(bands.below)))
    above = greatest(q3 - median + iqr_margin, lit(math.log2(bands.above)))
    return settle(
        quartiles.select("lang", "median", below.alias("below"), above.alias("above"))
    )
