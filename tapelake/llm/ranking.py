"""Document quality ranking with a Bradley-Terry model. The odds that one text is preferred over another increase with
the difference between their utilities, which are linear in the text features.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    row_number,
    try_mod,
    when,
    xxhash64,
    zip_with,
)

from tapelake.llm.arrays import parent_indices, run_bounds, segment_sums
from tapelake.llm.frames import num_partitions_for, settle
from tapelake.llm.texts import TextBatch, Words, byte_table, map_texts

_CHARACTER_KINDS = [
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:",
    "!?",
    "\n",
]
_KIND_OF_BYTE = byte_table(
    {characters: kind for kind, characters in enumerate(_CHARACTER_KINDS, 1)}
)

FEATURES = [
    *("capitals", "digits", "symbols", "punctuation", "exclamations", "line_breaks"),
    *("short_words", "long_words", "repeated_words", "stuttered_words", "length"),
]

_LABELS_PER_POOL = 1000
_MAX_UTILITY = 64
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class Cut:
    """A quantile cutoff, where ``share`` is the fraction of the corpus below the ``utility`` threshold."""

    share: float
    utility: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    drop_share: float | None = None,
    score_at_cut: float = 0.5,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Score documents with a model trained to prefer ``labels`` with ``quality`` 1 over 0, and apply a cutoff.

    The model is fitted on at most ``max_pairs`` pairs. The cutoff is a quantile of the utilities of all rows: the one
    at ``drop_share``, or by default the one that best agrees with all labels. Tied rows are kept or dropped together.

    Returns one row per input row, including duplicates, with ``doc_id``, ``utility``, ``score``, ``kept`` and the
    cutoff's ``dropped_share``. Other input columns are ignored. The score is the probability of being preferred over a
    text at the cutoff, with the odds scaled so that the cutoff scores ``score_at_cut``. It depends only on the full
    text, and null text is treated as empty. Labels containing nulls and documents with conflicting labels are excluded
    from training. Unless both classes are present, all utilities are 0, and every row is kept except when there are
    only negative labels. Empty input produces empty output.
    """
    features = settle(text_features(docs))
    doc_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).groupBy("doc_id")
    doc_labels = settle(
        doc_labels.agg(avg("quality").alias("quality")).filter(
            col("quality").isin(0, 1)
        )
    )
    weights = fit_weights(features, preference_pairs(doc_labels), max_pairs=max_pairs)
    ranked = features.select("doc_id", utility(weights).alias("utility"))
    cutoff = _choose_cutoff(ranked.join(doc_labels, "doc_id", "left"), drop_share)
    score = score_at_cut / (
        score_at_cut + (1 - score_at_cut) * exp(cutoff.utility - col("utility"))
    )
    return ranked.withColumns(
        {
            "score": score,
            "kept": score >= score_at_cut,
            "dropped_share": lit(cutoff.share),
        }
    )


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` vector, ordered as in ``FEATURES``, for every row."""
    return docs.select(
        "doc_id",
        map_texts(_features, "features array<double>", "text")["features"].alias(
            "features"
        ),
    )


def preference_pairs(labels: DataFrame, pairs_per_doc: int = 4) -> DataFrame:
    """Generate up to ``pairs_per_doc`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0) per distinct id.

    Ids are hashed into pools of about a thousand, and each is paired with the next few ids of the opposite class in
    its pool.
    """
    num_pools = num_partitions_for(labels.count(), _LABELS_PER_POOL)
    pooled = labels.select(
        "doc_id", "quality", pmod(xxhash64("doc_id"), lit(num_pools)).alias("pool")
    )
    pool_window = Window.partitionBy("pool")
    class_window = Window.partitionBy("pool", "quality")
    indexed = pooled.repartition("pool").withColumns(
        {
            "seat": row_number().over(class_window.orderBy(xxhash64("doc_id"))) - 1,
            "others": count("*").over(pool_window) - count("*").over(class_window),
        }
    )
    indices = array(
        *(
            try_mod(col("seat") * pairs_per_doc + i, col("others"))
            for i in range(pairs_per_doc)
        )
    )
    candidates = indexed.select(
        col("doc_id").alias("challenger"),
        "pool",
        (1 - col("quality")).alias("quality"),
        explode(indices).alias("seat"),
    )
    is_good = col("quality") == 1
    winner, loser = (
        when(cond, col("doc_id")).otherwise(col("challenger"))
        for cond in (is_good, ~is_good)
    )
    matched = candidates.join(indexed, ["pool", "quality", "seat"])
    return matched.select(winner.alias("winner"), loser.alias("loser")).distinct()


def fit_weights(
    features: DataFrame,
    pairs: DataFrame,
    *,
    max_pairs: int = 100_000,
    ridge: float = 1e-4,
) -> np.ndarray:
    """Fit weights that minimize the logistic loss on the feature differences between ``winner`` and ``loser``.

    Runs Newton's method on a hash-based sample of at most ``max_pairs`` pairs. With no pairs, the weights are 0.
    """
    sample = settle(_sample_pairs(settle(pairs.select("winner", "loser")), max_pairs))
    for role in ("winner", "loser"):
        role_features = features.select(
            col("doc_id").alias(role), col("features").alias(f"{role}_features")
        )
        matched = role_features.join(broadcast(sample.select(role)), role, "semi")
        sample = sample.join(
            matched.groupBy(role).agg(
                F.min(f"{role}_features").alias(f"{role}_features")
            ),
            role,
        )
    diffs = sample.select(
        zip_with("winner_features", "loser_features", lambda a, b: a - b).alias("gap")
    ).toArrow()
    diffs = (
        diffs["gap"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    diffs = diffs[np.lexsort(diffs.T)]

    weights = np.zeros(len(FEATURES))
    num_pairs = max(len(diffs), 1)
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        hessian = (
            diffs.T * error_prob * (1 - error_prob)
        ) @ diffs / num_pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, diffs.T @ error_prob / num_pairs - ridge * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def utility(weights: np.ndarray) -> Column:
    """Return the weighted sum of a row's ``features``, clamped to a fixed range to bound the histogram size."""
    total = sum(col("features")[i] * float(weight) for i, weight in enumerate(weights))
    return greatest(lit(-_MAX_UTILITY), least(lit(_MAX_UTILITY), total))


def _features(texts: TextBatch) -> dict:
    n_texts = len(texts)
    words = Words(texts, fold_case=True)
    n_kinds = len(_CHARACTER_KINDS) + 1
    byte_counts = np.bincount(
        parent_indices(texts.bounds) * n_kinds + _KIND_OF_BYTE.take(texts.data),
        minlength=n_texts * n_kinds,
    )
    byte_ratios = (
        byte_counts.reshape(n_texts, n_kinds)[:, 1:]
        / np.maximum(np.diff(texts.bounds), 1)[:, None]
    )

    keys = parent_indices(words.bounds) << 40 | (words.hashes >> 24).astype(np.int64)
    word_stats = [
        segment_sums(words.lengths <= 3, words.bounds),
        segment_sums(words.lengths > 20, words.bounds),
    ]
    for sequence in (np.sort(keys), keys):
        word_stats.append(
            words.counts
            - np.bincount(sequence[run_bounds(sequence)[:-1]] >> 40, minlength=n_texts)
        )
    word_ratios = np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None]
    return {
        "features": list(
            np.column_stack(
                [np.sqrt(byte_ratios), word_ratios, np.log1p(words.counts) / 10]
            )
        )
    }


def _sample_pairs(pairs: DataFrame, size: int) -> DataFrame:
    """Return the pairs with the lowest hashes. Prefiltering limits the final task to about ``2 * size`` rows."""
    scaled_hash = pmod(xxhash64("winner", "loser"), lit(2**53)) / 2**53
    return (
        pairs.filter(scaled_hash * pairs.count() <= 2 * size)
        .orderBy(scaled_hash, "winner", "loser")
        .limit(size)
    )


def _choose_cutoff(ranked: DataFrame, drop_share: float | None) -> Cut:
    """Return the lowest-error cutoff between two utility bins, breaking ties by the widest gap."""
    bins = ranked.groupBy(rint(col("utility") * _BINS_PER_UNIT).alias("bin"))
    bins = bins.agg(
        count("*"), count_if(col("quality") == 1) - count_if(col("quality") == 0)
    ).collect()
    if not bins:
        return Cut(0.0, 0.0)
    centres, row_counts, net_positives = np.array(sorted(bins)).T
    edges = (
        np.concatenate(
            [[centres[0] - _BINS_PER_UNIT], centres, [centres[-1] + _BINS_PER_UNIT]]
        )
        / _BINS_PER_UNIT
    )
    drop_shares = np.cumsum([0, *row_counts]) / row_counts.sum()
    errors = (
        np.cumsum([0, *net_positives])
        if drop_share is None
        else np.abs(drop_shares - drop_share)
    )
    best = np.lexsort([-np.diff(edges), errors])[0]
    return Cut(float(drop_shares[best]), float(edges[best : best + 2].mean()))
