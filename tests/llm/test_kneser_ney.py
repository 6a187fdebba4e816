from collections import Counter

import numpy as np
import pytest

from tapelake.llm.kneser_ney import (
    LANGUAGE_SHIFT,
    KeyLayout,
    estimate,
    collect_languages,
)
from tests.builders import make_df, values

ALPHABET, LAYOUT = 30, KeyLayout(3)
SYMBOLS = np.minimum(np.random.default_rng(0).zipf(1.5, 600), ALPHABET)
TRIGRAMS = Counter(zip([0, 0, *SYMBOLS], [0, *SYMBOLS], SYMBOLS, strict=False))


def fit_model(**options):
    key_counts = Counter(
        (
            LAYOUT.ngrams(SYMBOLS, np.array([0, len(SYMBOLS)])) | 1 << LANGUAGE_SHIFT
        ).tolist()
    )
    return estimate(
        make_df("key long, count long", key_counts.items()), LAYOUT, ALPHABET, **options
    )


def next_symbol_distribution(model, first, second, language=1):
    context = (
        language << LANGUAGE_SHIFT | (first << LAYOUT.bits | second) << LAYOUT.bits
    )
    return 2 ** -model.surprise(context | np.arange(1, ALPHABET + 1))


def reference_probability(counts: Counter, ngram: tuple, modified: bool) -> float:
    if not ngram:
        return 1 / ALPHABET
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], modified
    )
    n = [
        max(1, sum(count == frequency for count in counts.values()))
        for frequency in range(5)
    ]
    base_discount = n[1] / (n[1] + 2 * n[2])

    def discount(count):
        k = min(count, 3)
        return k and min(
            max(
                (
                    k - (k + 1) * base_discount * n[k + 1] / n[k]
                    if modified
                    else base_discount
                ),
                0.05,
            ),
            k - 0.05,
        )

    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        counts[ngram]
        - discount(counts[ngram])
        + sum(map(discount, context_counts)) * lower_order_prob
    ) / sum(context_counts)


@pytest.mark.parametrize("modified", [False, True])
def test_probabilities_match_reference_formula(modified):
    model = fit_model(modified=modified, min_count=1).in_memory()
    for context in [(0, 0), (1, 1), (2, 1), (29, 1), (29, 29)]:
        expected = [
            reference_probability(TRIGRAMS, (*context, symbol), modified)
            for symbol in range(1, ALPHABET + 1)
        ]
        assert next_symbol_distribution(model, *context) == pytest.approx(
            expected, rel=1e-5
        )
    assert next_symbol_distribution(model, 1, 1, language=0) == pytest.approx(
        1 / ALPHABET
    )


def test_pruned_model_reports_correct_size_and_stays_normalized():
    estimates = fit_model(modified=True, min_count=5)
    model = estimates.in_memory()
    ngrams_per_order = [
        np.count_nonzero(probabilities.values) for probabilities, _ in model.levels
    ]
    assert (ngrams_per_order[-1], sum(ngrams_per_order)) == (
        sum(count >= 5 for count in TRIGRAMS.values()),
        estimates.ngrams.count(),
    )
    assert (
        sum(
            table.hashes.nbytes + table.values.nbytes
            for level in model.levels
            for table in level
        )
        == estimates.size()
    )
    assert [
        next_symbol_distribution(model, first, 1).sum() for first in range(5)
    ] == pytest.approx([1] * 5, rel=1e-5)


def test_join_based_surprisal_matches_in_memory_model():
    estimates = fit_model(modified=True, min_count=2)
    symbols = np.random.default_rng(1).permutation(SYMBOLS)
    ngrams = LAYOUT.ngrams(symbols, np.array([0, len(symbols)]))
    keys = np.unique([ngrams, ngrams | 1 << LANGUAGE_SHIFT])
    joined = values(
        estimates.with_surprise(make_df("key long", zip(keys.tolist()))),
        "key",
        "surprise",
    )
    assert [surprisal for _, surprisal in joined] == pytest.approx(
        estimates.in_memory().surprise(keys), rel=1e-5
    )


@pytest.mark.parametrize("at_most", [0, 10, 10**6])
def test_most_frequent_ngrams_respect_limit(at_most):
    cutoff_count = [*sorted(TRIGRAMS.values(), reverse=True)[at_most:], 0][0]
    top_ngrams_df = fit_model(modified=False, min_count=1).most_frequent(at_most)
    assert values(top_ngrams_df, "count") == sorted(
        count for count in TRIGRAMS.values() if count > cutoff_count
    )


def test_ngrams_do_not_cross_document_boundaries():
    keys = KeyLayout(2).ngrams(np.array([1, 2, 3]), np.array([0, 2, 2, 3, 3]))
    assert keys.tolist() == [1, 1 << KeyLayout(2).bits | 2, 3]


def test_rejects_too_many_languages():
    with pytest.raises(ValueError, match="at most 2"):
        collect_languages(make_df("lang string", [("a",), ("b",), ("c",)]), at_most=2)
