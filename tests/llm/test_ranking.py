import math
import string
from itertools import pairwise

import numpy as np
import pytest

from tapelake.llm.ranking import FEATURES, fit_weights, preference_pairs, score_quality
from tests.builders import make_df, values
from tests.llm.corpora import documents, prose, add_conflicting_columns


def labels(*rows):
    return make_df("doc_id long, quality int", rows)


def text_of(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text, deliberately corrupted for every fourth seed."""
    text = prose(seed, num_words)
    return (
        text
        if seed % 4
        else [text.upper().replace(" ", "!! "), text.replace(" ", " | ")][seed // 4 % 2]
    )


def test_ranks_unlabelled_documents_by_text_only():
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(120)]
    rows += [
        (200, None),
        (201, ""),
        (None, text_of(1)),
        (1, text_of(1)),
        (202, prose(0) + text_of(4, 200_000)),
    ]
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)]
    edge_case_labels = [(1, 1), (None, 0), (61, None), (62, 0), (62, 1), (999, 0)]
    result_rows = score_quality(
        add_conflicting_columns(documents(*rows)),
        labels(*train_labels, *edge_case_labels),
        score_at_cut=0.3,
    ).collect()
    scores = {row.doc_id: row.score for row in result_rows}

    assert len(result_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in result_rows
    )
    assert [scores[doc_id] >= 0.3 for doc_id in range(120)] == [
        doc_id % 4 > 0 for doc_id in range(120)
    ]
    assert (scores[200], scores[None]) == (scores[201], scores[1])
    assert scores[202] < 0.3


def test_drops_requested_fraction_of_documents():
    docs_df = documents(*(prose(0).replace(" ", " ## ", count) for count in range(50)))
    scored_df = score_quality(docs_df, labels((0, 1), (49, 0)), drop_share=0.8)
    assert values(scored_df.filter("kept"), "doc_id", "dropped_share") == [
        (doc_id, 0.8) for doc_id in range(10)
    ]


def test_keeps_all_documents_with_zero_utility_when_labels_are_empty():
    assert (
        values(score_quality(documents("a", "B!"), labels()), "utility", "kept")
        == [(0, True)] * 2
    )


def test_preference_pair_count_is_linear_in_label_count():
    pairs = preference_pairs(
        labels(*((doc_id, int(doc_id % 3 > 0)) for doc_id in range(3000)))
    ).collect()
    assert all(winner % 3 and not loser % 3 for winner, loser in pairs)
    assert (
        len({doc_id for pair in pairs for doc_id in pair})
        == 3000
        < len(pairs)
        <= 4 * 3000
    )


def test_recovers_weights_from_sampled_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.linspace(-1, 1, len(FEATURES))
    features = rng.normal(size=(500, len(FEATURES)))
    a, b = rng.integers(0, 500, (2, 30_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ true_weights
    pairs_df = make_df(
        "winner long, loser long",
        map(tuple, np.where(a_wins, [a, b], [b, a]).T.tolist()),
    )
    features_df = make_df(
        "doc_id long, features array<double>", enumerate(features.tolist())
    )
    assert fit_weights(features_df, pairs_df, max_pairs=10_000) == pytest.approx(
        true_weights, abs=0.1
    )


def plain_features(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.lower().split()
    symbols = set(string.punctuation) - set(".,;:!?")
    char_classes = [string.ascii_uppercase, string.digits, symbols, ".,;:", "!?", "\n"]
    char_features = [
        math.sqrt(sum(chr(byte) in char_class for byte in data) / max(len(data), 1))
        for char_class in char_classes
    ]
    word_counts = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) > 20 for word in words),
    ]
    word_counts += [
        len(words) - len(set(words)),
        sum(word == next_word for word, next_word in pairwise(words)),
    ]
    return [
        *char_features,
        *(count / max(len(words), 1) for count in word_counts),
        math.log1p(len(words)) / 10,
    ]


def test_utilities_match_gradient_descent_and_threshold_matches_brute_force():
    texts = [
        *(text_of(doc_id, 5 + doc_id) for doc_id in range(40)),
        None,
        "Né 42.\n" + "x" * 30,
    ]
    train_labels = [
        (doc_id, int(doc_id % 4 > 0 and doc_id % 7 > 0)) for doc_id in range(30)
    ]
    features = np.array(list(map(plain_features, texts)))
    pairs = values(preference_pairs(labels(*train_labels)))
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = velocity = np.zeros(len(FEATURES))
    for _ in range(20_000):
        velocity = (
            0.98 * velocity
            + feature_diffs.T
            @ (1 / (1 + np.exp(feature_diffs @ weights)))
            / len(feature_diffs)
            - 1e-4 * weights
        )
        weights = weights + velocity
    utilities = features @ weights

    result_rows = (
        score_quality(documents(*texts), labels(*train_labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.utility for row in result_rows] == pytest.approx(utilities, abs=1e-6)
    min_errors = min(
        sum((utilities[doc_id] >= threshold) != label for doc_id, label in train_labels)
        for threshold in utilities
    )
    assert (
        sum(result_rows[doc_id].kept != label for doc_id, label in train_labels)
        == min_errors
    )
