import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pytest
import xxhash

from tapelake.llm.language import LanguageIdentifier
from tests.builders import values
from tests.llm.corpora import SYLLABLES, documents, prose, add_conflicting_columns


@pytest.fixture(scope="module")
def identifier():
    rows = [
        (seed, prose(seed, language=lang), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    edge_case_rows = [
        (None, None, "north"),
        (1, "", "blank"),
        (2, "12 34", "digits"),
        (3, prose(0), None),
        rows[0],
    ]
    return LanguageIdentifier.train(
        add_conflicting_columns(documents(*rows, *edge_case_rows))
    )


def test_trains_only_on_labelled_texts_with_letters(identifier):
    assert identifier.languages == sorted(SYLLABLES)


def test_identifies_unseen_texts_regardless_of_label(identifier):
    langs = [*SYLLABLES] * 20
    rows = [
        (doc_id, prose(100 + doc_id, 3 + doc_id, lang).title(), "east")
        for doc_id, lang in enumerate(langs)
    ]
    result_df = identifier.identify(add_conflicting_columns(documents(*rows)))
    assert values(result_df, "doc_id", "lang_pred", "rejected") == [
        (*row, False) for row in enumerate(langs)
    ]
    assert all(0.9 < score <= 1 for score in values(result_df, "score"))
    assert set(values(result_df, "fit")) == {"mine"}


def test_prediction_uses_full_text_of_long_document(identifier):
    text = f"{prose(0, 20_000)} {prose(1, 200_000, 'south')}"
    assert values(identifier.identify(documents(text)), "lang_pred") == ["south"]


def test_unknown_language_gets_closest_match_but_is_rejected(identifier):
    (row,) = identifier.identify(
        documents("Why would anybody judge these words by those models? " * 5)
    ).collect()
    assert row.lang_pred in SYLLABLES
    assert row.rejected


def test_texts_without_letters_are_undetermined(identifier):
    result_df = identifier.identify(documents(None, "", "1 + 2 ́ 😀"))
    assert (
        values(result_df, "lang_pred", "score", "cross_entropy", "rejected")
        == [("und", 0, None, True)] * 3
    )


def test_breaks_language_ties_alphabetically():
    docs_df = documents((1, "same text", "b"), (2, "same text", "a"))
    result_df = LanguageIdentifier.train(docs_df).identify(docs_df)
    assert values(result_df, "lang_pred", "score") == [("a", pytest.approx(0.5))] * 2


def test_empty_training_set_predicts_undetermined():
    result_df = LanguageIdentifier.train(documents()).identify(documents("text"))
    assert values(result_df, "lang_pred", "rejected") == [("und", True)]


def test_models_over_broadcast_limit_match_broadcast_results():
    train_df = documents(
        *(
            (seed, prose(seed, language=lang), lang)
            for lang in SYLLABLES
            for seed in range(10)
        )
    )
    rows = [
        (doc_id, prose(100 + doc_id, 30, lang)) for doc_id, lang in enumerate(SYLLABLES)
    ]
    test_df = add_conflicting_columns(
        documents(
            *rows, rows[0], (0, "Foreign words"), (None, prose(7)), (8, None), (9, "")
        )
    )
    broadcast_model, partitioned_model = (
        LanguageIdentifier.train(train_df, max_broadcast_bytes=limit)
        for limit in (2**26, 5000)
    )
    assert (
        broadcast_model.scorer.remote is None
        and partitioned_model.scorer.remote is not None
    )
    columns = "doc_id", "text", "lang_pred", "rejected", "cross_entropy", "score", "row"
    expected = [
        pytest.approx(row, abs=1e-5)
        for row in values(broadcast_model.identify(test_df), *columns)
    ]
    assert values(partitioned_model.identify(test_df), *columns) == expected


def test_rejects_partially_corrupted_text(identifier):
    # Deliberately corrupted for the test: every 25th word is replaced with gibberish.
    clean_text = prose(500, 300)
    corrupted_text = " ".join(
        "qzxwj" if i % 25 == 0 else word for i, word in enumerate(clean_text.split())
    )
    result_df = identifier.identify(documents(clean_text, corrupted_text))
    assert values(result_df, "doc_id", "lang_pred", "rejected") == [
        (0, "north", False),
        (1, "north", True),
    ]


def extract_fourgrams(text: str) -> list[str]:
    padded = "^^^" + re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def plain_model(texts: list[str]) -> Callable[[str], float]:
    """Fit a reference interpolated Kneser-Ney model and return a function that scores text in bits per character."""
    levels, counts = [], Counter(
        ngram for text in texts for ngram in extract_fourgrams(text)
    )
    for _ in range(4):
        n1, n2 = (max(Counter(counts.values())[count], 1) for count in (1, 2))
        counts_by_context = defaultdict(list)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]].append(count)
        levels.insert(
            0, (counts, counts_by_context, min(max(n1 / (n1 + 2 * n2), 0.05), 0.95))
        )
        counts = Counter(ngram[1:] for ngram in counts)

    def compute_surprisal(ngram: str) -> float:
        probability = 2**-13
        for order, (counts, counts_by_context, discount) in enumerate(levels, 1):
            if context_counts := counts_by_context[ngram[-order:-1]]:
                discounted_count = max(counts[ngram[-order:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(context_counts) * probability
                ) / sum(context_counts)
        return -math.log2(probability)

    return lambda text: np.mean(list(map(compute_surprisal, extract_fourgrams(text))))


def test_predictions_and_rejections_match_reference_models():
    def compute_excess_entropy(text, entropy, median_entropy):
        return (entropy - median_entropy) * math.sqrt(
            len(extract_fourgrams(text)) / (len(extract_fourgrams(text)) + 200)
        )

    train_texts = {
        lang: [prose(seed, 10 + seed, lang) for seed in range(25)]
        for lang in sorted(SYLLABLES)
    }
    models = {lang: plain_model(texts) for lang, texts in train_texts.items()}
    calibration = {}
    for lang, texts in train_texts.items():
        folds = [
            [
                text
                for text in texts
                if xxhash.xxh64_intdigest(text.encode(), 42) % 2 == i
            ]
            for i in (0, 1)
        ]
        out_of_fold_models = map(plain_model, reversed(folds))
        held_out_entropies = {
            text: model(text)
            for fold, model in zip(folds, out_of_fold_models, strict=True)
            for text in fold
        }
        median_entropy = np.median(list(held_out_entropies.values()))
        calibration[lang] = median_entropy, np.quantile(
            [
                compute_excess_entropy(*pair, median_entropy)
                for pair in held_out_entropies.items()
            ],
            0.8,
        )

    # Two thirds of the texts are deliberately corrupted with out-of-vocabulary letters.
    test_texts = [
        f"{prose(100 + i, 3 + 2 * i, lang).title()}, {i}{'q' * (i % 3)}!"
        for i, lang in enumerate([*train_texts] * 15)
    ]
    expected = []
    for text in test_texts:
        entropy, lang = min((model(text), lang) for lang, model in models.items())
        is_rejected = (
            compute_excess_entropy(text, entropy, calibration[lang][0])
            > calibration[lang][1]
        )
        expected.append((lang, pytest.approx(entropy, rel=1e-4), is_rejected))
    train_df = documents(
        *((0, text, lang) for lang, texts in train_texts.items() for text in texts)
    )
    result_df = LanguageIdentifier.train(train_df, false_rejections=0.2).identify(
        documents(*test_texts)
    )
    assert [
        row[1:]
        for row in values(result_df, "doc_id", "lang_pred", "cross_entropy", "rejected")
    ] == expected
    assert {is_rejected for *_, is_rejected in expected} == {False, True}
