import numpy as np
import pytest

from tapelake.llm.kneser_ney import LANGUAGE_SHIFT, KeyLayout, SurprisalTerm
from tapelake.llm.term_shards import sum_term_bits
from tests.builders import make_df, values

LAYOUT = KeyLayout(2)
VARIANTS = [0, 1 << LANGUAGE_SHIFT]
BITS = {
    variant | symbol: symbol / 4 + bool(variant)
    for variant in VARIANTS
    for symbol in range(1, 30)
}


def summed(bits_by_key: dict, texts: list, **options) -> list[tuple]:
    term = SurprisalTerm(
        LAYOUT.mask(1), make_df("key long, bits double", bits_by_key.items())
    )
    ngrams_df = make_df("copy long, ngrams array<long>", enumerate(texts))
    return values(
        sum_term_bits(term, ngrams_df, VARIANTS, **options), "copy", "variant", "bits"
    )


@pytest.mark.parametrize("lookups_per_task", [64, 10**6])
def test_sums_are_independent_of_sharding(lookups_per_task):
    rng = np.random.default_rng(0)
    texts = [
        (rng.zipf(1.5, 100) % 40 | 7 << LAYOUT.bits).tolist() for _ in range(20)
    ] + [[], [39], [1] * 1000]
    expected = [
        (text_id, variant_index, total)
        for text_id, ngrams in enumerate(texts)
        for variant_index, variant in enumerate(VARIANTS)
        if (
            total := sum(
                BITS.get(ngram & LAYOUT.mask(1) ^ variant, 0) for ngram in ngrams
            )
        )
    ]
    assert summed(BITS, texts, lookups_per_task=lookups_per_task) == expected


def test_empty_term_or_input_returns_no_rows():
    assert summed({}, [[1, 2]]) == summed(BITS, []) == []
