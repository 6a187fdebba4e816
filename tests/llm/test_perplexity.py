import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tapelake.llm.frames import CachedBroadcast
from tapelake.llm.perplexity import (
    PerplexityBands,
    PartitionConfig,
    filter_by_perplexity,
)
from tapelake.llm.rules import COUNT_COLUMNS, text_counts
from tapelake.llm.texts import TextBatch, Words
from tapelake.llm.word_counts import estimate_bigram_splits, count_ngrams
from tests.builders import values
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
    words_of,
)
from tests.test_requests import get_shuffle_stats


def plain_counts(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_symbol_words = sum(not set(word).isdisjoint("#*$%&|<>") for word in words)
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        num_symbol_words,
    ]


def fourgrams(text: str | None) -> list[tuple]:
    padded_words = words_of(text) and [*words_of(text), None, None]
    return [
        tuple(padded_words[i - lag] for lag in (3, 2, 1, 0))
        for i in range(len(padded_words))
    ]


def continuation_counts(ngrams: set[tuple]) -> list[Counter]:
    """Count the distinct words that precede each unigram, bigram and trigram."""
    levels = []
    for _ in range(3):
        levels.insert(0, ngrams := Counter(ngram[1:] for ngram in ngrams))
    return levels


def reference_perplexities(texts: list[str | None]) -> list[float | None]:
    """Compute leave-one-out perplexities with modified Kneser-Ney smoothing (Chen and Goodman).

    Each word is scored using counts recomputed without its four-gram.
    """
    corpus_ngrams = {ngram for text in texts for ngram in fourgrams(text)}
    discounts = []
    for counts in (levels := continuation_counts(corpus_ngrams)):
        n = [max(Counter(counts.values())[count], 1) for count in range(5)]
        estimates = {
            k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
        }
        discounts.append(
            [0, *(min(max(value, 0.05), k - 0.05) for k, value in estimates.items())]
        )
    surprisals = {}
    for ngram in corpus_ngrams:
        probability = 1 / len(levels[0])
        leave_one_out_counts = continuation_counts(corpus_ngrams - {ngram})
        for order, (counts, discount) in enumerate(
            zip(leave_one_out_counts, discounts, strict=True), 1
        ):
            if context_counts := [
                count
                for other, count in counts.items()
                if other[:-1] == ngram[-order:-1]
            ]:
                ngram_count = counts[ngram[-order:]]
                backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
                probability = (
                    ngram_count
                    - discount[min(ngram_count, 3)]
                    + backoff_mass * probability
                ) / sum(context_counts)
        surprisals[ngram] = -math.log2(probability)
    return [
        2 ** (sum(map(surprisals.get, ngrams)) / len(ngrams)) if ngrams else None
        for ngrams in map(fourgrams, texts)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"b😀#<\n\t\xa0", "a a a a "])).map("".join),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    counts = text_counts(batch, Words(batch))
    assert [
        [counts[name][row] for name in COUNT_COLUMNS] for row in range(len(texts))
    ] == list(map(plain_counts, texts))


def generate_markov_text(seed: int, num_successors: int, num_words: int = 150) -> str:
    """Generate text from a 200-word Markov chain in which each word has ``num_successors`` possible successors."""
    rng, word_ids = random.Random(seed), [seed % 200]
    for _ in range(num_words - 1):
        word_ids.append(
            (word_ids[-1] * 21 + 1 + int(num_successors * rng.random() ** 4)) % 200
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def judged():
    rows = [(doc_id, generate_markov_text(doc_id, 8), "tight") for doc_id in range(200)]
    rows += [
        (doc_id, generate_markov_text(doc_id, 60), "loose")
        for doc_id in range(200, 400)
    ]
    rows += [
        (400, generate_markov_text(400, 200), "tight"),
        (401, generate_markov_text(401, 1), "loose"),
        (402, generate_markov_text(402, 60, 200_000), None),
    ]
    rows += [(403, None, "tight"), (404, "", None), (None, "too short", "rare")]
    rows += [(405, generate_markov_text(405, 60), "loose")] * 100
    result_rows = filter_by_perplexity(
        add_conflicting_columns(documents(*rows))
    ).collect()
    assert len(result_rows) == len(rows)
    return {row.doc_id: row for row in result_rows}


def test_keeps_typical_and_heavily_duplicated_texts(judged):
    assert all(judged[doc_id].kept for doc_id in [*range(400), 402, 405])
    assert judged[402].n_words == 200_000


def test_per_language_bands_reject_high_and_low_outliers(judged):
    assert not (
        judged[400].kept
        or judged[400].base_failed
        or judged[401].kept
        or judged[401].base_failed
    )
    assert judged[400].perplexity > judged[400].upper_band
    assert judged[401].perplexity < judged[401].lower_band
    assert judged[0].upper_band < judged[200].upper_band


def test_texts_with_too_few_words_fail_base_rules(judged):
    assert [
        (judged[doc_id].base_failed, judged[doc_id].kept) for doc_id in (403, 404, None)
    ] == [(True, False)] * 3
    assert (judged[403].n_words, judged[403].perplexity) == (0, None)


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionConfig(),
        PartitionConfig(waves=2, wave_bytes=1, shard_size=200, broadcast_bytes=3000),
    ],
)
def test_perplexities_match_reference_regardless_of_partitioning(sizes):
    corpora = defaultdict(list)
    corpora["tight"] += [generate_markov_text(i % 7, 8, 10 + i) for i in range(20)] + [
        "w1",
        None,
        " ",
        "R&D 10% R&D",
    ]
    corpora["tight"] += [f"{prose(i, 12)} R&D {prose(i % 3, 8)}" for i in range(40)]
    corpora[None] += (
        [prose(1, 30)] * 300
        + [replace_random_words(prose(1, 30), seed, 2) for seed in range(9)]
        + [prose(2, 300)]
    )
    corpora["tiny"] += ["alone"]
    rows = [(text, lang) for lang, texts in corpora.items() for text in texts]
    expected = [
        perplexity
        for texts in corpora.values()
        for perplexity in reference_perplexities(texts)
    ]
    docs_df = documents(*((i // 2, *row) for i, row in enumerate(rows)))
    actual = values(
        filter_by_perplexity(docs_df, sizes=sizes).fillna(0), "doc_id", "perplexity"
    )
    expected = sorted(
        (i // 2, perplexity or 0) for i, perplexity in enumerate(expected)
    )
    assert actual == [pytest.approx(row, rel=1e-4) for row in expected]


def test_inclusive_band_limits_alone_determine_kept_rows():
    result_df = filter_by_perplexity(
        documents(*(generate_markov_text(seed, 8) for seed in range(9))),
        bands=PerplexityBands(0, 1, 1, 0),
    )
    assert [is_kept for _, is_kept in values(result_df, "perplexity", "kept")] == [
        False
    ] * 2 + [True] * 5 + [False] * 2


def rich_chain(seed: int) -> list[str]:
    """Generate words from a Markov chain over 6000 equally frequent words, each with two possible successors."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(6000)]
    for _ in range(299):
        word_ids.append((word_ids[-1] * 7 + rng.randint(1, 2)) % 6000)
    return [f"w{word_id}" for word_id in word_ids]


def test_unknown_words_increase_perplexity_even_with_large_vocabulary():
    # Deliberately corrupted with out-of-vocabulary words in the same format as the known words.
    corrupted_words = [
        f"x{i}" if i % 3 == 0 else word for i, word in enumerate(rich_chain(400))
    ]
    texts = [*map(rich_chain, range(400)), corrupted_words]
    *clean_rows, corrupted_row = (
        filter_by_perplexity(documents(*map(" ".join, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept for row in clean_rows)
    assert (
        corrupted_row.perplexity > corrupted_row.upper_band and not corrupted_row.kept
    )


def test_perplexity_exceeds_unigram_perplexity_only_for_shuffled_words():
    # Deliberately corrupted by shuffling the words. High variance in the other texts makes the bands wide.
    shuffled_words = generate_markov_text(300, 30, 400).split()
    random.Random(0).shuffle(shuffled_words)
    texts = [
        f"{generate_markov_text(seed, 30)} {' '.join(f'n{seed}x{i}' for i in range(seed % 40))}"
        for seed in range(300)
    ]
    *other_rows, shuffled_row = (
        filter_by_perplexity(
            documents(*texts, *[texts[5]] * 50, " ".join(shuffled_words))
        )
        .sort("doc_id")
        .collect()
    )
    assert all(row.kept for row in other_rows)
    assert all(row.perplexity < row.unigram_perplexity for row in other_rows)
    assert shuffled_row.perplexity > shuffled_row.unigram_perplexity
    assert shuffled_row.kept == (
        shuffled_row.lower_band <= shuffled_row.perplexity <= shuffled_row.upper_band
    )


def test_learns_low_frequency_ngrams():
    # Synthetic three-word phrases, each appearing in four texts and separated by unique words.
    def make_text(doc_id: int, step: int) -> str:
        phrases = ([f"a{i}", f"b{i}", f"c{i}"][::step] for i in range(60))
        return " ".join(
            f"n{doc_id}x{i} {' '.join(phrase)}" for i, phrase in enumerate(phrases)
        )

    result_df = filter_by_perplexity(
        documents(*(make_text(doc_id, 1) for doc_id in range(4)), make_text(4, -1))
    )
    *forward_perplexities, reversed_perplexity = (
        perplexity for _, perplexity in values(result_df, "doc_id", "perplexity")
    )
    assert 2 * max(forward_perplexities) < reversed_perplexity


def test_tokenizes_text_only_in_waves_for_its_language(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)

    def tokenize_and_count(texts):
        tokenized_count.add(len(texts))
        return Words(texts)

    monkeypatch.setattr("tapelake.llm.perplexity.Words", tokenize_and_count)
    texts = [generate_markov_text(seed, 8, 25) for seed in range(4)]
    docs_df = documents(
        *((doc_id, text, "ab"[doc_id // 4]) for doc_id, text in enumerate(texts * 2))
    )
    actual = values(
        filter_by_perplexity(docs_df, sizes=PartitionConfig(waves=2, wave_bytes=1)),
        "doc_id",
        "perplexity",
    )
    assert [perplexity for _, perplexity in actual] == pytest.approx(
        reference_perplexities(texts) * 2, rel=1e-4
    )
    assert tokenized_count.value == 8


def test_ngrams_counted_in_one_shard_are_not_reshuffled(spark, monkeypatch):
    # Synthetic three-word phrases, each with two distinct preceding words.
    docs_df = documents(
        *(
            (n, " ".join(f"n{n}x{i} a{i} b{i} c{i}" for i in range(1000)), "en")
            for n in range(2)
        )
    )
    bigram_splits = CachedBroadcast(
        spark, estimate_bigram_splits(docs_df, ["en"], PartitionConfig.shard_size)
    )
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path):
        shuffle_row_counts.extend(
            num_rows for num_rows, _ in get_shuffle_stats(writer._df.select("*"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    counts = count_ngrams(
        docs_df, ["en"], bigram_splits, 0, 1, PartitionConfig.shard_size
    )
    assert values(counts.trigrams, "count", "total", "twice") == [(2, 2, 1)] * 1000
    assert sum(shuffle_row_counts) < 1000
