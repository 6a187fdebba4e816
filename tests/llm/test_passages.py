import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapelake.llm.passages import remove_repeated_passages
from tapelake.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.builders import values
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
    words_of,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_with_correct_common_prefix_lengths(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert common_prefix_lengths(data, suffixes, depth)[1:].tolist() == expected


def assert_equals_brute_force(rows, min_bytes, **options):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    docs_df = add_conflicting_columns(documents(*rows))
    result_rows = remove_repeated_passages(
        docs_df, min_bytes=min_bytes, whole_characters=False, **options
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        text = (row.text or "").encode()
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if substring_counts[text[start : start + min_bytes]] > 1:
                removed_mask[start : start + min_bytes] = True
        assert (row.n_bytes, row.kept) == (
            len(text),
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        )
        assert [end - start for start, end in row.spans] == [
            len(list(run)) for is_removed, run in groupby(removed_mask) if is_removed
        ]


@pytest.mark.parametrize("array_bytes", [2**17, 300])
def test_short_repeats_match_brute_force_regardless_of_anchor_partitioning(array_bytes):
    rng = random.Random(0)
    shared_text = prose(0, 12, "south")
    texts = [
        f"{prose(seed, 9)} {shared_text[rng.randrange(40) :][: rng.randrange(60)]}{seed}"
        for seed in range(80)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=90)) for _ in range(20)]
    texts += [None, "", "z" * 24, "y" * 25, "xw" * 200, "\0" * 30]
    texts += ["a first half", "and its rest", "a first halfand its rest"]
    rows = [(i % 50 or None, text) for i, text in enumerate(texts)]
    assert_equals_brute_force(rows, 24, array_bytes=array_bytes)


def test_long_texts_and_duplicate_rows_match_brute_force():
    long_text = prose(0, 40_000, "east")
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text[-30_000:], 0, 60)),
        *[(3, prose(1, 100))] * 2,
        (4, prose(2, 99)[:399] + "!"),
    ]
    assert_equals_brute_force([*rows, (5, prose(2, 99)), (6, "-" * 70_000)], 400)


def test_sample_documents_match_brute_force(data_root):
    sample_rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    assert_equals_brute_force(
        [(row["doc_id"], row["text"]) for row in sample_rows], 400
    )


def test_preserves_utf8_character_boundaries():
    result_df = remove_repeated_passages(
        documents("é12345678é", "ĩ12345678è"), min_bytes=8
    )
    assert [
        retained_bytes.decode() for retained_bytes in values(result_df, "kept")
    ] == ["éé", "ĩè"]


def test_repeated_word_counts_match_brute_force(data_root):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist()
    short_words = [f"{i:x}" for i in range(51)]
    texts += [
        None,
        "",
        " ".join(["x", *short_words]),
        "\n\t".join([*short_words, "y"]),
        " ".join(short_words[1:]),
        "z " * 52,
        "q " * 51,
    ]
    ngrams_by_doc = [
        [tuple(words[start : start + 51]) for start in range(len(words) - 50)]
        for words in map(words_of, texts)
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    repeated_positions = [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(51)
        }
        for ngrams in ngrams_by_doc
    ]
    result_df = remove_repeated_passages(documents(*texts), report_words=51)
    assert values(result_df, "doc_id", "n_repeated_words") == list(
        enumerate(map(len, repeated_positions))
    )
