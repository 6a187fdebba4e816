"""Check the array helpers against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapelake.llm import arrays
from tapelake.llm.blocks import Shards
from tapelake.llm.texts import TextBatch, Words, iter_text_chunks
from tests.llm.corpora import ascii_lower, words_of

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAé\0 \n\x0b\xa0", "abcdefgh"])).map("".join),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words(TextBatch(pa.array(["sliced away", *texts])[1:]), fold_case=True)
    expected = [words_of(ascii_lower(text)) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_chunking_never_splits_a_text():
    texts = ["aa", None, "b" * 50, "", "cc", "dd", "ee"]
    chunks = [
        list(chunk)
        for _, chunk in iter_text_chunks([pa.record_batch({"text": texts})], size=4)
    ]
    assert chunks == [[b"aa", b""], [b"b" * 50], [b"", b"cc", b"dd"], [b"ee"]]


def test_partial_counts_sum_to_totals(monkeypatch):
    monkeypatch.setattr(arrays, "_TALLY_KEYS", 40)
    keys = np.random.default_rng(0).integers(0, 50, (30, 20))
    totals = Counter()
    for batch_keys, counts in arrays.tally(keys):
        totals.update(dict(zip(batch_keys, counts, strict=True)))
    assert totals == Counter(keys.ravel())


@pytest.mark.parametrize("hop_bits", [13, 2])
def test_routes_each_record_to_its_shard_for_any_number_of_shuffle_rounds(
    spark, hop_bits
):
    shards = Shards(5, hop_bits)
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 1000))
    blocks = pa.concat_tables(
        shards.pack(part[0], *part) for part in np.split(records, [0, 400], axis=1)
    )

    def collect_shard(first, second):
        return pa.table({"first": [first], "second": [second]})

    blocks = spark.createDataFrame(blocks.combine_chunks()).repartition(3)
    groups = shards.each(
        blocks, 2, collect_shard, "first array<long>, second array<long>"
    ).collect()
    expected = [
        sorted(map(tuple, records.T[records[0] % 32 == shard].tolist()))
        for shard in range(32)
    ]
    assert sorted(sorted(zip(*group, strict=True)) for group in groups) == sorted(
        expected
    )
