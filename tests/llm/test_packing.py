import os
import random
from collections import Counter
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapelake.llm import tokens
from tapelake.llm.cutting_stock import solve_unbounded_knapsack, plan_patterns
from tapelake.llm.packing import pack, assemble_sequences
from tapelake.llm.plans import TOKENIZER_FILE, packing_manifest
from tests.builders import make_df, values
from tests.llm.corpora import documents, prose, add_conflicting_columns

EDGE_CASE_TEXT = (
    "It's ΟΔΟΣ İ é ́x a\xa0b \x1c \x85 <|endoftext|>y 12,5 😀\x0b\x0c\r\n\0  "
)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizer_output(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        None,
        "",
        " ",
        EDGE_CASE_TEXT,
        prose(0, 30_000, "south"),
        *map(prose, range(30)),
    ]
    pieces = tokens.tokenize_into_pieces(
        add_conflicting_columns(documents(*texts)),
        path,
        end_id=1,
        max_length=64,
        by_word=by_word,
    )
    pieces = values(pieces, "doc_id", "start", "length", "doc_tokens", "ids")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        slices = ((start, ids[start : start + 64]) for start in range(0, len(ids), 64))
        expected += [
            (doc_id, start, len(piece), len(ids), piece.tobytes())
            for start, piece in slices
        ]
    assert pieces == expected


def test_packs_each_piece_once_with_high_utilization():
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice([300, min(2048, int(rng.lognormvariate(6, 1)) + 1)]))
        for doc_id in range(5000)
    ]
    rows += [(0, 2048), (0, 2048), (None, 1)]
    packed_rows = pack(
        add_conflicting_columns(make_df("doc_id long, length long", rows))
    ).collect()
    assert Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (row.offset, row["size"]) == (sequence_lengths[row.sequence_id], "mine")
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= 2048
    assert sequence_lengths.total() > 0.985 * 2048 * len(sequence_lengths)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two():
    rows = [(0, 2, 1, b"CCCC"), (0, 0, 2, b"AAAABBBB"), (1, 0, 2, b"DDDDEEEE")]
    result_df = assemble_sequences(
        make_df("sequence_id long, offset long, length long, ids binary", rows),
        capacity=4,
        pad_id=7,
    )
    assert values(result_df) == [
        (0, b"AAAABBBBCCCC\x07\0\0\0", [2, 1]),
        (1, b"DDDDEEEE", [2]),
    ]


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack(make_df("length long", [(length,)]), capacity=16)


def test_column_generation_beats_first_fit_decreasing():
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(num_bins for _, num_bins in plan_patterns(demand, 100)) == 900


@pytest.mark.parametrize("most", [3, 10**10])
def test_planned_patterns_meet_demand_exactly(most):
    rng = random.Random(most)
    demand = {size: rng.randint(1, most) for size in rng.sample(range(1, 65), 40)}
    planned_counts = Counter()
    for pattern, num_bins in plan_patterns(demand, 64):
        assert sum(size * count for size, count in pattern.items()) <= 64
        planned_counts.update(
            {size: count * num_bins for size, count in pattern.items()}
        )
    assert planned_counts == demand


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 4, 7, 9])
    rng = np.random.default_rng(0)
    for prices in rng.normal(size=(30, 4)):
        value, counts = solve_unbounded_knapsack(sizes, prices, 20)
        best_value = max(
            prices @ candidate
            for candidate in product(range(7), repeat=4)
            if sizes @ candidate <= 20
        )
        assert value == pytest.approx(best_value) == pytest.approx(prices @ counts)
        assert sizes @ counts <= 20


def test_manifest_has_checksum_for_each_piece():
    texts = [None, EDGE_CASE_TEXT, prose(0, 3000), *map(prose, range(5))]
    expected = []
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    assert (
        values(packing_manifest(documents(*texts)), "doc_id", "start", "ids_crc32")
        == expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_packing_is_within_one_sequence_of_optimal(seed):
    rng = random.Random(seed)
    sizes = np.array(rng.sample(range(5, 20), 4))
    demand = tuple(rng.randint(3, 9) for _ in range(4))
    patterns = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if 0 < sizes @ counts <= 32
    ]

    @cache
    def count_min_sequences(remaining: tuple) -> int:
        return min(
            (
                1 + count_min_sequences(tuple(remaining - pattern))
                for pattern in patterns
                if all(pattern <= remaining)
            ),
            default=0,
        )

    packed_df = pack(
        make_df("length long", zip(np.repeat(sizes, demand).tolist())),
        capacity=32,
        grain=1,
    )
    sequence_lengths = values(
        packed_df.groupBy("sequence_id").sum("length"), "sum(length)"
    )
    assert (max(sequence_lengths) <= 32, sum(sequence_lengths)) == (
        True,
        sizes @ demand,
    )
    assert len(sequence_lengths) <= count_min_sequences(demand) + 1
