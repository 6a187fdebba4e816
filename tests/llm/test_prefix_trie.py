"""Tests for the prefix trie. All conversation turns are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapelake.llm import prefix_trie
from tapelake.llm.arrays import lengths_to_bounds
from tapelake.llm.double_array import ABSENT, DoubleArray, dense_ids
from tapelake.llm.prefix_trie import build_prefix_trie
from tests.builders import make_df, values
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    reference_trie,
    random_turns,
    make_turns_df,
)

paths = st.lists(st.lists(st.integers(0, 6), max_size=5))


def flat(symbol_paths):
    return np.array(
        [symbol for path in symbol_paths for symbol in path], np.int64
    ), lengths_to_bounds(list(map(len, symbol_paths)))


def list_prefixes(symbol_paths):
    return [
        tuple(path[: depth + 1]) for path in symbol_paths for depth in range(len(path))
    ]


@given(paths, paths)
def test_double_array_has_one_slot_per_stored_prefix(stored_paths, other_paths):
    nodes = (
        DoubleArray.pack(*flat(stored_paths))
        .walk(*flat(stored_paths + other_paths))
        .tolist()
    )
    matches = {
        pair
        for pair in zip(list_prefixes(stored_paths + other_paths), nodes, strict=True)
        if pair[1] != ABSENT
    }
    assert sorted(prefix for prefix, _ in matches) == sorted(
        set(list_prefixes(stored_paths))
    )
    assert len({node for _, node in matches}) == len(matches)


@pytest.mark.parametrize(
    ("alphabet", "slots_per_node"),
    [(10**9, 1.1), (20_000, 3)],
    ids=["unique", "recurring"],
)
def test_double_array_stays_dense_with_large_alphabet(alphabet, slots_per_node):
    rng = np.random.default_rng(0)
    stored_paths = np.column_stack(
        [rng.integers(0, size, 5000) for size in (50, *[alphabet] * 3)]
    ).tolist()
    symbols, bounds = flat(stored_paths)
    assert len(
        DoubleArray.pack(dense_ids(symbols), bounds).check
    ) < slots_per_node * len(set(list_prefixes(stored_paths)))


@pytest.mark.parametrize(
    ("max_members", "turns_per_part"),
    [(10**6, 1024), (3, 1024), (0, 3), (2, 1), (10**6, 2)],
)
def test_nodes_match_reference_trie_regardless_of_sharding(max_members, turns_per_part):
    rows = (
        random_turns(max_members, 200, 8, ["yes", "yes", "yes", "né😀"])
        + EDGE_CASE_TURNS
    )
    rows += [
        (conv_id, turn, "user", f"copy {turn}")
        for conv_id in range(300, 340)
        for turn in range(6)
    ]
    rows += [(400, 0, "a:1", "b"), (401, 0, "a", "1:b")]
    conv_ids_df = make_df("conv_id int", [(-9,), (-9,), (5,), (500,)])
    trie = build_prefix_trie(
        make_turns_df(rows),
        conv_ids_df,
        max_members=max_members,
        turns_per_part=turns_per_part,
    )

    endings_by_node = defaultdict(tuple)
    for conv_id, depth, member in values(trie.endings):
        endings_by_node[conv_id, depth] += (member,)
    expected = reference_trie({-9: [], 5: [], 500: []} | group_by_conversation(rows))
    assert Counter(
        (*node, endings_by_node[node[:2]]) for node in values(trie.nodes)
    ) == Counter(expected)


def test_duplicate_conversations_are_distributed_across_shards():
    rows = [
        (conv_id, turn, "user", "same") for conv_id in range(900) for turn in range(2)
    ]
    sharded_df = prefix_trie._assign_shards(
        prefix_trie._paths(make_turns_df(rows), None, 1024), 64, 100
    )
    assert max(values(sharded_df.groupBy("shard").count(), "count")) < 64


def test_empty_input_returns_no_nodes():
    trie = build_prefix_trie(make_turns_df([]))
    assert trie.nodes.collect() == trie.endings.collect() == []
