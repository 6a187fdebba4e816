from hashlib import sha256

import pytest

from tapelake.llm.conversations import split_into_parts, joined_sha256
from tests.builders import make_df, values
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    random_turns,
    make_turns_df,
)


@pytest.mark.parametrize("size", [1, 3, 1024])
def test_split_into_parts_respects_size_limit_and_turn_order(size):
    rows = random_turns(0, 20, 9, ["a", "b"]) + EDGE_CASE_TURNS
    expected = [
        (conv_id, start // size, -(-len(turns) // size), turns[start : start + size])
        for conv_id, turns in group_by_conversation(rows).items()
        for start in range(0, len(turns), size)
    ]
    actual = [
        (*row[:3], list(map(tuple, row.turns)))
        for row in split_into_parts(make_turns_df(rows), size).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_joined_sha256_preserves_order_across_batches():
    rows = [(1, -i, f"é{i}") for i in range(30_000)] + [
        (None, 0, ""),
        (None, 1, "b"),
        (2, 0, ""),
    ]
    texts = {None: ",b", 1: ",".join(f"é{i}" for i in reversed(range(30_000))), 2: ""}
    digests_df = joined_sha256(
        make_df("key long, place long, text string", rows),
        ["key"],
        "place",
        "text",
        ",",
    )
    assert values(digests_df) == [
        (key, sha256(text.encode()).hexdigest()) for key, text in texts.items()
    ]
