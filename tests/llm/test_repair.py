"""Tests for conversation repair. All turns and their defects are synthetic."""

import pytest

from tapelake.llm.derivations import Deduction, find_min_weights
from tapelake.llm.repair import Costs, repair_conversations
from tests.llm.dialogues import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    reference_repair,
    random_turns,
    make_turns_df,
)

TEXTS = [
    "",
    " \n",
    "Cut off",
    "Also cut",
    "Spaced? \t",
    *(f"Sentence {number}." for number in range(25)),
]


def test_find_min_weights_combines_premises_and_breaks_ties_by_audit():
    deductions = [
        Deduction("a", (), 1, "a"),
        Deduction("b", (), 2, "b"),
        Deduction("c", ("a",), 1, "c"),
    ]
    deductions += [
        Deduction("goal", ("c", "b"), 0, "!"),
        Deduction("goal", ("a", "b"), 1, "?"),
    ]
    deductions += [
        Deduction("goal", ("a",), 4),
        Deduction("never", ("goal", "missing")),
    ]
    assert find_min_weights(deductions, ["goal", "never"]) == {"goal": (4, "ab?")}


def test_repairs_example_conversations():
    conversations = {
        "KKK": [("system", "Be brief."), ("user", "Hello!"), ("assistant", "Hi.")],
        "IK": [("assistant", "Unasked.")],
        "KR": [("user", "Why?"), ("user", "Because.")],
        "KDK": [("user", "Why?"), ("user", "Why?"), ("assistant", "So.")],
        "D": [("system", "Alone.")],
        "KIKK": [("user", "One?"), ("user", "Two?"), ("assistant", "Both.")],
    }
    rows = [
        (conv_id, 2 * turn, *message)
        for conv_id, messages in enumerate(conversations.values())
        for turn, message in enumerate(messages)
    ]
    result_rows = repair_conversations(make_turns_df(rows)).orderBy("conv_id").collect()
    assert [(row.audit, row.cost) for row in result_rows] == list(
        zip(conversations, [0, 3, 3, 4, 4, 3], strict=True)
    )
    assert list(map(tuple, result_rows[1].turns)) == [
        (None, "user", "", "I"),
        (0, "assistant", "Unasked.", "K"),
    ]
    assert (result_rows[3].gaps, result_rows[3].duplicate, result_rows[3].illegal) == (
        2,
        1,
        1,
    )


@pytest.mark.parametrize("turns_per_part", [1, 4, 1024])
def test_repairs_match_exhaustive_search_regardless_of_part_size(turns_per_part):
    rows = random_turns(turns_per_part, 300, 14, TEXTS) + EDGE_CASE_TURNS
    actual = {}
    for row in (
        repair_conversations(make_turns_df(rows), turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        part = row.asDict() | {
            "turns": tuple((turn.role, turn.text) for turn in row.turns)
        }
        part = {
            name: value
            for name, value in part.items()
            if name not in ("conv_id", "part", "n_parts")
        }
        actual[row.conv_id] = (
            {name: actual[row.conv_id][name] + part[name] for name in part}
            if row.part
            else part
        )
    assert actual == {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }


def test_edit_costs_determine_repair():
    rows = [(1, 0, "user", "Why?"), (1, 1, "user", "Because.")]
    assert (
        repair_conversations(make_turns_df(rows), costs=Costs(rerole=9, insert=1))
        .first()
        .audit
        == "KIKI"
    )
    with pytest.raises(ValueError, match="free"):
        Costs(insert=0)


def test_empty_input_returns_no_rows():
    assert repair_conversations(make_turns_df([])).collect() == []
