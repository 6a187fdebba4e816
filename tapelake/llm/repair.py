"""Repair conversations with minimum-cost edits into an optional system turn followed by user-assistant pairs.

Repair is modelled as weighted deduction. The item ``(i, state)`` means that the first ``i`` turns can be edited into a
prefix that ends in that state. Combining it with an edit of the next turn derives the next item.
``derivations.find_min_weights`` finds the minimum-cost derivation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, element_at, lit, posexplode

from tapelake.llm.conversations import (
    TURNS_PER_PART,
    conversation,
    split_into_parts,
    map_rows,
    turn_digest,
)
from tapelake.llm.derivations import Deduction, Weight, find_min_weights
from tapelake.llm.frames import settle

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# A state is the first letter of the most recent role. Each maps to its allowed next states and expected next role.
_START_STATE = ""
_ALLOWED_TRANSITIONS = {_START_STATE: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
_EXPECTED_NEXT_ROLE = {_START_STATE: "user", "s": "user", "u": "assistant", "a": "user"}
_COMPLETE = (_START_STATE, "a")
_GOAL_STATE = "goal"

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPAIRED_SCHEMA = (
    f"conv_id long, part long, n_parts long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, audit string, "
    "turns array<struct<turn: long, role: string, text: string, edit: string>>"
)
_TRANSITION_SCHEMA = "conv_id long, part long, entry string, exit string, cost long, audit string, rank int"


@dataclass(frozen=True)
class Costs:
    """The cost of each edit and the penalty for retaining a truncated turn. The keep edit itself costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"Costs can't be negative, and inserting can't be free: {self}"
            )


def repair_conversations(
    turns: DataFrame, *, costs: Costs = Costs(), turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Count the faults in each conversation and repair it at minimum ``cost``.

    A turn is ``blank`` if it has nothing but ASCII whitespace, otherwise a ``duplicate`` if an earlier turn has the
    same role and text, otherwise ``truncated`` if it doesn't end in one of ``.!?``. ``gaps`` counts missing turn
    numbers, and ``illegal`` counts invalid role transitions between adjacent turns, comparing roles by first letter.

    The edits are Keep, Rerole, Delete and Insert (an empty turn). Blank and duplicate turns are always deleted, and no
    edit creates a system turn. ``audit`` lists the first letter of each edit in order, and cost ties go to the
    lexicographically smallest audit. Each of the repaired ``turns`` has its original number (null if inserted) and its
    ``edit``. The array is empty if deleting everything is cheapest.

    Returns one row per ``conv_id``, with ``part`` 0 and ``n_parts`` 1. A conversation longer than ``turns_per_part``
    gets the same repair split across several rows: sum their counts and concatenate their audits and turns. See
    ``conversations`` for the handling of nulls, ties, duplicate rows and extra columns. Texts are never truncated.
    Empty input produces empty output.
    """
    parts = split_into_parts(turns, turns_per_part)

    def repair_part(part: dict) -> Iterator[dict]:
        part_turns = part["turns"]
        faults = _detect_faults(part)
        if part["n_parts"] == 1:
            part |= {
                "entry": _START_STATE,
                **_find_min_cost_edits(part_turns, faults, _START_STATE, True, costs)[
                    _GOAL_STATE
                ]._asdict(),
            }
        yield part | _count_faults(part_turns, faults, part["before"]) | {
            "turns": _apply_edits(part_turns, part["entry"], part["audit"])
        }

    repair_input = parts.filter("n_parts = 1").withColumns(
        {"seen": lit(None), "before": lit(None)}
    )
    if not (multipart := settle(parts.filter("n_parts > 1"))).isEmpty():
        repair_input = repair_input.unionByName(
            _plan_multipart_repairs(multipart, costs), allowMissingColumns=True
        )
    return map_rows(repair_input, repair_part, _REPAIRED_SCHEMA)


def _detect_faults(part: dict) -> list[str | None]:
    """Return each turn's first fault. ``part["seen"]`` lists the indices of turns also found in an earlier part."""
    contents = [(turn["role"], turn["text"]) for turn in part["turns"]]
    seen = {contents[i] for i in part["seen"] or ()}
    faults = []
    for role, text in contents:
        if not (trimmed := text.rstrip(_WHITESPACE)):
            faults.append(BLANK)
        elif (role, text) in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if trimmed.endswith(_SENTENCE_ENDS) else TRUNCATED)
        seen.add((role, text))
    return faults


def _count_faults(
    turns: Sequence[dict], faults: list[str | None], prev_turn: dict | None
) -> dict[str, int]:
    turns = [prev_turn, *turns] if prev_turn else turns
    turn_numbers = {turn["turn"] for turn in turns} - {None}
    transitions = pairwise(turn["role"][:1] for turn in turns)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        "illegal": sum(
            not prev or curr not in _ALLOWED_TRANSITIONS.get(prev, ())
            for prev, curr in transitions
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
    }


def _find_min_cost_edits(
    turns: Sequence[dict],
    faults: Sequence[str | None],
    entry_state: str,
    is_last: bool,
    costs: Costs,
) -> dict[str, Weight]:
    """Find the minimum-cost edits from ``entry_state`` to the goal or, if more turns follow, to each state.

    Trailing insertions are deferred to the next part, so no returned audit is a prefix of another.
    """
    end = len(turns)
    deductions = [Deduction((0, entry_state))]
    for state, next_role in _EXPECTED_NEXT_ROLE.items():
        deductions += (
            Deduction((i, next_role[0]), ((i, state),), costs.insert, INSERT)
            for i in range(end + is_last)
        )
        for i, (turn, fault) in enumerate(zip(turns, faults, strict=True)):
            premises = ((i, state),)
            role_initial = turn["role"][:1]
            deductions.append(Deduction((i + 1, state), premises, costs.delete, DELETE))
            if fault not in (BLANK, DUPLICATE):
                penalty = costs.truncated if fault else 0
                if role_initial in _ALLOWED_TRANSITIONS[state]:
                    deductions.append(
                        Deduction((i + 1, role_initial), premises, penalty, KEEP)
                    )
                if role_initial != next_role[0]:
                    deductions.append(
                        Deduction(
                            (i + 1, next_role[0]),
                            premises,
                            costs.rerole + penalty,
                            REROLE,
                        )
                    )
    goals = (
        dict.fromkeys(_COMPLETE, _GOAL_STATE)
        if is_last
        else {state: state for state in _EXPECTED_NEXT_ROLE}
    )
    deductions += (Deduction(goal, ((end, state),)) for state, goal in goals.items())
    return find_min_weights(deductions, set(goals.values()))


def _apply_edits(turns: Sequence[dict], state: str, audit: str) -> list[dict]:
    remaining, edited = iter(turns), []
    for edit in audit:
        turn = {"text": ""} if edit == INSERT else next(remaining)
        if edit != DELETE:
            edited.append(
                turn
                | {
                    "role": (
                        turn["role"] if edit == KEEP else _EXPECTED_NEXT_ROLE[state]
                    ),
                    "edit": edit,
                }
            )
            state = edited[-1]["role"][0]
    return edited


def _plan_multipart_repairs(parts: DataFrame, costs: Costs) -> DataFrame:
    """Annotate each part of a long conversation with its segment of the overall minimum-cost repair.

    Each part independently computes its transitions from every entry state to every exit state. A second search per
    conversation then chains those transitions. It reads only their costs and audit ranks, a few rows per part.
    """
    join_keys = ["conversation", "part"]
    parts = parts.select("*", conversation())
    last_turn = element_at("turns", -1).dropFields("text").alias("before")
    parts = parts.join(
        parts.select("conversation", (col("part") + 1).alias("part"), last_turn),
        join_keys,
        "left",
    )
    parts = settle(parts.join(_find_cross_part_duplicates(parts), join_keys, "left"))

    def iter_transitions(part: dict) -> Iterator[dict]:
        faults = _detect_faults(part)
        is_last = part["part"] + 1 == part["n_parts"]
        for entry_state in _EXPECTED_NEXT_ROLE if part["part"] else [_START_STATE]:
            weights = _find_min_cost_edits(
                part["turns"], faults, entry_state, is_last, costs
            )
            for rank, state in enumerate(
                sorted(weights, key=lambda state: weights[state].audit)
            ):
                yield part | {
                    "entry": entry_state,
                    "exit": state,
                    "rank": rank,
                    **weights[state]._asdict(),
                }

    transitions = settle(
        map_rows(parts, iter_transitions, _TRANSITION_SCHEMA)
        .select(conversation(), "*")
        .drop("conv_id")
    )
    transition_costs = transitions.drop("audit")
    best_path = transition_costs.groupBy("conversation").applyInArrow(
        _find_min_cost_path, transition_costs.schema
    )
    selected = transitions.join(
        best_path, [*join_keys, "entry", "exit"], "left_semi"
    ).select(*join_keys, "entry", "cost", "audit")
    return parts.join(selected, join_keys).drop("conversation")


def _find_min_cost_path(crossings: pa.Table) -> pa.Table:
    """Select the transitions on a conversation's minimum-cost path, one row of ``crossings`` per part."""
    deductions = [Deduction((0, _START_STATE))]
    by_rank = {}
    for index, transition in enumerate(crossings.to_pylist()):
        source = transition["part"], transition["entry"]
        target = (
            _GOAL_STATE
            if transition["exit"] == _GOAL_STATE
            else (transition["part"] + 1, transition["exit"])
        )
        deductions += [
            Deduction(index, (), transition["cost"], str(transition["rank"])),
            Deduction(target, (source, index)),
        ]
        by_rank[source, str(transition["rank"])] = index, target
    path_indices, item = [], (0, _START_STATE)
    for rank in find_min_weights(deductions, [_GOAL_STATE])[_GOAL_STATE].audit:
        index, item = by_rank[item, rank]
        path_indices.append(index)
    return crossings.take(path_indices)


def _find_cross_part_duplicates(parts: DataFrame) -> DataFrame:
    turns = parts.select(
        "conversation", "part", posexplode("turns").alias("place", "turn")
    )
    turns = turns.select(
        "conversation", "part", "place", turn_digest(col("turn")).alias("content")
    )
    ranges = turns.groupBy("content", "conversation").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    duplicates = turns.join(
        settle(ranges.filter("first < last")), ["content", "conversation"]
    ).filter("part > first")
    return duplicates.groupBy("conversation", "part").agg(
        collect_list("place").alias("seen")
    )
