"""Small test conversations and pure-Python reference implementations of the operators. All turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

from pyspark.sql import DataFrame

from tests.builders import make_df
from tests.llm.corpora import add_conflicting_columns

EDGE_CASE_TURNS = [
    (900, None, None, None),
    (900, None, "user", "Tied."),
    (900, 0, "assistant", "b"),
    (900, 0, "assistant", "a"),
    *[(901, 7, "user", "Again?")] * 3,
    (902, -5, "tool", " \t\n"),
    (902, 2**40, "", "\n\n 😀 é\u0301\x00\xa0"),
    (None, 1, "assistant", "Nobody's!"),
    (None, 0, "user", "Whose?"),
    (-3, 0, "assistant", "long " * 40_000),
]


def make_turns_df(rows: list[tuple]) -> DataFrame:
    turns_df = make_df(
        "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    conflicting_columns = [
        "part",
        "n_parts",
        "turns",
        "conversation",
        "entry",
        "position",
        "audit",
        "depth",
        "input_ids",
    ]
    return add_conflicting_columns(turns_df).withColumns(
        dict.fromkeys(conflicting_columns, turns_df["role"])
    )


def random_turns(
    seed: int, num_conversations: int, max_turns: int, texts: list[str]
) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool"]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles) if rng.random() < 0.3 else roles[turn % 2],
            rng.choice(texts),
        )
        for conv_id in range(num_conversations)
        for turn in range(rng.randint(1, max_turns))
        if rng.random() < 0.9
    ]


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Map each conversation id to its sorted ``(turn, role, text)`` tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def reference_repair(turns: list[tuple]) -> dict:
    """Compute a conversation's defect counts and minimum-cost repair by trying every edit on every suffix."""
    defects = []
    for position, (_, role, text) in enumerate(turns):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [turn[1:] for turn in turns[:position]]
        defects.append(
            "blank"
            if not non_space_chars
            else (
                "duplicate"
                if is_duplicate
                else "" if non_space_chars[-1] in ".!?" else "truncated"
            )
        )

    @cache
    def find_best_repair(position: int, role_prefix: str, num_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else [(10**9, "", ())]
        )
        edits = [
            (3, "I", role, "", 0) for role in ("user", "assistant") if num_inserted < 2
        ]
        if position < len(turns):
            cost, audit, suffix = find_best_repair(position + 1, role_prefix, 0)
            candidates.append((4 + cost, "D" + audit, suffix))
            if defects[position] in ("", "truncated"):
                _, role, text = turns[position]
                penalty = 3 * bool(defects[position])
                edits += [
                    (penalty, "K", role, text, 1),
                    *(
                        (3 + penalty, "R", new_role, text, 1)
                        for new_role in ("user", "assistant")
                    ),
                ]
        for edit_cost, edit_code, role, text, consumed in edits:
            if role and re.fullmatch("s?(ua)*u?", next_prefix := role_prefix + role[0]):
                cost, audit, suffix = find_best_repair(
                    position + consumed,
                    next_prefix.replace("uaua", "ua"),
                    0 if consumed else num_inserted + 1,
                )
                candidates.append(
                    (edit_cost + cost, edit_code + audit, ((role, text), *suffix))
                )
        return min(candidates)

    # Populate the cache from the last turn backwards to limit recursion depth.
    for position, system_prefix, length in product(
        reversed(range(len(turns))), ("", "s"), range(4)
    ):
        find_best_repair(position, system_prefix + "uau"[:length], 0)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        ),
        **dict(
            zip(("cost", "audit", "turns"), find_best_repair(0, "", 0), strict=True)
        ),
    }


def reference_trie(conversations: dict[int | None, list[tuple]]) -> list[tuple]:
    """Return each trie node's identifier, parent identifier, four aggregates and the conversations that end at it."""
    node_ids = {}
    members = defaultdict(list)
    parents = {0: None}
    depths = {0: 0}
    char_counts = {0: 0}
    for conv_id in sorted(conversations, key=lambda key: (key is not None, key)):
        members[node := 0].append(conv_id)
        for depth, (_, role, text) in enumerate(conversations[conv_id], 1):
            parent, node = node, node_ids.setdefault(
                (node, role, text), len(node_ids) + 1
            )
            parents[node], depths[node], char_counts[node] = parent, depth, len(text)
            members[node].append(conv_id)
    child_counts = Counter(parents.values())
    subtrees = defaultdict(list)
    for node in members:
        ancestor = node
        while ancestor is not None:
            subtrees[ancestor].append(node)
            ancestor = parents[ancestor]
    return [
        (
            conv_ids[0],
            depths[node],
            members[parents[node]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[descendant] for descendant in subtrees[node]),
            sum(
                (len(members[descendant]) - 1) * char_counts[descendant]
                for descendant in subtrees[node]
            ),
            tuple(
                member
                for member in conv_ids
                if len(conversations[member]) == depths[node]
            ),
        )
        for node, conv_ids in members.items()
    ]
