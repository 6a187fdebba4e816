"""Minimum-weight hypergraph derivations, based on Knuth, "A Generalization of Dijkstra's Algorithm" (1977)."""

import heapq
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable
from itertools import count
from typing import NamedTuple


class Weight(NamedTuple):
    """The cost and audit trail of a derivation. Weights are ordered by cost, then by audit trail."""

    cost: int
    audit: str


class Deduction(NamedTuple):
    """A rule that derives ``head`` from all the premises in ``tail``. A rule without premises is an axiom.

    The derived weight sums the costs and concatenates the audit trails of the premises, followed by the rule's own. It
    is only guaranteed to be at least the first premise's weight, so later premises must be axioms. It is non-decreasing
    in each premise's weight, provided that no audit trail of an item is a proper prefix of another of equal cost.
    """

    head: Hashable
    tail: tuple[Hashable, ...] = ()
    cost: int = 0
    audit: str = ""


def find_min_weights(
    deductions: Iterable[Deduction], goals: Collection[Hashable]
) -> dict[Hashable, Weight]:
    """Return the minimum weight of each derivable goal. An item has either one axiom or any number of deductions.

    Axioms start out finalized. The minimum-weight item in the priority queue is finalized next, since no derivation
    from the other items can improve on it. This enqueues the deductions for which it was the last pending premise. The
    search stops once all goals are finalized.
    """
    finalized: dict[Hashable, Weight] = {}
    pending_by_premise: dict[Hashable, list[Deduction]] = defaultdict(list)
    for deduction in deductions:
        if not deduction.tail:
            finalized[deduction.head] = Weight(deduction.cost, deduction.audit)
        for premise in deduction.tail:
            pending_by_premise[premise].append(deduction)
    heap, tiebreaker = [], count()

    def enqueue_ready_deductions(item: Hashable) -> None:
        for head, tail, cost, audit in pending_by_premise.pop(item, ()):
            if head not in finalized and all(premise in finalized for premise in tail):
                costs, audits = zip(*map(finalized.get, tail), strict=True)
                heapq.heappush(
                    heap,
                    (
                        Weight(sum(costs) + cost, "".join(audits) + audit),
                        next(tiebreaker),
                        head,
                    ),
                )

    for axiom in finalized:
        enqueue_ready_deductions(axiom)
    remaining_goals = set(goals) - finalized.keys()
    while heap and remaining_goals:
        weight, _, item = heapq.heappop(heap)
        if item not in finalized:
            finalized[item] = weight
            remaining_goals.discard(item)
            enqueue_ready_deductions(item)
    return {goal: finalized[goal] for goal in goals if goal in finalized}
