"""Double-array tries, based on Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure"."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np

ROOT = 0
ABSENT = -1


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Encode values as dense 0-based ids. Values whose first occurrences have the same predecessor get adjacent ids,
    so that sibling nodes pack tightly regardless of alphabet size.
    """
    _, first_indices, ids = np.unique(values, return_index=True, return_inverse=True)
    return np.argsort(np.argsort(ids[first_indices - 1], kind="stable"))[ids]


@dataclass(frozen=True)
class DoubleArray:
    """A trie in which a node's child for a symbol is at slot ``base[node] + symbol``, if ``check[slot] == node``.

    Symbols are dense 0-based ids. Paths are symbol sequences, concatenated and delimited by ``offsets``.
    """

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, symbols: np.ndarray, offsets: np.ndarray) -> DoubleArray:
        """Build a trie from the paths. Sibling groups are allocated first-fit in decreasing order of size, so that
        single children, which fit in any free slot, fill the gaps.
        """
        children_by_node = _child_symbols_by_node(
            sorted(symbols[start:end].tolist() for start, end in pairwise(offsets))
        )
        allocator = _SlotAllocator(alphabet=int(symbols.max(initial=0)) + 1)
        bases = {
            node: allocator.claim(children)
            for node, children in sorted(
                children_by_node.items(), key=lambda kv: -len(kv[1])
            )
        }
        node_slots = np.array(
            [
                ROOT,
                *(
                    bases[node] + symbol
                    for node, children in children_by_node.items()
                    for symbol in children
                ),
            ]
        )
        base = np.zeros(node_slots.max() + 1, np.int32)
        check = np.full(node_slots.max() + 1, ABSENT, np.int32)
        base[node_slots[list(bases)]] = list(bases.values())
        check[node_slots[1:]] = node_slots[
            [node for node, children in children_by_node.items() for _ in children]
        ]
        return cls(base, check)

    def walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the node reached at each symbol of each path, or ``ABSENT`` from the first missing transition on."""
        reached = np.full(len(symbols), ABSENT, np.int32)
        positions, ends = offsets[:-1], offsets[1:]
        nodes = np.full(len(positions), ROOT)
        active = positions < ends
        while active.any():
            positions = positions[active]
            ends = ends[active]
            parents = nodes[active]
            nodes = self.base[parents] + symbols[positions]
            exists = (
                (nodes > ROOT)
                & (nodes < len(self.check))
                & (self.check.take(nodes, mode="clip") == parents)
            )
            reached[positions[exists]] = nodes[exists]
            positions = positions + 1
            active = exists & (positions < ends)
        return reached


def _child_symbols_by_node(sorted_paths: list[list[int]]) -> dict[int, list[int]]:
    """Map each non-leaf node to its child symbols. Nodes are numbered breadth-first, with the root as 0."""
    children_by_node, nodes = {}, [(0, sorted_paths)]
    for node_id, (depth, node_paths) in enumerate(nodes):
        for symbol, child_paths in groupby(
            (path for path in node_paths if len(path) > depth), itemgetter(depth)
        ):
            children_by_node.setdefault(node_id, []).append(symbol)
            nodes.append((depth + 1, list(child_paths)))
    return children_by_node


class _SlotAllocator:
    """Tracks occupied slots. Each size class of sibling groups resumes from its last allocation to avoid rescanning."""

    def __init__(self, alphabet: int):
        self._alphabet = alphabet
        self._taken = bytearray(b"\1")
        self._cursors: dict[int, int] = {}

    def claim(self, symbols: Sequence[int]) -> int:
        """Allocate a slot for each of the sorted symbols and return their shared base offset."""
        occupied = self._taken
        size_class = len(symbols).bit_length()
        for slot in count(self._cursors.get(size_class, ROOT) + 1):
            if len(occupied) < slot + self._alphabet:
                occupied.extend(bytes(slot + self._alphabet))
            base = slot - symbols[0]
            if not occupied[slot] and not any(
                occupied[base + symbol] for symbol in symbols
            ):
                break
        for symbol in symbols:
            occupied[base + symbol] = True
        self._cursors[size_class] = slot
        return base
