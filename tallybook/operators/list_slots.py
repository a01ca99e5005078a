"""Executor-side mapping of positions in a mutable list to stable slot indexes.

A list's stored elements occupy the first slots, and each append takes the next one. A removal by
position clears the slot of the element at that position at the time of the edit.
"""

from array import array
from collections.abc import Iterator

import pyarrow as pa


class FenwickTree:
    """A Fenwick tree over the occupied slots, so that each edit takes logarithmic time."""

    def __init__(self, initial_size: int):
        self._tree = array("q", (node & -node for node in range(initial_size + 1)))
        self._filled = initial_size

    def add(self) -> int:
        """Append an occupied slot and return its index."""
        node, total, step = len(self._tree), 1, 1
        while step < node & -node:
            total += self._tree[node - step]
            step *= 2
        self._tree.append(total)
        self._filled += 1
        return node - 1

    def remove(self, position: int) -> int | None:
        """Clear the occupied slot at list `position` and return its index, or None if out of range."""
        if position >= self._filled:
            return None
        tree, slot = self._tree, 0
        for bit in reversed(range(len(tree).bit_length())):
            node = slot + (1 << bit)
            if node >= len(tree):
                continue
            if tree[node] <= position:
                slot, position = node, position - tree[node]
            else:
                tree[node] -= 1
        self._filled -= 1
        return slot


def with_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the `slot` of each edit. Edits must be contiguous per `owner` and in order.

    `held` is the length of the owner's stored list, and `pos` is null for an append.
    """
    current_owner, tree = None, None
    for batch in batches:
        slots = []
        for owner, initial_size, position in zip(
            *(batch[c].to_pylist() for c in ("owner", "held", "pos"))
        ):
            if tree is None or owner != current_owner:
                current_owner = owner
                tree = FenwickTree(initial_size)
            slots.append(tree.add() if position is None else tree.remove(position))
        yield batch.append_column("slot", pa.array(slots, pa.int64()))
