"""Merkle nodes that cache the SHA-256 midstate before each child, so rehashing can resume at a changed child.

Nodes are lowercase hex digests, and a parent is the digest of its concatenated children. A hex
digest fills exactly one SHA-256 block, so a cached midstate has no buffered input.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

DIGEST_CHARS = 64


class ParentNode:
    """An internal Merkle node built from the concatenated digests of its `children`."""

    def __init__(self, children: bytes):
        self.children = children
        self._states_before = []
        state = sha256()
        for start in range(0, len(children), DIGEST_CHARS):
            self._states_before.append(state.copy())
            state.update(children[start : start + DIGEST_CHARS])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest recomputed with `replacement` as the child at index `slot`."""
        state = self._states_before[slot].copy()
        state.update(replacement + self.children[(slot + 1) * DIGEST_CHARS :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        """Return the concatenated child digests in order, excluding the child at index `slot`."""
        return (
            self.children[: slot * DIGEST_CHARS]
            + self.children[(slot + 1) * DIGEST_CHARS :]
        )


# One step of a Merkle proof: an ancestor and the index of its child on the path.
ProofStep = tuple[ParentNode, int]


class Subtree:
    """A Merkle subtree over consecutive `nodes`, with a single root and a height of at least `min_levels`."""

    def __init__(self, nodes: bytes, fan_out: int, min_levels: int):
        self.n_nodes = len(nodes) // DIGEST_CHARS
        self._fan_out = fan_out
        self._levels: list[list[ParentNode]] = []
        stride = fan_out * DIGEST_CHARS
        while len(nodes) > DIGEST_CHARS or len(self._levels) < min_levels:
            self._levels.append(
                [
                    ParentNode(nodes[start : start + stride])
                    for start in range(0, len(nodes), stride)
                ]
            )
            nodes = b"".join(parent.digest for parent in self._levels[-1])
        self.digest = nodes

    def path(self, position: int) -> list[ProofStep]:
        """Return the proof steps from the node at `position` up to the subtree root."""
        steps = []
        for parents in self._levels:
            position, slot = divmod(position, self._fan_out)
            steps.append((parents[position], slot))
        return steps


def fold(path: Iterable[ProofStep], node: bytes) -> bytes:
    """Compute the root digest by hashing `node` up through each step of `path`."""
    for parent, slot in path:
        node = parent.fold(slot, node)
    return node
