"""Pure-Python reference Merkle manifest, built level by level without tiles or cached hash midstates."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from typing import NamedTuple


class ManifestEntry(NamedTuple):
    """Manifest entry for a `(doc_id, source, ...)` row. `proof` holds the slot and sibling digests for each level."""

    row: tuple
    leaf: str
    subroot: str
    root: str
    proof: list[tuple[int, str]]

    def folded_root(self, row: tuple) -> str:
        node = leaf_of(row)
        for slot, siblings in self.proof:
            node = digest(siblings[: 64 * slot] + node + siblings[64 * slot :])
        return node


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, position in enumerate(positions):
            positions[leaf_index], slot = divmod(position, fan_out)
            group = groups[positions[leaf_index]]
            proofs[leaf_index].append((slot, "".join(group[:slot] + group[slot + 1 :])))
        nodes = [digest("".join(group)) for group in groups]
    return nodes[0], proofs


def build_manifest_entries(rows: list[tuple], fan_out: int = 16) -> list[ManifestEntry]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        ManifestEntry(row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]
