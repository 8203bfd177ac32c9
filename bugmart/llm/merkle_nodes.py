"""Task-local operations on a bounded part of a Merkle forest.

Each group of rows has a tree, numbered from 0. The tree roots are the leaves of a top tree with id
``TOP_TREE_ID``. A node is addressed by its tree, its zero-based level and its index in that level.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bugmart.llm.batches import to_list_array

TOP_TREE_ID = -1
ADDRESS_COLUMNS = ("tree", "level", "index")

_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})

Address = tuple[int, int, int]


class Forest(NamedTuple):
    """Forest shape: the number of ``trees`` under the top tree and the maximum children per node."""

    trees: int
    arity: int


class SiblingGroup(NamedTuple):
    """The ``children`` of ``parent``. A tree's root becomes a top-tree leaf without rehashing."""

    parent: Address
    children: list[Address]
    is_hashed: bool = True


def combine_digests(digests: Iterable[str]) -> str:
    """Return the SHA-256 of the concatenated hex digests."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def iter_parent_levels(
    first_index: int, width: int, digests: list[str], arity: int
) -> Iterator[tuple]:
    """Yield ``(first_index, width, digests)`` for each level above an aligned block of nodes."""
    while width > 1:
        first_index = first_index // arity
        width = -(-width // arity)
        digests = [
            combine_digests(digests[i : i + arity])
            for i in range(0, len(digests), arity)
        ]
        yield first_index, width, digests


def proof_node_addresses(leaves: pa.Table, forest: Forest) -> list[Address]:
    """Return the minimal nodes needed to prove ``leaves``: path siblings that are not on any path."""
    groups = list(_iter_sibling_groups(leaves, forest))
    derivable = {group.parent for group in groups}.union(_leaf_addresses(leaves))
    return [
        child for group in groups for child in group.children if child not in derivable
    ]


def expand_multiproof(
    leaves: pa.Table, proof_nodes: pa.Table, forest: Forest
) -> dict[str, pa.Array]:
    """Compute each leaf's ``subroot``, ``root`` and ``path`` from a multiproof.

    ``proof_nodes`` holds the nodes at ``proof_node_addresses``. Each internal node is hashed once
    and its proof step is built once, no matter how many paths share it.
    """
    leaf_addresses = _leaf_addresses(leaves)
    digests = dict(
        zip(
            _iter_rows(proof_nodes, *ADDRESS_COLUMNS), proof_nodes["digest"].to_pylist()
        )
    )
    proof_addresses = set(digests)
    digests.update(zip(leaf_addresses, leaves["leaf"].to_pylist()))
    groups = list(_iter_sibling_groups(leaves, forest))
    for parent, children, is_hashed in groups:
        child_digests = [digests[child] for child in children]
        digests[parent] = (
            combine_digests(child_digests) if is_hashed else child_digests[0]
        )

    root = groups[-1].parent
    steps, paths = [], {root: []}
    for parent, children, is_hashed in reversed(groups):
        child_digests = [digests[child] for child in children]
        for i, child in enumerate(children):
            if not is_hashed:
                paths[child] = paths[parent]
            elif child not in proof_addresses:
                paths[child] = [len(steps), *paths[parent]]
                steps.append(
                    ("".join(child_digests[:i]), "".join(child_digests[i + 1 :]))
                )

    step_indices = pa.array(
        [step for address in leaf_addresses for step in paths[address]], pa.int32()
    )
    path_lengths = np.array([len(paths[address]) for address in leaf_addresses])
    return {
        "subroot": pa.array(
            [digests[TOP_TREE_ID, 0, tree] for tree, _, _ in leaf_addresses]
        ),
        "root": pa.repeat(digests[root], len(leaf_addresses)),
        "path": to_list_array(
            pa.array(steps, _PROOF_STEP_TYPE).take(step_indices), path_lengths
        ),
    }


def _iter_sibling_groups(leaves: pa.Table, forest: Forest) -> Iterator[SiblingGroup]:
    """Yield each sibling group on the paths from ``leaves`` to the root once, bottom-up."""
    indices_by_tree = defaultdict(set)
    for tree, width, index in _iter_rows(leaves, "tree", "width", "index"):
        indices_by_tree[tree, width].add(index)
    indices_by_tree[TOP_TREE_ID, forest.trees] = {tree for tree, _ in indices_by_tree}
    for (tree, width), path_indices in indices_by_tree.items():
        level = 0
        while width > 1:
            path_indices = {index // forest.arity for index in path_indices}
            for parent in path_indices:
                child_indices = range(
                    parent * forest.arity, min((parent + 1) * forest.arity, width)
                )
                yield SiblingGroup(
                    (tree, level + 1, parent),
                    [(tree, level, index) for index in child_indices],
                )
            level, width = level + 1, -(-width // forest.arity)
        if tree != TOP_TREE_ID:
            yield SiblingGroup(
                (TOP_TREE_ID, 0, tree), [(tree, level, 0)], is_hashed=False
            )


def _leaf_addresses(leaves: pa.Table) -> list[Address]:
    return [(tree, 0, index) for tree, index in _iter_rows(leaves, "tree", "index")]


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
