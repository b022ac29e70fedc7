"""Prefix tree similarity join for the few hundred sets in a single tile."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from citytraits.llm.words import unique_counts


class _Node:
    """Compressed prefix tree node, labelled with the elements that all sets in its subtree share at this depth."""

    def __init__(self, label: np.ndarray, max_remaining: int, min_set_size: int):
        self.label = label
        # Maximum path length from this node onward, and minimum set size in its subtree.
        self.remaining = max_remaining
        self.smallest = min_set_size
        self.ending: list[int] = []
        self.children: list[_Node] = []


def find_similar_pairs(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Filter the square matrix ``pair_mask`` to pairs with a Jaccard similarity of at least ``threshold``.

    ``sets`` contains sorted integer arrays. Sets in the selected rows are indexed in the tree, and sets in the
    selected columns probe it in one batch. Elements unique to one set cannot contribute to an overlap, so they
    count toward its size but are omitted from its path, which lets near duplicates share longer prefixes.
    """
    elements, counts = unique_counts(np.concatenate(sets))
    shared = np.append(elements[counts > 1], np.iinfo(np.int64).max)
    indices_by_set = [np.searchsorted(shared, values) for values in sets]
    paths = [
        indices[shared[indices] == values]
        for indices, values in zip(indices_by_set, sets, strict=True)
    ]
    sizes = np.array([len(values) for values in sets])
    root = _build_tree(paths, sizes, np.flatnonzero(pair_mask.any(axis=1)).tolist())
    is_similar = np.zeros_like(pair_mask)
    for set_id, matches in _traverse(
        root,
        paths,
        sizes,
        np.flatnonzero(pair_mask.any(axis=0)),
        len(shared),
        threshold,
    ):
        is_similar[set_id, matches] = True
    return is_similar & pair_mask


def _build_tree(
    paths: list[np.ndarray], sizes: np.ndarray, set_ids: list[int]
) -> _Node:
    roots: list[_Node] = []
    stack = [(roots, set_ids, 0)]
    while stack:
        siblings, members, depth = stack.pop()
        lengths = [len(paths[member]) for member in members]
        prefixes = np.stack([paths[member][depth : min(lengths)] for member in members])
        split_depth = depth + int(
            np.append((prefixes != prefixes[0]).any(axis=0), True).argmax()
        )
        node = _Node(
            paths[members[0]][depth:split_depth],
            max(lengths) - depth,
            sizes[members].min(),
        )
        branches = defaultdict(list)
        for member, length in zip(members, lengths, strict=True):
            (
                node.ending
                if length == split_depth
                else branches[paths[member][split_depth]]
            ).append(member)
        siblings.append(node)
        stack.extend(
            (node.children, branch, split_depth) for branch in branches.values()
        )
    return roots[0]


def _traverse(
    root: _Node,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probes: np.ndarray,
    n_elements: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set that is not pruned, with the probes that meet the similarity threshold."""

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            probe_sizes[active] + size - overlap
        )

    probe_sizes = sizes[probes]
    lengths = [len(paths[probe]) for probe in probes]
    probe_indices = np.repeat(np.arange(len(probes)), lengths)
    elements = np.concatenate([paths[probe] for probe in probes])
    # Build an element-by-probe bitmap, and flatten the probe paths into one sorted array to look up remaining lengths.
    bitmap = np.zeros((n_elements, (len(probes) + 7) // 8), np.uint8)
    np.add.at(
        bitmap.ravel(),
        elements * bitmap.shape[1] + probe_indices // 8,
        (0x80 >> probe_indices % 8).astype(np.uint8),
    )
    flat_paths = probe_indices * n_elements + elements
    path_ends = np.cumsum(lengths)

    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.label):
            remaining = path_ends[active] - np.searchsorted(
                flat_paths, active * n_elements + node.label[0]
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.remaining), active, node.smallest
            )
            if not can_match.any():
                continue
            active = active[can_match]
            overlap = (
                overlap[can_match]
                + np.unpackbits(bitmap[node.label], axis=1).sum(axis=0, dtype=np.int32)[
                    active
                ]
            )
        for set_id in node.ending:
            yield set_id, probes[
                active[meets_threshold(overlap, active, sizes[set_id])]
            ]
        stack.extend((child, active, overlap) for child in node.children)
