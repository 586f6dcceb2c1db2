"""A trie of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tickframe.llm import arrays

_MAX_TABLE_CELLS = 1 << 25


@dataclass(frozen=True)
class _Node:
    """A node covering sets ``[low, high)`` in trie order; sets ``[low, ended)`` terminate here."""

    edge: np.ndarray
    low: int
    ended: int
    high: int
    longest_rest: int
    smallest_size: int
    children: list["_Node"]


class PrefixTree:
    """Stores sets as paths of ascending elements, so that sets with a common prefix share nodes.

    A set's size may exceed its path length: elements unique to that set can be omitted.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        self._elements = np.unique(np.concatenate(paths))
        encoded = [self._elements.searchsorted(path).astype(">u4") for path in paths]
        self._order = np.array(
            sorted(range(len(encoded)), key=lambda i: encoded[i].tobytes())
        )
        self._sizes = sizes[self._order]
        self._root = self._build(
            [encoded[index].astype(np.int64) for index in self._order]
        )

    def neighbours(
        self, probes: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for Jaccard similarity of at least ``threshold``."""
        batch_size = max(1, _MAX_TABLE_CELLS // len(self._elements))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, matches in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_index, start + matches

    def _build(self, paths: list[np.ndarray]) -> _Node:
        lengths = np.array([len(path) for path in paths])
        roots = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            first, last = paths[low], paths[high - 1]
            min_length = min(len(first), len(last))
            depth = (
                parent_depth
                + np.append(
                    first[parent_depth:min_length] != last[parent_depth:min_length],
                    True,
                ).argmax()
            )
            terminal_end = low + np.count_nonzero(lengths[low:high] == depth)
            max_suffix = lengths[low:high].max() - depth
            min_size = self._sizes[low:high].min()
            siblings.append(
                node := _Node(
                    first[parent_depth:depth],
                    low,
                    terminal_end,
                    high,
                    max_suffix,
                    min_size,
                    [],
                )
            )
            child_starts = terminal_end + arrays.find_run_starts(
                np.array([p[depth] for p in paths[terminal_end:high]])
            )
            stack += [
                (node.children, *bounds, depth)
                for bounds in pairwise([*child_starts, high])
            ]
        return roots[0]

    def _traverse(self, probes, sizes, threshold) -> Iterator[tuple[int, np.ndarray]]:
        """Search depth-first with all probes, counting each edge's overlap once for its subtree.

        Below a node, a probe's overlap can grow by at most the smaller of the longest remaining
        path and its own remaining element count. The probe is pruned if this upper bound misses
        the threshold even for the smallest set in the subtree.
        """
        vocab_size = len(self._elements)
        elements = np.concatenate(probes)
        codes = np.minimum(self._elements.searchsorted(elements), vocab_size - 1)
        in_vocab = self._elements[codes] == elements
        probe_ids = np.repeat(np.arange(len(probes)), [*map(len, probes)])[in_vocab]
        codes = codes[in_vocab]
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[codes, probe_ids] = True
        sorted_keys = probe_ids * vocab_size + codes
        probe_ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))

        def meets_threshold(overlaps, size_sums):
            return threshold.denominator * overlaps >= threshold.numerator * (
                size_sums - overlaps
            )

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if node.edge.size:
                overlaps = (
                    overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
                )
                remaining = probe_ends[active] - sorted_keys.searchsorted(
                    active * vocab_size + node.edge[-1], "right"
                )
                upper_bound = overlaps + np.minimum(remaining, node.longest_rest)
                can_match = meets_threshold(
                    upper_bound, sizes[active] + node.smallest_size
                )
                active, overlaps = active[can_match], overlaps[can_match]
            if active.size:
                for position in range(node.low, node.ended):
                    is_match = meets_threshold(
                        overlaps, sizes[active] + self._sizes[position]
                    )
                    yield self._order[position], active[is_match]
                stack += [(child, active, overlaps) for child in node.children]
