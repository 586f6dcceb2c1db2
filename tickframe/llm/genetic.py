"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id. Genes are whole bins, numbered contiguously.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 4
_ORDER_NOISE = 0.05


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, then noisy variants."""
        empty = np.full(len(self._lengths), _UNPLACED)
        return [self._best_fit(empty, _ORDER_NOISE * index) for index in range(count)]

    def evolve(
        self, population: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run up to ``num_children`` crossovers and return the top ``size`` packings, best first.

        A child competes with the worst packing unless its cost is already present, which preserves
        population diversity. Stops early once the lower bound on the bin count is reached.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        min_bins = self.lower_bound()
        for _ in range(num_children):
            costs = sorted(by_cost)[:size]
            if costs[0][0] <= min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            *tournament, donor_rank = self._random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(tournament)]], by_cost[costs[donor_rank]]
            )
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then a larger sum of squared bin loads."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` and reinsert the displaced items by best fit.

        Receiver bins that contain an injected item are removed. As a mutation, a few of its
        least-filled bins are removed too.
        """
        injected_bins = self._draw(self._fills(donor), _MAX_INJECTED_BINS)
        removed_bins = self._draw(-self._fills(receiver), _MAX_DISSOLVED_BINS)
        injected_items = injected_bins[donor]
        removed_bins[receiver[injected_items]] = True
        child = np.where(removed_bins[receiver], _UNPLACED, receiver)
        child[injected_items] = len(removed_bins) + donor[injected_items]
        return self._best_fit(child, _ORDER_NOISE)

    def lower_bound(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        sorted_lengths = np.sort(self._lengths)
        small, large = np.split(
            sorted_lengths,
            [np.searchsorted(sorted_lengths, self._capacity // 2, "right")],
        )
        gaps = (self._capacity - large)[::-1]
        gap_suffix_sums = np.append(np.cumsum(gaps[::-1])[::-1], 0)
        overflow = (
            np.cumsum(small[::-1])[::-1] - gap_suffix_sums[np.searchsorted(gaps, small)]
        )
        return len(large) - (-int(overflow.max(initial=0)) // self._capacity)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _draw(self, scores: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins chosen by tournament selection on ``scores``."""
        candidates = self._random.integers(
            len(scores), size=(self._random.integers(max_bins) + 1, 16)
        )
        selected = np.zeros(len(scores), bool)
        selected[
            candidates[np.arange(len(candidates)), scores[candidates].argmax(axis=1)]
        ] = True
        return selected

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, perturbing the sort order by ``noise``."""
        packing = partial_packing.copy()
        loads = self._fills(partial_packing)
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        # Encode each open bin as ``space * radix + bin_id`` so the list sorts by free space.
        radix = len(loads) + len(items)
        free_space = self._capacity - loads
        min_length = self._lengths[items].min(initial=self._capacity)
        open_ids = np.flatnonzero((loads > 0) & (free_space >= min_length))
        open_bins = np.sort(free_space[open_ids] * radix + open_ids).tolist()
        next_id = len(loads)
        assignments = []
        for length in self._lengths[items].tolist():
            index = bisect_left(open_bins, length * radix)
            if index < len(open_bins):
                space, bin_id = divmod(open_bins.pop(index), radix)
            else:
                space = self._capacity
                bin_id = next_id
                next_id = next_id + 1
            if space - length >= min_length:
                insort(open_bins, (space - length) * radix + bin_id)
            assignments.append(bin_id)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
