"""A single island of an island-model grouping genetic algorithm for bin packing.

A packing maps each item to a bin id; ids are contiguous from 0. Each gene is an entire bin.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 4
_DISSOLVED_BINS = 3


class Island:
    """A population of candidate packings of items with ``sizes`` into bins of ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self.sizes = sizes.astype(np.int32)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)
        num_large_items = int((2 * self.sizes > capacity).sum())
        self.fewest_possible = max(-(-int(sizes.sum()) // capacity), num_large_items)

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``population``, seeded with best-fit packings if empty, and return it best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        population = sorted(
            population or map(self._founder, range(population_size)), key=self.cost
        )
        for _ in range(generations):
            if self.cost(population[0])[0] == self.fewest_possible:
                return population[:1]
            recipient_idx, donor_idx = sorted(
                self.random.choice(len(population), 2, replace=len(population) < 2)
            )
            insort(
                population,
                self.crossover(population[recipient_idx], population[donor_idx]),
                key=self.cost,
            )
            del population[population_size:]
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Score by bin count; ties favor uneven loads, which are closer to eliminating a bin."""
        loads = np.bincount(packing, self.sizes)
        return len(loads), -float((loads * loads).sum())

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled bins from ``donor`` into ``recipient``.

        Recipient bins containing any injected item are removed, along with its least-filled bins
        as a mutation. Displaced items are reinserted using best-fit decreasing.
        """
        loads = np.bincount(donor, self.sizes)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(
            donor, self.random.choice(well_filled_bins, _INJECTED_BINS)
        )
        emptiest_bins = np.argsort(np.bincount(recipient, self.sizes), kind="stable")[
            :_DISSOLVED_BINS
        ]
        is_removed = np.isin(
            recipient, np.concatenate([recipient[is_injected], emptiest_bins])
        )
        child = np.where(
            is_injected,
            donor + recipient.max() + 1,
            np.where(is_removed, _UNPLACED, recipient),
        )
        is_placed = child != _UNPLACED
        child[is_placed] = np.unique(child[is_placed], return_inverse=True)[1]
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(
            child, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )

    def _founder(self, index: int) -> np.ndarray:
        """Build an initial best-fit decreasing packing, perturbing the order if ``index`` > 0."""
        noisy_sizes = self.sizes * self.random.normal(1, 0.02 * index, len(self.sizes))
        order = np.argsort(-noisy_sizes, kind="stable")
        return self._best_fit(np.full(len(order), _UNPLACED, np.int32), order)

    def _rooms(self, packing: np.ndarray) -> np.ndarray:
        is_placed = packing != _UNPLACED
        return self.capacity - np.bincount(
            packing[is_placed], self.sizes[is_placed]
        ).astype(np.int32)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unplaced items with smaller placed items wherever that fills a bin exactly.

        The newly displaced items are smaller and therefore easier to place.
        """
        free_space = np.append(self._rooms(packing), 0)[packing]
        exact_fit_sizes = np.where(free_space > 0, self.sizes + free_space, 0)
        for item in np.flatnonzero(packing == _UNPLACED):
            while len(
                candidates := np.flatnonzero(exact_fit_sizes == self.sizes[item])
            ):
                evicted = candidates[self.sizes[candidates].argmin()]
                exact_fit_sizes[packing == packing[evicted]] = 0
                packing[item], packing[evicted] = packing[evicted], _UNPLACED
                item = evicted

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin that fits it, or open a new bin."""
        free_by_bin = self._rooms(packing).tolist()
        num_bins = len(free_by_bin)
        open_bins = sorted((free, idx) for idx, free in enumerate(free_by_bin) if free)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            best_fit_idx = bisect_left(open_bins, (size, 0))
            if best_fit_idx < len(open_bins):
                free, bin_id = open_bins.pop(best_fit_idx)
            else:
                free, bin_id, num_bins = self.capacity, num_bins, num_bins + 1
            packing[item] = bin_id
            if free > size:
                insort(open_bins, (free - size, bin_id))
        return packing
