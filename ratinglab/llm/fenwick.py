"""Batched Fenwick trees (Fenwick, 1994), with each operation vectorised across all trees."""

from dataclasses import dataclass

import numpy as np

from ratinglab.llm.hashing import Ragged, places


@dataclass(frozen=True)
class FenwickTrees:
    """One Fenwick tree per sequence of blocks. Each block and each node holds a vector of counts.

    Node i of a tree (1-based) stores the sum of the ``i & -i`` blocks ending at block i.
    """

    nodes: Ragged

    @classmethod
    def over(cls, counts: Ragged) -> "FenwickTrees":
        """Build the trees in linear time."""
        prefix_sums = np.cumsum(np.insert(counts.values, 0, 0, axis=0), axis=0)
        node_ids = places(counts.sizes) + 1
        ends = np.arange(len(node_ids)) + 1
        return cls(
            Ragged(
                prefix_sums[ends] - prefix_sums[ends - (node_ids & -node_ids)],
                counts.sizes,
            )
        )

    def totals(self) -> np.ndarray:
        """Return the total counts of each tree."""
        starts = self.nodes.starts
        node_ids = self.nodes.sizes.copy()
        sums = self._zeros()
        while len(trees := np.flatnonzero(node_ids)):
            sums[trees] += self.nodes.values[starts[trees] + node_ids[trees] - 1]
            node_ids &= node_ids - 1
        return sums

    def descend(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each tree's longest prefix of blocks whose first count sums to at most its limit.

        Returns the prefix lengths and sums. Uses binary lifting, which tries to advance by 2^k
        blocks for decreasing k.
        """
        starts = self.nodes.starts
        sizes = self.nodes.sizes
        lengths = np.zeros_like(sizes)
        sums = self._zeros()
        for power in reversed(range(int(sizes.max(initial=0)).bit_length())):
            next_lengths = lengths + 2**power
            trees = np.flatnonzero(next_lengths <= sizes)
            next_sums = (
                sums[trees] + self.nodes.values[starts[trees] + next_lengths[trees] - 1]
            )
            fits = next_sums[:, 0] <= limits[trees]
            lengths[trees[fits]], sums[trees[fits]] = (
                next_lengths[trees[fits]],
                next_sums[fits],
            )
        return lengths, sums

    def _zeros(self) -> np.ndarray:
        return np.zeros((len(self.nodes.sizes), self.nodes.values.shape[1]), np.int64)
