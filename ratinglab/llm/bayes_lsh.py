"""MinHash signatures and sequential Bayesian verification of LSH candidate pairs.

Two sets are a candidate pair if their signatures match on an entire band. The signatures are then
compared one batch at a time, and the pair is pruned as soon as the posterior probability that it
reaches the threshold is negligible (BayesLSH-Lite; Satuluri and Parthasarathy, VLDB 2012). Pairs
that pass all batches are verified by exact Jaccard similarity, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.llm.hashing import Ragged, min_hashes, mix64

# A signature keeps one byte per MinHash value, so distinct values collide with probability 1/256.
SIGNATURE_BYTES = 256
BATCH_BYTES = 32
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class Verifier:
    """LSH banding parameters and pruning bounds for one Jaccard threshold.

    ``min_agreements`` holds the minimum cumulative number of matching bytes after each batch.
    """

    threshold: Fraction
    band_bytes: int
    min_agreements: tuple[int, ...]

    @classmethod
    def tuned(cls, threshold: float, miss_probability: float) -> "Verifier":
        """Build the most selective verifier with a false negative rate within ``miss_probability``.

        Half of the error budget goes to banding, and the rest is split evenly across the batches.
        """
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        band_widths = [
            width
            for width in range(1, BATCH_BYTES + 1)
            if (1 - threshold**width) ** (SIGNATURE_BYTES // width)
            <= miss_probability / 2
        ]
        if not band_widths:
            raise ValueError("the threshold is too low for so small a miss probability")
        batch_ends = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)
        epsilon = miss_probability / 2 / len(batch_ends)
        bounds = tuple(_min_matches(end, threshold, epsilon) for end in batch_ends)
        return cls(
            Fraction(threshold).limit_denominator(10**6), max(band_widths), bounds
        )

    @property
    def n_bands(self) -> int:
        """The number of bands per signature."""
        return SIGNATURE_BYTES // self.band_bytes

    def buckets(self, column: str) -> Column:
        """Return an array with one LSH bucket key per band of the signature in ``column``."""
        starts = range(1, self.n_bands * self.band_bytes + 1, self.band_bytes)
        keys = (
            f"xxhash64({pos}, substring({column}, {pos}, {self.band_bytes}))"
            for pos in starts
        )
        return F.array(*map(F.expr, keys))

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return indices of ``candidates`` that share a band with ``signature`` and pass pruning."""
        matches = candidates == signature
        bands = matches[:, : self.n_bands * self.band_bytes]
        bands = bands.reshape(len(candidates), self.n_bands, self.band_bytes)
        active = np.flatnonzero(
            np.logical_and.reduce(list(bands.transpose(2, 0, 1))).any(axis=1)
        )
        n_matches = np.zeros(len(active), np.int64)
        for start, bound in zip(
            range(0, SIGNATURE_BYTES, BATCH_BYTES), self.min_agreements
        ):
            n_matches += matches[active, start : start + BATCH_BYTES].sum(axis=1)
            active = active[n_matches >= bound]
            n_matches = n_matches[n_matches >= bound]
        return active

    def merge(
        self, signatures: np.ndarray, sets: Ragged, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the labels of similar sets. Each cluster takes the label of its first set.

        Sets that already share a label are not compared, so a large cluster of near-duplicates
        costs one comparison per member.
        """
        labels = labels.copy()
        for i, neighbors in self._links(signatures, sets, labels):
            in_cluster = np.isin(labels, labels[[i, *neighbors]])
            labels[in_cluster] = labels[in_cluster.argmax()]
        return labels

    def _links(
        self, signatures: np.ndarray, sets: Ragged, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with those of later similar sets whose current label differs."""
        shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        ids_by_set = Ragged(shingle_ids, sets.sizes).runs()
        in_current_set = np.zeros(len(shingles), np.int32)
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            if len(candidates):
                candidates = candidates[
                    self.survivors(signatures[i], signatures[candidates])
                ]
            if not len(candidates):
                continue
            in_current_set[ids_by_set[i]] = 1
            is_shared = in_current_set[
                np.concatenate([ids_by_set[j] for j in candidates])
            ]
            in_current_set[ids_by_set[i]] = 0
            overlap = Ragged(is_shared, sets.sizes[candidates]).sums().astype(np.int64)
            union = sets.sizes[i] + sets.sizes[candidates] - overlap
            neighbors = candidates[
                self.threshold.denominator * overlap >= self.threshold.numerator * union
            ]
            if len(neighbors):
                yield i, neighbors


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute MinHash signatures as one row of ``SIGNATURE_BYTES`` bytes per set."""
    minima = min_hashes(sets, SIGNATURE_BYTES).astype(np.uint64)
    return np.ascontiguousarray(mix64(minima).astype(np.uint8).T)


def _min_matches(n_compared: int, threshold: float, epsilon: float) -> int:
    """Return the match count below which P(similarity >= ``threshold``) is under ``epsilon``.

    Under a uniform prior, m matches out of n give the match rate the posterior
    Beta(m + 1, n - m + 1). Its mass above p equals the probability of at most m successes in n + 1
    Bernoulli trials with success probability p.
    """
    rate = threshold + (1 - threshold) * _COLLISION_PROBABILITY
    trials = n_compared + 1
    pmf = [
        math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
        for m in range(trials)
    ]
    return min(int(np.searchsorted(np.cumsum(pmf), epsilon)), n_compared)
