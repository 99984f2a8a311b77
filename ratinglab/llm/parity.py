"""Parity sketches for pruning dissimilar set pairs using a small fraction of the sets' size.

Each element toggles one bit. Shared elements cancel out under XOR, however many there are, so the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference
(Sandes et al., 2020).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_MIN_SKETCH_BITS = 256


def parity_sketch(elements: np.ndarray) -> bytes:
    """Build the parity sketch of a set of hashes, using two to four bits per element."""
    n_bits = max(_MIN_SKETCH_BITS, 2 << len(elements).bit_length())
    flip_counts = np.bincount(
        (elements % np.uint64(n_bits)).astype(int), minlength=n_bits
    )
    return np.packbits(flip_counts % 2).tobytes()


def fold_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    """XOR-fold sketches to the length of the shortest and return them as rows of 64-bit words."""
    n_words = min(map(len, sketches)) // 8
    segmented = (
        np.frombuffer(sketch, np.uint64).reshape(-1, n_words) for sketch in sketches
    )
    return np.array([np.bitwise_xor.reduce(segments) for segments in segmented])


def may_be_similar(
    sketches: np.ndarray,
    sizes: np.ndarray,
    left_indexes: np.ndarray,
    right_indexes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a pairwise mask, false where Jaccard similarity is provably below ``threshold``."""
    hamming_distances = np.zeros((len(left_indexes), len(right_indexes)), np.int32)
    for left_words, right_words in zip(
        sketches[left_indexes].T, sketches[right_indexes].T.copy()
    ):
        hamming_distances += np.bitwise_count(left_words[:, None] ^ right_words)
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    scaled_sizes = (
        sizes[indexes] * max_diff_ratio.numerator
        for indexes in (left_indexes[:, None], right_indexes)
    )
    return hamming_distances * np.int64(max_diff_ratio.denominator) <= sum(scaled_sizes)
