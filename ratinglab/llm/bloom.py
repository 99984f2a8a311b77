"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007) for compact approximate counts.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up
to that level. A lookup probes successive levels until the first miss. The level is therefore never
underestimated, and each level of overestimation requires an additional false positive.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ratinglab.llm.hashing import extend_hashes, mix64

# All bits of an entry are in one 64-bit word, so each probe is a single memory access.
_BITS_PER_KEY = 5


@dataclass(frozen=True)
class FilterLayout:
    """Layout of a filter split into ``n_parts`` partitions that are built and read independently.

    Level 1 is a count of 1, and each subsequent level starts ``base`` times higher. With
    ``bits_per_entry`` set to 10, the false positive rate is about 2% per probe.
    """

    n_parts: int
    base: float = 2.0
    bits_per_entry: float = 10.0

    def __post_init__(self):
        if self.n_parts < 1 or self.base < 1.2 or self.bits_per_entry < 4:
            raise ValueError(
                "a filter needs at least a part, base 1.2 and four bits an entry"
            )

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the partition id of each key. Sorted keys map to sorted partition ids."""
        return (
            ((keys >> np.uint64(32)) * np.uint64(self.n_parts)) >> np.uint64(32)
        ).view(np.int64)

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build one partition's filter as 64-bit words, sized for its distinct keys and counts."""
        levels = np.searchsorted(self._floors, counts, "right")
        words = np.zeros(
            max(1, math.ceil(levels.sum() * self.bits_per_entry / 64)), np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_bit_locations(keys, level, np.uint64(len(words))))
        return words

    def levels(
        self, keys: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Look up each key's level in the partition of ``words`` with the given start and size."""
        levels = np.zeros(len(keys), np.uint8)
        present = np.arange(len(keys))
        for level in range(1, len(self._floors)):
            offsets, masks = _bit_locations(
                keys[present], level, sizes[present].astype(np.uint64)
            )
            present = present[words[starts[present] + offsets] & masks == masks]
            if not len(present):
                break
            levels[present] = level
        return levels

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric midpoint of each level's range, or 0 for level 0."""
        lower_bounds = self._floors
        return np.concatenate(
            [[0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))]
        )[levels]

    @property
    def _floors(self) -> np.ndarray:
        """The minimum count of each level."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**62, self.base))))


def concat_filters(
    filters: Iterable[tuple[int, bytes]], n_parts: int
) -> tuple[np.ndarray, ...]:
    """Concatenate partition filters and return the words and each partition's start and size.

    Missing partitions share a single all-zero word.
    """
    buffer = bytearray(8)
    starts = np.zeros(n_parts, int)
    sizes = np.ones(n_parts, int)
    for partition_id, bits in filters:
        starts[partition_id], sizes[partition_id] = len(buffer) // 8, len(bits) // 8
        buffer += bits
    return np.frombuffer(buffer, np.uint64), starts, sizes


def _bit_locations(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and bit mask of each key at the given level."""
    hashes = extend_hashes(keys, mix64(np.array([level], np.uint64)))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (((hashes >> np.uint64(32)) * n_words) >> np.uint64(32)).view(
        np.int64
    ), masks
