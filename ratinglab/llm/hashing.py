"""Vectorised word and shingle hashing that reads directly from Arrow buffers.

Hashes are 64-bit and depend only on the input bytes, so they are consistent across tasks.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_word_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and, optionally, A-Z to a-z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


LOWER_CASE_WORD_TABLE = build_word_table(string.whitespace, fold_case=True)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored as flat ``values`` and row ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays."""
        values, sizes = zip(*((array.values, array.sizes) for array in arrays))
        return cls(np.concatenate(values), np.concatenate(sizes))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def runs(self) -> list[np.ndarray]:
        """Return each row as a view of ``values``."""
        return [
            self.values[start : start + size]
            for start, size in zip(self.starts, self.sizes)
        ]

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        sums = np.zeros((len(self.sizes), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true."""
        return Ragged(
            self.values[mask], Ragged(mask.astype(np.int64), self.sizes).sums()
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        values = self.values.copy()
        for row in Ragged(values, self.sizes).runs():
            row.sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.starts[self.sizes > 0]] = True
        return Ragged(values, self.sizes).where(is_first)


def places(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row, given the row sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of its next word."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + next_hashes)


def word_hashes(
    texts: pa.Array, translation_table: bytes = LOWER_CASE_WORD_TABLE
) -> Ragged:
    """Hash the words of each text, in order. A null text has no words.

    Words are read in eight-byte chunks, and a word's hash is the sum of its chunk hashes.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    text_ends = np.cumsum(pc.binary_length(prefixed).to_numpy())
    if not len(text_ends):
        return Ragged(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    data = (
        prefixed.buffers()[2][: text_ends[-1]].to_pybytes().translate(translation_table)
        + b" " * 8
    )

    is_space = np.frombuffer(data, np.uint8) == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * places(n_chunks)
    bytes_left = np.repeat(ends, n_chunks) - chunk_starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    hashes = Ragged(
        extend_hashes(mix64(bytes_left.view(np.uint64)), chunks), n_chunks
    ).sums()
    return Ragged(hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` words. A shorter, non-empty text yields one shingle."""
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    padded_starts = words.starts + width * np.arange(len(sizes))
    padded = np.insert(words.values, np.repeat(np.cumsum(words.sizes), width), 0)
    hashes = padded
    for offset in range(1, width):
        hashes = extend_hashes(hashes[:-1], padded[offset:])
    return Ragged(hashes[np.repeat(padded_starts, sizes) + places(sizes)], sizes)


def min_hashes(sets: Ragged, n_permutations: int) -> np.ndarray:
    """Compute MinHash signatures, with one row per 32-bit permutation and one column per set.

    Two sets match in a given row with probability equal to their Jaccard similarity.
    """
    multipliers = (
        mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    elements = sets.values.astype(np.uint32) | 1
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.starts[non_empty]
    signatures = np.zeros((n_permutations, len(sets.sizes)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(signatures, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return signatures
