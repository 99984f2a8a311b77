"""A MinHash index for containment search of short items in long texts.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long text containing
it. So, as in LSH Ensemble (Zhu et al., VLDB 2016), items are partitioned by size, and containment
is converted to a Jaccard threshold against windows of twice the partition's maximum item length.
Each item uses as many hash functions as its threshold requires.

A common phrase would make every item containing it a candidate wherever it occurs. Item sketches
therefore omit common shingles, provided enough remain that any match must include some of them.
Window sketches omit shingles that appear in no item sketch, which can only increase similarity.

The index holds only plain arrays, so executors can deserialise it without this package.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from ratinglab.llm.hashing import Ragged, min_hashes, places

# A shingle is considered common if it occurs in more than this many items.
MAX_SHARING_ITEMS = 8

_ENTRIES_AT_ONCE = 2**20


def build_index(
    shingles: Ragged, threshold: float, miss_probability: float
) -> SimpleNamespace:
    """Build an index from each item's ordered shingles for a minimum containment ``threshold``."""
    sets = shingles.distinct()
    vocabulary, shingle_ids, item_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_rare = Ragged(
        (item_counts <= MAX_SHARING_ITEMS)[shingle_ids].astype(int), sets.sizes
    )
    max_missing = np.minimum(
        (1 - threshold) * sets.sizes + 1e-9, sets.sizes - 1
    ).astype(int)
    n_sketched = np.maximum(is_rare.sums(), max_missing + 1 + sets.sizes // 32).clip(
        max=sets.sizes
    )
    rarest_first = Ragged(
        shingle_ids[np.lexsort([item_counts[shingle_ids], sets.owners])], sets.sizes
    )
    sketched = rarest_first.where(places(sets.sizes) < n_sketched[sets.owners])

    bounds = 2 ** np.ceil(np.log2(shingles.sizes)).astype(int)
    jaccard = (n_sketched - max_missing) / (2 * bounds + max_missing)
    n_hashes = np.ceil(math.log(miss_probability) / np.log1p(-jaccard)).astype(int)
    sketch_sets = Ragged(vocabulary[sketched.values], sketched.sizes)
    partition_keys = 64 * bounds + np.log2(n_hashes).astype(int)
    item_groups = (
        np.flatnonzero(partition_keys == key) for key in np.unique(partition_keys)
    )

    prefilter = np.zeros(16 << len(vocabulary).bit_length(), bool)
    prefilter[vocabulary & np.uint64(len(prefilter) - 1)] = True
    return SimpleNamespace(
        vocabulary=vocabulary,
        seen=prefilter,
        is_sketched=np.bincount(sketched.values, minlength=len(vocabulary)) > 0,
        numbers=shingle_ids.astype(np.int32),
        starts=sets.starts,
        sizes=sets.sizes,
        partitions=[
            _build_partition(sketch_sets, items, bounds[items[0]], n_hashes[items])
            for items in item_groups
        ],
    )


def find_candidates(index: SimpleNamespace, shingles: Ragged) -> tuple[np.ndarray, ...]:
    """Return the (text, item) pairs that share a MinHash value, with their exact containment."""
    positions = np.flatnonzero(
        index.seen[shingles.values & np.uint64(len(index.seen) - 1)]
    )
    shingle_ids, is_known = _search_sorted(index.vocabulary, shingles.values[positions])
    positions = positions[is_known]
    shingle_ids = shingle_ids[is_known]
    text_ids = np.searchsorted(np.cumsum(shingles.sizes), positions, "right")

    pairs = np.zeros(0, int)
    is_sketched = index.is_sketched[shingle_ids]
    for partition in index.partitions if is_sketched.any() else ():
        windows, window_text_ids = _sliding_windows(
            shingles, positions[is_sketched], text_ids[is_sketched], partition.bound
        )
        for window_ids, items in _iter_key_matches(windows, partition):
            pairs = np.union1d(
                pairs, window_text_ids[window_ids] * len(index.sizes) + items
            )

    text_shingle_keys = np.unique(text_ids * len(index.vocabulary) + shingle_ids)
    text_ids, items = np.divmod(pairs, len(index.sizes))
    sizes = index.sizes[items]
    containments = np.zeros(len(pairs))
    for batch in _batch_slices(sizes):
        item_shingles = index.numbers[
            _concat_ranges(index.starts[items[batch]], sizes[batch])
        ]
        _, found = _search_sorted(
            text_shingle_keys,
            text_ids[batch].repeat(sizes[batch]) * len(index.vocabulary)
            + item_shingles,
        )
        containments[batch] = (
            Ragged(found.astype(int), sizes[batch]).sums() / sizes[batch]
        )
    return text_ids, items, containments


def _build_partition(
    sets: Ragged, items: np.ndarray, bound: int, n_hashes: np.ndarray
) -> SimpleNamespace:
    """Build a partition of sorted MinHash ``keys`` for ``items`` of at most ``bound`` shingles."""
    item_sets = Ragged(
        sets.values[_concat_ranges(sets.starts[items], sets.sizes[items])],
        sets.sizes[items],
    )
    is_needed = np.arange(n_hashes.max())[:, None] < n_hashes
    keys = _keys(item_sets, n_hashes.max())[is_needed]
    order = np.argsort(keys)
    item_ids = items[np.nonzero(is_needed)[1][order]].astype(np.int32)
    return SimpleNamespace(
        bound=bound, n_hashes=n_hashes.max(), keys=keys[order], items=item_ids
    )


def _sliding_windows(
    shingles: Ragged, positions: np.ndarray, text_ids: np.ndarray, bound: int
) -> tuple[Ragged, np.ndarray]:
    """Group the shingles at ``positions`` into non-empty windows, returned with their text ids.

    A window spans two adjacent segments of ``bound`` shingles, so any passage of up to ``bound``
    shingles is fully contained in a window.
    """
    starts = shingles.starts[text_ids]
    segment_ids = starts + text_ids + (positions - starts) // bound
    window_ids = np.concatenate([segment_ids, segment_ids + 1])
    _, first_indices, sizes = np.unique(
        window_ids, return_index=True, return_counts=True
    )
    values = shingles.values[positions[np.argsort(window_ids) % len(positions)]]
    return Ragged(values, sizes), text_ids[first_indices % len(positions)]


def _iter_key_matches(
    windows: Ragged, partition: SimpleNamespace
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (window, item) pairs that share a MinHash key, in batches of bounded size."""
    offsets = np.concatenate([[0], np.cumsum(windows.sizes)])
    for batch in _batch_slices(np.full(len(windows.sizes), partition.n_hashes)):
        sets = Ragged(
            windows.values[offsets[batch.start] : offsets[batch.stop]],
            windows.sizes[batch],
        )
        keys = _keys(sets, partition.n_hashes).ravel()
        window_ids = batch.start + np.arange(len(keys)) % len(sets.sizes)
        match_starts = np.searchsorted(partition.keys, keys, "left")
        n_items = np.searchsorted(partition.keys, keys, "right") - match_starts
        for key_batch in _batch_slices(n_items):
            items = partition.items[
                _concat_ranges(match_starts[key_batch], n_items[key_batch])
            ]
            yield np.repeat(window_ids[key_batch], n_items[key_batch]), items


def _keys(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Pack each MinHash value and the index of its hash function into a 64-bit key."""
    hash_ids = np.arange(n_hashes, dtype=np.uint64)[:, None]
    return hash_ids << np.uint64(32) | min_hashes(sets, n_hashes)


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return positions, sorted_values[positions] == values


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + places(sizes)


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split work items of the given sizes into contiguous batches of bounded total size."""
    _, starts = np.unique(np.cumsum(sizes) // _ENTRIES_AT_ONCE, return_index=True)
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))
