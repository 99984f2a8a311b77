"""Integer packing is lossless and compresses to near the entropy of the input."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ratinglab.llm.packing import pack, pack_sorted, unpack, unpack_sorted

NUMBERS = st.integers(0, 64).flatmap(lambda bits: st.lists(st.integers(0, 2**bits - 1)))


@given(NUMBERS)
def test_integers_of_any_bit_width_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@given(NUMBERS.map(sorted))
def test_sorted_keys_round_trip_with_at_most_one_byte_of_overhead(keys):
    packed = pack_sorted(np.array(keys, np.uint64))
    assert unpack_sorted(packed).tolist() == keys
    assert len(packed) <= 8 * len(keys) + 1


def test_large_sorted_hash_array_compresses_by_a_quarter():
    keys = np.sort(
        np.random.default_rng(1).integers(2**64, size=2**19, dtype=np.uint64)
    )
    packed = pack_sorted(keys)
    assert len(packed) < 6 * len(keys)
    assert (unpack_sorted(packed) == keys).all()


def test_mostly_small_integers_pack_to_about_one_byte_each():
    ranks = np.random.default_rng(1).zipf(1.3, 100_000) % 2**17
    packed = pack(ranks)
    assert len(packed) < 1.2 * len(ranks)
    assert (unpack(packed) == ranks).all()
