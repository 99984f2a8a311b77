"""Sharding is a deterministic, balanced and invertible shuffle."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratinglab.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    assert_columns_preserved,
    create_docs_df,
    edge_case_rows,
    reference_extend_hash,
    reference_splitmix64,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert (permutation.backward(permutation.forward(indices)) == indices).all()


def reference_shuffle_position(index, size, seed):
    """Apply eight SplitMix64 Feistel rounds in pure Python, cycle-walking until in range."""
    modulus = next(2**bits for bits in range(1, 32) if 4**bits >= size)
    while True:
        left, right = divmod(index, modulus)
        for round_number in range(1, 9):
            key = reference_extend_hash(reference_splitmix64(seed), round_number)
            left, right = right, left ^ reference_splitmix64(right + key) % modulus
        if (index := left * modulus + right) < size:
            return index


def test_row_numbers_and_positions_match_reference_implementation(spark):
    ids = [None, *range(-40, 2000, 7)]
    docs = create_docs_df(
        spark, [(doc_id, "text") for doc_id in reversed(ids)]
    ).repartition(5)
    sharded = assign_shards(docs, 6, seed=11).select(
        "doc_id", "row_number", "slot", "shard"
    )
    positions = (
        divmod(reference_shuffle_position(i, len(ids), 11), 6) for i in range(len(ids))
    )
    assert to_multiset(sharded) == to_multiset(
        (ids[i], i, *position) for i, position in enumerate(positions)
    )


def test_large_permutation_computes_positions_on_demand():
    permutation = FeistelPermutation(3 * 10**12)
    indices = np.array([0, 2**40, 3 * 10**12 - 1])
    assert (permutation.backward(permutation.forward(indices)) == indices).all()
    with pytest.raises(ValueError):
        permutation.forward(indices + 1)


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for a, b in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    assert abs((np.diff(first) % 16 == 0).mean() - 1 / 16) < 0.01


def test_shards_are_balanced_contiguous_reproducible_and_independent_of_partitioning(
    spark,
):
    rows = edge_case_rows() + [(7, "copy")] * 100 + [(i**3, "text") for i in range(200)]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "shard", "row_number")
    sharded = assign_shards(docs, 7, seed=3)
    assert_columns_preserved(sharded)
    actual = sharded.collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    assert sorted(7 * row.slot + row.shard for row in actual) == list(range(len(rows)))
    positions = FeistelPermutation(len(rows), 3).forward(
        [row.row_number for row in actual]
    )
    assert [divmod(position, 7) for position in positions] == [
        (r.slot, r.shard) for r in actual
    ]
    assert to_multiset(assign_shards(docs.repartition(5), 7, seed=3)) == to_multiset(
        actual
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded = assign_shards(
        create_docs_df(spark, [(doc_id, "text") for doc_id in range(50)]), 4
    )
    write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in Counter(row.shard for row in sharded.collect()).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(create_docs_df(spark, [])).collect() == []
