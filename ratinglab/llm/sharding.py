"""Deterministically shuffle a table into equal shards using a keyed permutation of row numbers.

The permutation is computed rather than stored: given the row count and the seed, a data loader can
map any row to its slot and any slot back to its row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.expressions import unique_column_name
from ratinglab.llm.hashing import extend_hashes, mix64
from ratinglab.operators.ordering import with_global_row_number

N_SHARDS = 16
_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in ``[0, size)``.

    A Feistel network permutes the range up to the next power of four. Cycle walking (Black and
    Rogaway, 2002) reapplies it to any out-of-range result, fewer than four times on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be at least 0 and below {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ (mix64(right + key) % self._half)
        return left * self._half + right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left + key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> np.uint64:
        """The number of values that each half of a block can take."""
        return np.uint64(2 ** max(1, ((self.size - 1).bit_length() + 1) // 2))

    @property
    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return extend_hashes(seeds, np.arange(1, _ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    rows: DataFrame,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Rows are numbered by ``order``, with nulls first and ties broken by a hash of the whole row, so
    the result is independent of the input partitioning. A row permuted to position p is assigned to
    shard p % ``n_shards`` at slot p // ``n_shards``: shard sizes differ by at most one, slots are
    contiguous, and each duplicate row gets its own slot. Other columns, including null, empty or
    very long texts, are preserved unless they share an output column's name. Empty input gives
    empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = rows.select(F.struct("*").alias("row"))
    sort_keys = [*(F.col("row")[name] for name in order), F.xxhash64(F.to_json("row"))]
    position_col = unique_column_name(rows, "number")
    numbered = with_global_row_number(packed, sort_keys, position_col)
    permutation = FeistelPermutation(numbered.count(), seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return (
        numbered.select("row.*", position_col)
        .withColumn("row_number", F.col(position_col) - 1)
        .withColumn(position_col, permute("row_number"))
        .withColumn("shard", (F.col(position_col) % n_shards).cast("int"))
        .withColumn("slot", F.expr(f"{position_col} DIV {n_shards:d}"))
        .drop(position_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Each file holds a sorted, contiguous range of slots, so multiple tasks can write a large shard.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
