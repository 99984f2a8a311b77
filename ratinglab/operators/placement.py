"""Block-partitioned lookups on two join keys, such as user and movie, without reshuffling facts.

The facts are partitioned into blocks by one key, once, and persisted on the executors' disks. After
that only lookup tables are shuffled. A lookup row joined on that key goes to the key's block, and a
row joined on any other column goes only to the blocks that reference it. A wide row is therefore
sent once per block instead of once per fact. Hot keys are salted across several blocks.

All of this data is shuffled as compressed batches, as are the partial sums from each block.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratinglab.operators.joins import HotKeys, fits_broadcast, lookup
from ratinglab.operators.parcels import repartition_by_id
from ratinglab.sources.scratch import release_materialized, materialize

BLOCK_COL = "_block"

_KEY_COL = "_key"
_TASK_COL = "_task"
_MIN_ROWS_PER_TASK = 250_000


class Placement:
    """Materialized ``facts``, partitioned into blocks by ``key`` and sorted by ``partner``.

    ``rows`` holds the partitioned facts, with their block ID in ``BLOCK_COL``. With
    ``keeps_tables``, shuffled lookup tables are cached so repeated lookups skip the shuffle.
    """

    def __init__(
        self,
        facts: DataFrame,
        key: str,
        partner: str,
        n_blocks: int,
        n_rows: int | None,
        keeps_tables: bool = False,
    ):
        self.facts = facts
        self.key = key
        self.partner = partner
        self._n_blocks = n_blocks
        self._n_tasks = (
            min(n_blocks, ceil(n_rows / _MIN_ROWS_PER_TASK)) if n_rows else n_blocks
        )
        self._keeps_tables = keeps_tables
        self._sent: list[tuple[str, DataFrame, DataFrame]] = []
        self._cached: list[DataFrame] = []
        self._salting = HotKeys(facts, n_rows=n_rows, n_tasks=n_blocks).salting([key])
        self._stored: list[DataFrame] = []
        with_block_id = self._salting.scatter(facts, partner).select(
            *facts.columns, self._own_block()
        )
        self.rows = repartition_by_id(
            with_block_id, n_blocks, BLOCK_COL
        ).sortWithinPartitions(partner, BLOCK_COL)

    @property
    def has_spread_keys(self) -> bool:
        """Whether any ``key`` value is salted, so that its rows may span several blocks."""
        return self._salting.hot is not None

    def lookup(
        self,
        df: DataFrame,
        table: DataFrame,
        on: str,
        use_broadcast: bool | None = None,
    ) -> DataFrame:
        """Left-join ``df``, derived from ``self.rows``, to a table with one row per key.

        ``on`` is ``key`` or ``partner``. The table's size is checked if ``use_broadcast`` is unset.
        """
        if fits_broadcast(table) if use_broadcast is None else use_broadcast:
            return df.join(F.broadcast(table), on, "left")
        strategy = "shuffle_hash" if on == self.key else "merge"
        return df.join(self._send(table, on).hint(strategy), [on, BLOCK_COL], "left")

    def lookup_feature(
        self, df: DataFrame, table: DataFrame, on: str, null_safe: bool = False
    ) -> DataFrame:
        """Like ``lookup``, but on a column other than ``key`` or ``partner``, e.g. a joined one.

        With ``null_safe``, null keys match each other. A table that is too large to broadcast
        requires an extra pass over ``df`` to find which blocks reference which keys.
        """
        if fits_broadcast(table):
            return lookup(df, table, on, null_safe=null_safe)
        self._stored.append(materialize(df.select(on, BLOCK_COL).distinct()))
        keys_match = F.expr(f"`{on}` {'<=>' if null_safe else '='} {_KEY_COL}")
        replicated = (
            table.withColumnRenamed(on, _KEY_COL)
            .join(self._stored[-1], keys_match)
            .drop(on)
        )
        shuffled = repartition_by_id(
            replicated.withColumnRenamed(BLOCK_COL, _TASK_COL),
            self._n_blocks,
            _TASK_COL,
        )
        join_condition = keys_match & (F.col(BLOCK_COL) == F.col(_TASK_COL))
        return df.join(shuffled.hint("shuffle_hash"), join_condition, "left").drop(
            _KEY_COL, _TASK_COL
        )

    def extended(self, table: DataFrame) -> "Placement":
        """Return a copy with ``table`` joined on ``key``. It is released with this placement."""
        enriched = copy(self)
        enriched.rows = self.lookup(self.rows, table, self.key)
        return enriched

    def totals(self, df: DataFrame, on: str, agg_exprs: Sequence[Column]) -> DataFrame:
        """Compute named sums or counts by ``key`` or ``partner``. ``df`` derives from ``rows``."""
        partial_sums = df.groupBy(on, BLOCK_COL).agg(*agg_exprs).drop(BLOCK_COL)
        total_exprs = (F.sum(name).alias(name) for name in partial_sums.columns[1:])
        return self._grouped(partial_sums, on).agg(*total_exprs).drop(_TASK_COL)

    def release(self) -> None:
        """Unpersist the facts and cached lookup tables, and release the routing tables."""
        for cached_df in (*self._cached, self.rows):
            cached_df.unpersist()
        release_materialized(*self._stored)

    def _send(self, table: DataFrame, on: str) -> DataFrame:
        for previous_key, previous_table, shuffled in self._sent:
            if (
                previous_key == on
                and previous_table.columns == table.columns
                and previous_table.sameSemantics(table)
            ):
                return shuffled
        if on == self.key:
            replicated = self._salting.replicate(table).where(
                self._salt() < self._n_blocks
            )
            replicated = replicated.select(*table.columns, self._own_block())
        else:
            replicated = table.join(self._routes, on).withColumn(
                BLOCK_COL, F.explode(BLOCK_COL)
            )
        shuffled = repartition_by_id(
            replicated,
            self._n_blocks,
            BLOCK_COL,
            self._keep if self._keeps_tables else None,
        )
        self._sent.append((on, table, shuffled))
        return shuffled

    def _keep(self, packed_df: DataFrame) -> DataFrame:
        self._cached.append(packed_df.persist(StorageLevel.DISK_ONLY))
        packed_df.count()
        return packed_df

    @cached_property
    def _routes(self) -> DataFrame:
        blocks_by_partner = self._grouped(
            self.rows.select(self.partner, BLOCK_COL).distinct(), self.partner
        )
        routing_table = blocks_by_partner.agg(
            F.sort_array(F.collect_list(BLOCK_COL)).alias(BLOCK_COL)
        )
        self._stored.append(materialize(routing_table.drop(_TASK_COL)))
        return self._stored[-1]

    def _salt(self) -> Column:
        return F.col(self._salting.join_keys[-1]) if self.has_spread_keys else F.lit(0)

    def _own_block(self) -> Column:
        base_block = F.pmod(F.xxhash64(self.key), F.lit(self._n_blocks))
        return (
            ((base_block + self._salt()) % self._n_blocks).cast("int").alias(BLOCK_COL)
        )

    def _grouped(self, df: DataFrame, on: str) -> GroupedData:
        partition_id = F.pmod(F.hash(on), F.lit(self._n_tasks))
        return repartition_by_id(
            df.withColumn(_TASK_COL, partition_id), self._n_tasks, _TASK_COL
        ).groupBy(on, _TASK_COL)


@contextmanager
def placed(
    facts: DataFrame,
    key: str,
    partner: str,
    n_blocks: int,
    n_rows: int | None = None,
    keeps_tables: bool = False,
) -> Iterator[Placement]:
    """Partition and cache materialized facts. Materialize any results before the context exits.

    ``n_blocks`` must be large enough for a task to hold one block of a table joined on ``key``.
    """
    placement = Placement(facts, key, partner, n_blocks, n_rows, keeps_tables)
    try:
        # Spark knows the partitioning of cached rows only after they have been computed.
        placement.rows.persist(StorageLevel.DISK_ONLY).count()
        yield placement
    finally:
        placement.release()
