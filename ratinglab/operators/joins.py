"""Skew-resistant many-to-one joins.

A table is broadcast only after its size has been checked. Otherwise both sides are shuffled, and
each hot key is salted across a number of buckets proportional to its row count.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ratinglab.session import get_shuffle_partitions
from ratinglab.sources.scratch import materialize

# Spark compares its broadcast threshold with compressed file sizes, but the data is several times
# larger in memory. Measured tables get the same allowance, up to a cap.
_MEMORY_PER_STORED_BYTE = 6
_MAX_MEASURED_BYTES = 2**30

# A key is hot, and gets salted, when its rows would fill more than one salt bucket.
_SALT_BUCKETS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_SALT_BUCKET = 100
_MAX_SINGLE_TASK_ROWS = 10_000
_SALT_COL = "_salt"
_SALT_BUCKETS_COL = "_slices"
_SHARE_COL = "_share"

# Physical plan operators that cost more to recompute than to materialize.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"\bExchange |\bGenerate |Scan text|InArrow|EvalPython"
)

# Measured table sizes in bytes, keyed by the plan's semantic hash and estimated size.
_table_size_cache: dict[tuple[int, int], int] = {}
_MAX_SIZE_CACHE_ENTRIES = 10_000

JoinKeys = str | Sequence[str]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    A table fits if Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``. The
    estimate ignores filters and aggregates, so a table that has them is measured, once, before it
    is rejected. Always returns ``False`` if broadcast joins are disabled for the session.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    plan = table._jdf.queryExecution().optimizedPlan()
    estimated_bytes = plan.stats().sizeInBytes()
    if estimated_bytes <= threshold:
        return True
    memory_limit = get_broadcast_threshold(table.sparkSession)
    if estimated_bytes > memory_limit and _is_full_file_scan(plan):
        return False
    cache_key = plan.semanticHash(), estimated_bytes
    measured_bytes = _table_size_cache.get(cache_key)
    if measured_bytes is None:
        measured_bytes = table.selectExpr(
            f"coalesce(sum({_row_bytes_sql(table.schema)}), 0)"
        ).first()[0]
        if len(_table_size_cache) >= _MAX_SIZE_CACHE_ENTRIES:
            _table_size_cache.clear()
        _table_size_cache[cache_key] = measured_bytes
    return measured_bytes <= memory_limit


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the memory limit in bytes for a broadcast table; negative if broadcasts are off."""
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    return min(_MEMORY_PER_STORED_BYTE * threshold, _MAX_MEASURED_BYTES)


def is_broadcastable_by_estimate(table: DataFrame) -> bool:
    """Return whether Spark's size estimate allows a broadcast, without running a job."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


class HotKeys:
    """Lazily detects keys that account for a disproportionate share of a table's rows.

    The table is counted and sampled, so it should be materialized: either the fact table itself or
    its source. Share one instance across lookups on the same facts to run detection only once per
    key. If some keys are not columns of the table, ``derive_keys`` must add the named columns to a
    sample of it. Set ``n_tasks`` when the target partition count exceeds the number of shuffle
    partitions, as that requires smaller salt buckets.
    """

    def __init__(
        self,
        facts: DataFrame,
        derive_keys: Callable[[DataFrame, list[str]], DataFrame] | None = None,
        n_rows: int | None = None,
        n_tasks: int = 1,
    ):
        if n_rows is not None:
            self._n_rows = n_rows
        self._facts = facts
        self._derive = derive_keys
        self._n_tasks = n_tasks
        self._found: dict[tuple[str, ...], _Salting] = {}

    def salting(self, keys: list[str]) -> "_Salting":
        """Return the salting strategy for the given key columns.

        Every hot key fills at least one salt bucket, so there are only a few per shuffle partition
        regardless of the data. Estimated key frequencies affect partitioning, never join results.
        """
        if tuple(keys) not in self._found:
            hot_df = None
            if self._n_rows > _MAX_SINGLE_TASK_ROWS:
                n_buckets = (
                    F.ceil(F.col(_SHARE_COL) * self._n_slices)
                    .cast("int")
                    .alias(_SALT_BUCKETS_COL)
                )
                hot_df = materialize(
                    self._shares(keys)
                    .select(*keys, n_buckets)
                    .where(f"{_SALT_BUCKETS_COL} > 1")
                )
            self._found[tuple(keys)] = _Salting(
                keys, None if hot_df is None or hot_df.isEmpty() else hot_df
            )
        return self._found[tuple(keys)]

    @cached_property
    def _n_rows(self) -> int:
        return self._facts.count()

    @property
    def _n_slices(self) -> int:
        n_tasks = max(self._n_tasks, get_shuffle_partitions(self._facts.sparkSession))
        return _SALT_BUCKETS_PER_PARTITION * n_tasks

    def _shares(self, keys: list[str]) -> DataFrame:
        sample_size = min(self._n_rows, self._n_slices * _SAMPLED_ROWS_PER_SALT_BUCKET)
        sample = self._facts.sample(sample_size / self._n_rows, seed=1)
        if self._derive:
            sample = self._derive(sample, keys)
        share = F.count("*") / (self._n_slices * _SAMPLED_ROWS_PER_SALT_BUCKET)
        return sample.groupBy(*keys).agg(share.alias(_SHARE_COL))


class PrecountedHotKeys(HotKeys):
    """Detects hot keys from a materialized table with per-key row counts in ``count_col``."""

    def __init__(self, counts: DataFrame, count_col: str):
        super().__init__(counts)
        self._count = count_col

    @cached_property
    def _n_rows(self) -> int:
        return self._facts.agg(F.sum(self._count)).first()[0] or 0

    def _shares(self, keys: list[str]) -> DataFrame:
        n_rows = max(self._n_rows, self._n_slices * _SAMPLED_ROWS_PER_SALT_BUCKET)
        return self._facts.select(
            *keys, (F.col(self._count) / n_rows).alias(_SHARE_COL)
        )


def lookup(
    facts: DataFrame,
    tables: DataFrame | Sequence[DataFrame],
    on: JoinKeys,
    how: str = "left",
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to lookup tables that have one row, or a small bounded number, per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. A table may be scanned once to measure its size, so ``materialize`` any that
    are expensive to compute. The facts are shuffled only once, however many tables are too large
    to broadcast. If ``hot_keys`` is omitted, they are detected from the facts, which are
    materialized first if expensive to recompute.
    """
    keys = _normalize_keys(on)
    large_tables = []
    for table in [tables] if isinstance(tables, DataFrame) else tables:
        if fits_broadcast(table):
            facts = _join(facts, F.broadcast(table), keys, how, null_safe)
        else:
            large_tables.append(table)
    if not large_tables:
        return facts
    if hot_keys is None:
        facts = materialize(facts) if _has_expensive_plan(facts) else facts
        hot_keys = HotKeys(facts)
    salting = hot_keys.salting(keys)
    facts = salting.spread(facts)
    for table in large_tables:
        facts = _join(
            facts, salting.replicate(table), salting.join_keys, how, null_safe
        )
    return facts.drop(_SALT_COL)


def find_duplicate_key_rows(df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return all rows with a duplicate key, using one shuffle. Null keys compare equal.

    Hot keys are duplicates by definition, so their rows skip the shuffle.
    """
    keys = _normalize_keys(on)
    hot_df = HotKeys(df).salting(keys).hot
    non_hot_rows = (
        df
        if hot_df is None
        else _join(df, F.broadcast(hot_df), keys, "left_anti", True)
    )
    counted = non_hot_rows.withColumn(
        _SHARE_COL, F.count("*").over(Window.partitionBy(*keys))
    )
    duplicates = counted.where(F.col(_SHARE_COL) > 1).drop(_SHARE_COL)
    if hot_df is None:
        return duplicates
    return duplicates.union(_join(df, F.broadcast(hot_df), keys, "left_semi", True))


@contextmanager
def repeated_lookup(
    facts: DataFrame, on: JoinKeys, largest: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner-join function for lookup tables no larger than ``largest``.

    The join strategy is chosen once. If the tables are too large to broadcast, the facts are
    partitioned, sorted and cached once, so each iteration shuffles only the lookup table.
    """
    keys = _normalize_keys(on)
    if fits_broadcast(largest):
        yield lambda table: _join(facts, F.broadcast(table), keys, "inner")
        return
    salting = HotKeys(facts).salting(keys)
    cached_facts = (
        salting.spread(facts)
        .repartition(get_shuffle_partitions(facts.sparkSession), *salting.join_keys)
        .sortWithinPartitions(*salting.join_keys)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def join_cached_facts(table: DataFrame) -> DataFrame:
        return _join(
            cached_facts, salting.replicate(table), salting.join_keys, "inner"
        ).drop(_SALT_COL)

    try:
        yield join_cached_facts
    finally:
        cached_facts.unpersist()


@dataclass(frozen=True)
class _Salting:
    """The join keys and, if any are hot, a bounded table of salt bucket counts per hot key."""

    keys: list[str]
    hot: DataFrame | None

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.hot is None else [*self.keys, _SALT_COL]

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign the rows of hot keys to salt buckets by source partition ID.

        Unlike a row hash, this also separates identical rows. Unlike a random salt, it is
        deterministic across task retries.
        """
        return self._with_salt(
            facts, lambda n_buckets: F.spark_partition_id() % n_buckets
        )

    def scatter(self, facts: DataFrame, hash_col: str) -> DataFrame:
        """Salt like ``spread``, but also hash ``hash_col`` to split each source partition."""
        raw_salt = F.hash(hash_col).cast("bigint") + F.spark_partition_id()
        return self._with_salt(
            facts, lambda n_buckets: F.pmod(raw_salt, n_buckets).cast("int")
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys to all their salt buckets."""
        return self._with_salt(
            table, lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return df
        joined = _join(df, F.broadcast(self.hot), self.keys, "left", null_safe=True)
        return joined.withColumn(
            _SALT_COL, salt_fn(F.coalesce(_SALT_BUCKETS_COL, F.lit(1)))
        ).drop(_SALT_BUCKETS_COL)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    eq_operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {eq_operator} `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def _has_expensive_plan(df: DataFrame) -> bool:
    return bool(
        _EXPENSIVE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().executedPlan().toString()
        )
    )


def _is_full_file_scan(plan) -> bool:
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _normalize_keys(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    escaped_names = (name.replace("`", "``") for name in schema.names)
    size_exprs = (
        _value_bytes_sql(f"{prefix}`{name}`", field.dataType)
        for name, field in zip(escaped_names, schema)
    )
    return " + ".join(["16L", *size_exprs])


def _value_bytes_sql(value_expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's in-memory size in bytes, including nested values."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes_sql(data_type, f"{value_expr}.")
    if isinstance(data_type, ArrayType):
        element_size = _value_bytes_sql("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value_expr}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(data_type, MapType):
        keys_size = _value_bytes_sql(
            f"map_keys({value_expr})", ArrayType(data_type.keyType)
        )
        return f"{keys_size} + {_value_bytes_sql(f'map_values({value_expr})', ArrayType(data_type.valueType))}"
    return "8"
