"""Row numbering and ranking without moving a whole table or large group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, array_sql, number_sql
from ratinglab.operators.joins import HotKeys, is_broadcastable_by_estimate
from ratinglab.operators.parcels import repartition_by_id
from ratinglab.session import get_shuffle_partitions, get_task_count
from ratinglab.sources.scratch import materialize

DUPLICATES_PER_CHUNK = 50_000

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a global 1-based row number in the given order; tied rows get consecutive numbers.

    Rows are range-partitioned, numbered within each partition and materialized; only partition
    sizes are collected. The source partition ID breaks ties, so a large run of tied rows can span
    several partitions. ``drop_cols`` lists columns that are needed only for sorting.
    """
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    indexed = materialize(
        sorted_df.drop("_source", *drop_cols).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    range_start = _range_start_position(indexed, F.shiftright(output_col, _INDEX_BITS))
    return indexed.withColumn(
        output_col, range_start + F.col(output_col) % 2**_INDEX_BITS
    )


def with_round_robin_bucket(
    df: DataFrame,
    digest: Column,
    tiebreakers: Sequence[ColumnOrName],
    n_buckets: int,
    output_col: str,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the 0-based row number, by hex ``digest`` then ``tiebreakers``, modulo ``n_buckets``.

    Digests are uniformly distributed, so their leading digits define ranges that a task can sort
    in memory, and rows are shuffled to them in packed batches. Small tables, and tables with a hot
    digest that must span several ranges, fall back to ``with_global_row_number``.
    """
    # Using the digest as a sort key rather than a column keeps it out of the shuffled data.
    order_by = [F.unhex(digest), *tiebreakers]
    n_ranges = (
        None if is_broadcastable_by_estimate(df) else _plan_digest_ranges(df, digest)
    )
    if n_ranges is None:
        numbered = with_global_row_number(df, order_by, output_col, drop_cols)
        return numbered.withColumn(
            output_col, ((F.col(output_col) - 1) % n_buckets).cast("int")
        )
    digest_prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    with_range_id = df.withColumn(
        "_range", F.shiftright(digest_prefix * n_ranges, 32).cast("int")
    )
    sorted_df = (
        repartition_by_id(with_range_id, n_ranges, "_range")
        .sortWithinPartitions(*order_by)
        .drop(*drop_cols)
    )
    local_index = F.monotonically_increasing_id() % 2**_INDEX_BITS
    indexed = materialize(sorted_df.withColumn(output_col, local_index % n_buckets))
    bucket = (
        _range_start_position(indexed, F.col("_range")) - 1 + F.col(output_col)
    ) % n_buckets
    return indexed.withColumn(output_col, bucket.cast("int")).drop("_range")


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit both before and after the shuffle (for ``k`` up to 1,000), so each task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= k)


def number_duplicates(
    df: DataFrame, output_col: str, chunk: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Number the duplicates of each distinct row from 0, giving a keyless table a unique key.

    Duplicates are counted before the shuffle and regenerated after it. Large groups are split into
    chunks and regenerated by several tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    last_index = F.col("_copies") - 1
    first_chunks = row_counts.withColumn("_first", F.lit(0).cast("bigint"))
    remaining_chunks = (
        row_counts.where(last_index >= chunk)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(chunk), last_index, F.lit(chunk)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    indices = F.sequence("_first", F.least(F.col("_first") + (chunk - 1), last_index))
    return first_chunks.union(remaining_chunks).select(
        *df.columns, F.explode(indices).alias(output_col)
    )


def _plan_digest_ranges(df: DataFrame, digest: Column) -> int | None:
    """Return the number of digest ranges needed, or ``None`` if a hot digest would skew one."""
    n_rows = df.count()
    hot_keys = HotKeys(
        df, lambda sample, _: sample.withColumn("_digest", digest), n_rows
    )
    is_balanced = hot_keys.salting(["_digest"]).hot is None
    return get_task_count(df.sparkSession, n_rows) if is_balanced else None


def _range_start_position(materialized_df: DataFrame, range_id: Column) -> Column:
    """Return the 1-based global position of the first row in each row's range."""
    range_sizes = dict(materialized_df.groupBy(range_id).count().collect())
    range_starts = accumulate(
        (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))), initial=1
    )
    return F.expr(array_sql(map(number_sql, range_starts)))[range_id]
