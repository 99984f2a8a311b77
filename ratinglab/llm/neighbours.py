"""Compute a global ``lead`` over documents without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import array_sql, number_sql
from ratinglab.llm.expressions import unique_column_name
from ratinglab.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 8
_NULL_ID = -(2**63)


def with_next_row(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the next row by descending ``doc_id``.

    The last row wraps around to the first. Null ids sort last, and ties are broken by text. Rows
    are range-partitioned by id, so they are shuffled once and no task sees them all. The first row
    of each range is replicated into the next higher range, where it follows that range's last row.
    """
    sort_key = F.coalesce("doc_id", F.lit(_NULL_ID))
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantiles = F.expr(array_sql(number_sql(i / n_ranges) for i in range(n_ranges)))
    split_points = df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or []
    ranges = df.select(
        sort_key.alias("key"), _range_index(sort_key, split_points).alias("range")
    ).groupBy("range")
    upper_bounds = sorted(max_key for _, max_key in ranges.max("key").collect())

    range_col = unique_column_name(df, "range")
    replica_col = unique_column_name(df, "guest")
    is_range_max = sort_key == F.get(_bigint_array(upper_bounds), range_col)
    window = Window.partitionBy(range_col).orderBy(replica_col, sort_key.desc(), "text")
    return (
        df.withColumn(range_col, _range_index(sort_key, upper_bounds))
        .withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), is_range_max.cast("int")))
        )
        .withColumn(
            range_col,
            (F.col(range_col) + F.col(replica_col)) % max(1, len(upper_bounds)),
        )
        .withColumn("next", F.lead(F.struct(*columns)).over(window))
        .where(F.col(replica_col) == 0)
        .drop(range_col, replica_col)
    )


def _bigint_array(values: list[int]) -> Column:
    return F.expr(array_sql(map(number_sql, values))).cast("array<bigint>")


def _range_index(key: Column, bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` that are less than ``key``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        is_below = F.get(_bigint_array(bounds), index + step - 1) < key
        return F.when(is_below, index + step).otherwise(index)

    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
