"""Basic relational operations with explicit null and duplicate handling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.joins import lookup
from ratinglab.sources.scratch import materialize


def select_columns(df: DataFrame, columns: Mapping[str, str | int]) -> DataFrame:
    """Select and rename columns. Each new name maps to a source name or a 1-based position."""
    by_position = dict(enumerate(df.columns, start=1))
    source_cols = [
        by_position[src] if isinstance(src, int) else src for src in columns.values()
    ]
    return df.select(*source_cols).toDF(*columns)


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by the named columns, descending where the name starts with ``-``; nulls come last."""
    sort_exprs = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in keys
    ]
    return df.orderBy(*sort_exprs)


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on ``columns`` (all by default), returning them with the count ``n_copies``.

    Null equals null and NaN equals NaN.
    """
    return df.groupBy(*(columns or df.columns)).agg(F.count("*").alias("n_copies"))


def find_missing_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows with no match in ``other``, using a null-safe anti join on all common columns."""
    join_keys = [name for name in df.columns if name in other.columns]
    other_keys = materialize(other.select(*join_keys).distinct())
    return lookup(df, other_keys, join_keys, "left_anti", null_safe=True)
