"""Effect definitions for bias models, and helpers for joining effect tables to rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.features import (
    MOVIE_FEATURES,
    add_features,
    add_row_features,
    get_catalogue_lookups,
)
from ratinglab.operators.joins import (
    HotKeys,
    get_broadcast_threshold,
    fits_broadcast,
    is_broadcastable_by_estimate,
    lookup,
)
from ratinglab.operators.placement import BLOCK_COL, Placement, placed

# A plain DataFrame, or one that ``prepare_for_lookups`` has pre-partitioned.
Rows = DataFrame | Placement

ROWS_PER_BLOCK = 3_000_000

_TABLE_BYTES_PER_BLOCK = 2**27
_BYTES_PER_KEY = 72
_BYTES_PER_VARIANT = 16

# Approximate distinct key counts have a 5% standard error. This allows for four standard errors.
_MAX_KEY_ESTIMATE_RATIO = 1.25


@dataclass(frozen=True)
class Effect:
    """One learned offset per value of ``key``, which is an input column or a feature name.

    A categorical key has low cardinality and treats null as a value. Any other key is an id: its
    cardinality is unbounded and null never matches.
    """

    name: str
    key: str
    is_category: bool = True


ITEM = Effect("item", "item_id", is_category=False)
USER = Effect("user", "user_id", is_category=False)
GENRES = Effect("genres", "genres")
RATING_YEAR = Effect("year", "rating_year")
RELEASE_YEAR = Effect("year", "release_year")

ID_EFFECTS = (ITEM, USER)
TIME_INVARIANT_EFFECTS = (ITEM, USER, GENRES)
RATING_YEAR_EFFECTS = (*TIME_INVARIANT_EFFECTS, RATING_YEAR)
RELEASE_YEAR_EFFECTS = (*TIME_INVARIANT_EFFECTS, RELEASE_YEAR)


def prepare_for_lookups(
    ratings: Rows,
    effects: Sequence[Effect] = ID_EFFECTS,
    n_variants: int = 1,
    users: DataFrame | None = None,
    catalogues: Sequence[DataFrame] = (),
) -> AbstractContextManager[Rows]:
    """Return a context manager that prepares valid ratings for repeated joins to effect tables.

    If the tables will be too large to broadcast, the ratings are partitioned by user into blocks of
    bounded size and are not shuffled again. Derived results must be materialized before the context
    exits. If the tables were fitted on other ratings, pass one with a row per user as ``users``.
    ``catalogues`` are additional lookup tables keyed by movie. They may list far more movies than
    were rated, so they can be too large to broadcast even when the effect tables are not.
    """
    keys = [effect.key for effect in effects if effect.key in (ITEM.key, USER.key)]
    if isinstance(ratings, Placement) or not {ITEM.key, USER.key} <= set(
        ratings.columns
    ):
        return nullcontext(ratings)
    if not keys or ratings.isStreaming or is_broadcastable_by_estimate(ratings):
        return nullcontext(ratings)
    spark = ratings.sparkSession
    row_bytes = _BYTES_PER_KEY + _BYTES_PER_VARIANT * n_variants
    sizes = (
        (F.approx_count_distinct(key) * row_bytes).alias(key)
        for key in (ITEM.key, USER.key)
    )
    stats = ratings.agg(F.count("*").alias("n_rows"), *sizes).first()
    max_table_bytes = max(stats[key] for key in keys) * _MAX_KEY_ESTIMATE_RATIO
    can_broadcast_effects = max_table_bytes <= get_broadcast_threshold(spark)
    if can_broadcast_effects and all(map(fits_broadcast, catalogues)):
        return nullcontext(ratings)
    user_table_bytes = stats[USER.key] if users is None else users.count() * row_bytes
    min_blocks = ceil(
        max(stats.n_rows / ROWS_PER_BLOCK, user_table_bytes / _TABLE_BYTES_PER_BLOCK)
    )
    n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
    keeps_tables = n_variants > 1 and users is None
    return placed(
        ratings, USER.key, ITEM.key, n_blocks, stats.n_rows, keeps_tables=keeps_tables
    )


def drop_unused_timestamp(ratings: DataFrame, effects: Sequence[Effect]) -> DataFrame:
    """Drop ``epoch_s``, the largest column, if the effects need at most its year."""
    keys = {effect.key for effect in effects}
    if keys <= {ITEM.key, USER.key, RATING_YEAR.key, *MOVIE_FEATURES}:
        return add_row_features(ratings, keys).drop("epoch_s")
    return ratings


def get_effect_hot_keys(rows: Rows, movies: DataFrame | None) -> HotKeys:
    """Return the hot keys of ``rows``, including those of features not yet added."""
    facts = rows.facts if isinstance(rows, Placement) else rows
    return HotKeys(facts, lambda sample, keys: add_features(sample, movies, keys))


def join_effect_tables(
    rows: Rows,
    tables: dict[Effect, DataFrame],
    movies: DataFrame | None,
    features: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Join the effect tables to ``rows``, adding their keys, columns and any extra ``features``."""
    hot_keys = hot_keys or get_effect_hot_keys(rows, movies)
    placement, rows = (rows, rows.rows) if isinstance(rows, Placement) else (None, rows)

    def join_lookups(
        df: DataFrame, lookups: list[DataFrame], effect: Effect
    ) -> DataFrame:
        if placement is None:
            return lookup(
                df, lookups, effect.key, null_safe=effect.is_category, hot_keys=hot_keys
            )
        for table in lookups:
            if effect.key in (placement.key, placement.partner):
                df = placement.lookup(df, table, effect.key)
            else:
                df = placement.lookup_feature(df, table, effect.key, effect.is_category)
        return df

    required_cols = [*(effect.key for effect in tables), *features]
    movie_tables = [table for effect, table in tables.items() if effect.key == ITEM.key]
    movie_tables += get_catalogue_lookups(rows, movies, required_cols)
    rows = add_row_features(join_lookups(rows, movie_tables, ITEM), required_cols)
    for effect, table in tables.items():
        if effect.key != ITEM.key:
            rows = join_lookups(rows, [table], effect)
    return rows if placement is None or keep_block else rows.drop(BLOCK_COL)
