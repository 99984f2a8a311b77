"""Reproducible samples, holdouts and folds of exact size.

Rows are ordered by a seeded hash of their content, so a result depends on neither the row order nor
the partitioning nor on tasks being run again. Draws are stratified by rating (see ``draws``). They
neither sort nor copy a table but read it several times, so it should be a stored one.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import number_sql
from ratinglab.operators.draws import (
    KEYS,
    Census,
    Pool,
    key_counts,
    key_uses,
    take_censuses,
)
from ratinglab.operators.joins import HotKeys, lookup
from ratinglab.operators.ordering import number_duplicates, with_round_robin_bucket
from ratinglab.operators.relational import append_rows
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import materialize

DEFAULT_SEED = 1
DEFAULT_SHARE = 0.1
DEFAULT_FOLDS = 5
SPLITS = ("train", "validation", "holdout")
MAX_LISTED_KEYS = 10_000


def row_digest(salt: str, seed: int = DEFAULT_SEED) -> Column:
    """The MD5 of ``seed:salt:user_id:item_id:epoch_s``, which any other tool can recompute."""
    return F.md5(
        F.concat_ws(":", F.lit(f"{seed}:{salt}"), "user_id", "item_id", "epoch_s")
    )


def assign_folds(
    ratings: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold``, dealing the rows out in digest order so that sizes differ by at most one.

    ``drop`` names columns that are not needed afterwards, and so are not stored.
    """
    if n_folds < 2:
        raise ValueError("there must be at least two folds")
    return with_round_robin_bucket(
        ratings, row_digest("fold", seed), ["rating"], n_folds, "fold", drop
    )


def mark_stratified_sample(
    ratings: DataFrame, digest: Column, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Add ``stratum``, and ``drawn`` for the first ceil(share * n) of its rows by hex ``digest``.

    The table is read twice, and once more with the result.
    """
    pool = Pool(digest)
    quota = pool.quota(pool.count(ratings), share)
    return append_rows(quota.trailing(ratings), quota.draw(ratings.where(quota.leads)))


def stratified_sample(
    ratings: DataFrame, share: float = DEFAULT_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``stratum`` and ``drawn``: a simple random sample of each stratum, and its complement.

    Every copy of a repeated row is drawn on its own, so repeats are neither favoured nor clumped.
    """
    return mark_stratified_sample(*_with_sampling_digest(ratings, seed), share).drop(
        "_copy"
    )


def split_holdout_by_digest(
    ratings: DataFrame, digest: Column, share: float = DEFAULT_SHARE
) -> DataFrame:
    """The ``warm_holdout`` of a ``stratified_draw``, from no more passes than the draw alone."""
    (census,) = take_censuses(ratings, Pool(digest))
    quota = census.pool.quota(census.buckets, share)
    decided = _assign_split(
        quota.draw(ratings.where(quota.leads)), census.keys, "holdout", "dev"
    )
    return append_rows(
        quota.trailing(ratings).withColumn("split", F.lit("dev")), decided
    )


def split_holdout_by_sample(
    ratings: DataFrame, share: float = DEFAULT_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The ``warm_holdout`` of a ``stratified_sample``, from no more passes than the sample."""
    return split_holdout_by_digest(*_with_sampling_digest(ratings, seed), share).drop(
        "_copy"
    )


def assign_warm_holdout(
    draw: DataFrame,
    taken: str = "holdout",
    rest: str = "dev",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``split``: ``taken`` for ``drawn`` rows whose user and movie also have undrawn rows.

    A model has no effect for a user or movie that it never saw, so the other drawn rows return to
    the ``rest``. A key is cold if as many of its rows were drawn as it has in all. Given those
    ``totals``, in the form of ``key_counts``, only the drawn rows are read.
    """
    totals = key_counts(draw) if totals is None else totals
    decided = _assign_split(draw.where("drawn"), totals, taken, rest)
    return append_rows(
        draw.where("NOT drawn").withColumn("split", F.lit(rest)), decided
    )


def three_way_split(
    ratings: DataFrame,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
    trainable: Column | None = None,
) -> DataFrame:
    """Add ``split``: a warm ``holdout``, a warm ``validation`` set of the rest, and ``train``.

    Rows outside the holdout for which ``trainable`` is not true take no part in the second draw and
    are labelled ``excluded``.

    The table is read four times: once to count for both draws, once for the rows of each, and once
    with the result. Reading just the holdout or the validation set does not touch it.
    """
    pools = Pool(row_digest("holdout", seed)), Pool(
        row_digest("validation", seed), trainable
    )
    everything, eligible = take_censuses(ratings, *pools)

    def take(draw: DataFrame, census: Census) -> list[DataFrame]:
        marked = _mark_holdout_rows(draw, census.keys)
        return [
            marked.where(rule).select(*ratings.columns)
            for rule in ("_taken", "NOT _taken")
        ]

    first = everything.pool.quota(everything.buckets, share)
    holdout, spare = take(first.draw(ratings.where(first.leads)), everything)

    eligible = eligible.without(holdout)
    second = eligible.pool.quota(eligible.buckets, share)
    # The rarer condition comes first, which spares most rows the other digest.
    leading = append_rows(
        ratings.where(second.leads & ~first.leads), spare.where(second.leads)
    )
    validation, returned = take(second.draw(leading), eligible)

    trailing = ratings.where(~first.leads & ~second.leads)
    rest = append_rows(trailing, spare.where(~second.leads), returned)
    return append_rows(
        holdout.withColumn("split", F.lit("holdout")),
        validation.withColumn("split", F.lit("validation")),
        rest.withColumn(
            "split", F.when(eligible.pool.includes, "train").otherwise("excluded")
        ),
    )


def mark_known_keys(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add whether ``train`` has the row's keys: ``known_user``, ``known_item``, both ``kept``."""

    def seen(key: str) -> DataFrame:
        return materialize(
            train.select(key, F.lit(True).alias(f"_seen_{key}")).distinct()
        )

    marks = dict(
        zip(
            KEYS,
            run_concurrently(test.sparkSession, *(partial(seen, key) for key in KEYS)),
        )
    )
    known_user = F.isnotnull("_seen_user_id")
    known_item = F.isnotnull("_seen_item_id")
    return _join_flags(test, marks).select(
        *test.columns,
        known_user.alias("known_user"),
        known_item.alias("known_item"),
        (known_user & known_item).alias("kept"),
    )


def _assign_split(
    draw: DataFrame, totals: DataFrame, taken: str, rest: str
) -> DataFrame:
    split = F.when(F.col("_taken"), taken).otherwise(rest)
    return _mark_holdout_rows(draw, totals).select(*draw.columns, split.alias("split"))


def _mark_holdout_rows(draw: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``_taken`` to rows that include all the drawn ones, after one shuffle of key counts."""
    balances = append_rows(
        totals.select(*KEYS, "n", F.lit(False).alias("drawn")),
        key_uses(draw.where("drawn")).withColumns(
            {"n": F.lit(-1), "drawn": F.lit(True)}
        ),
    )
    is_cold = F.bool_or("drawn") & (F.sum("n") == 0)
    cold = balances.groupBy(*KEYS).agg(is_cold.alias("cold")).where("cold").persist()
    try:
        return _mark_cold_start_rows(draw, cold).withColumn(
            "_taken", F.expr("drawn AND NOT _cold")
        )
    finally:
        cold.unpersist()


def _mark_cold_start_rows(rows: DataFrame, cold: DataFrame) -> DataFrame:
    """Add ``_cold``. A short list of cold keys becomes a condition, and a long one is joined."""
    listed = cold.take(MAX_LISTED_KEYS + 1)
    if len(listed) <= MAX_LISTED_KEYS:
        ids = (
            [number_sql(row[key]) for row in listed if row[key] is not None]
            for key in KEYS
        )
        conditions = [
            f"{key} IN ({', '.join(own)})" for key, own in zip(KEYS, ids) if own
        ]
        return rows.withColumn("_cold", F.expr(" OR ".join(["false", *conditions])))
    cold = materialize(cold)
    marks = {
        key: cold.select(key, F.col("cold").alias(f"_cold_{key}")).dropna()
        for key in KEYS
    }
    is_cold = F.isnotnull("_cold_user_id") | F.isnotnull("_cold_item_id")
    return materialize(
        _join_flags(rows, marks).select(*rows.columns, is_cold.alias("_cold"))
    )


def _with_sampling_digest(ratings: DataFrame, seed: int) -> tuple[DataFrame, Column]:
    """The rows with their copies numbered, and a digest that differs from copy to copy."""
    ticket = F.lpad(F.hex(F.xxhash64(F.lit(seed), *ratings.columns, "_copy")), 16, "0")
    return materialize(number_duplicates(ratings, "_copy")), ticket


def _join_flags(rows: DataFrame, marks: Mapping[str, DataFrame]) -> DataFrame:
    hot_keys = HotKeys(rows)
    for key, table in marks.items():
        rows = lookup(rows, table, key, hot_keys=hot_keys)
    return rows
