"""Approximate aggregations using fixed-size sketches, which avoid shuffling every key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_rows
from ratinglab.operators.features import add_features
from ratinglab.operators.joins import lookup
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize

ACTIVITY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# 2^15 registers give a standard error of about 0.6%.
_HLL_REGISTER_BITS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_distinct_raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per primary genre and year; a null year means all years.

    The totals merge the yearly HyperLogLog sketches, so the ratings are scanned only once.
    """
    yearly_sketches = (
        add_features(ratings, movies, ["primary_genre", "rating_year"])
        .groupBy("primary_genre", "rating_year")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", _HLL_REGISTER_BITS).alias("users"),
            F.hll_sketch_agg("item_id", _HLL_REGISTER_BITS).alias("items"),
        )
    )
    rollup_year = F.explode(F.array("rating_year", F.lit(None)))
    return (
        yearly_sketches.withColumn("rating_year", rollup_year)
        .groupBy("primary_genre", "rating_year")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )


def approx_activity_quantiles(
    user_years: DataFrame, probabilities: tuple[float, ...] = ACTIVITY_QUANTILES
) -> DataFrame:
    """Estimate quantiles of ratings per user, with one row per year and probability ``p``."""
    yearly_quantiles = user_years.groupBy("rating_year").agg(
        F.count("*").alias("n_users"),
        F.percentile_approx("n_ratings", probabilities, _QUANTILE_ACCURACY).alias(
            "counts"
        ),
    )
    rows = [
        {
            "p": probability,
            "n_users": F.col("n_users"),
            "approx_count": F.col("counts")[index],
        }
        for index, probability in enumerate(probabilities)
    ]
    return yearly_quantiles.select("rating_year", explode_rows(*rows))


def approx_frequent_keys(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the users and movies with at least ``min_share`` of the ratings, and their counts.

    A Misra-Gries pass yields at most ``2 / min_share`` candidates per key column, with no false
    negatives. A second pass counts only the candidates.
    """
    key_cols = {"user": "user_id", "item": "item_id"}
    candidates = materialize(ratings.freqItems(list(key_cols.values()), min_share / 2))
    counts = [
        lookup(
            ratings,
            candidates.select(F.explode(candidate_col).alias(key)),
            key,
            "left_semi",
        )
        .groupBy(F.lit(kind).alias("key_kind"), F.col(key).alias("key_id"))
        .agg(F.count("*").alias("approx_count"))
        for (kind, key), candidate_col in zip(key_cols.items(), candidates.columns)
    ]
    total = ratings.agg(F.count("*")).scalar()
    return append_rows(*counts).where(F.col("approx_count") / total >= min_share)
