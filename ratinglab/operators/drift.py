"""Measure data drift between live ratings and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_rows
from ratinglab.functions.times import month_start
from ratinglab.operators.features import (
    MOVIE_FEATURES,
    add_features,
    build_movie_features,
)
from ratinglab.operators.joins import lookup
from ratinglab.operators.relational import append_rows
from ratinglab.sources.scratch import materialize

# The rating and the key columns of the bias model's effects.
MODEL_INPUTS = ("rating", "user_id", "item_id", "genres", "release_year")


def value_counts(
    df: DataFrame, movies: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``feature`` and ``value``, with values cast to string.

    The input is scanned once. Movie features are joined after aggregating by movie, and are null
    for movies missing from the catalogue. Null is counted as a value of its own.
    """
    movie_cols = [
        name for name in features if name in MOVIE_FEATURES and name not in df.columns
    ]
    row_cols = list(
        dict.fromkeys("item_id" if name in movie_cols else name for name in features)
    )
    feature = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in row_cols))
    counts = materialize(
        add_features(df, movies, row_cols)
        .groupingSets([[*by, name] for name in row_cols], *by, *row_cols)
        .agg(feature.alias("feature"), F.count("*").alias("n"))
    )
    value = F.coalesce(*(F.col(name).cast("string") for name in row_cols)).alias(
        "value"
    )
    row_feature_counts = counts.where(F.col("feature").isin(list(features))).select(
        *by, "feature", value, "n"
    )
    if not movie_cols:
        return row_feature_counts
    movie_values = explode_rows(
        *({"feature": name, "value": F.col(name).cast("string")} for name in movie_cols)
    )
    movie_feature_counts = (
        counts.where(F.col("feature") == "item_id")
        .join(build_movie_features(movies, movie_cols), "item_id", "left")
        .select(*by, movie_values, "n")
        .groupBy(*by, "feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    return append_rows(row_feature_counts, movie_feature_counts)


def compute_monthly_drift(
    train: DataFrame,
    events: DataFrame,
    movies: DataFrame,
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Compare valid events with valid training rows per UTC ``rating_month`` and ``feature``.

    - ``n_events``: the month's event count by event time, including late arrivals.
    - ``distance``: the total variation distance between the feature's two distributions, from 0
      (identical) to 1 (disjoint). It is null if there are no training rows.
    - ``n_new_values``, ``n_new_events``: the number of values unseen in training, and their events.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between
    the month's shares and the training shares. Only values present in the month can contribute,
    which avoids joining every month to every training value.
    """
    events_with_month = events.withColumn("month", month_start())
    live_counts = materialize(
        value_counts(events_with_month, movies, features, ["month"])
    )
    train_counts = value_counts(train, movies, features).toDF(
        "known_feature", "known_value", "n_known"
    )
    n_train = (
        train_counts.where(F.col("known_feature") == features[0])
        .agg(F.sum("n_known"))
        .first()[0]
    )
    monthly_totals = materialize(
        live_counts.groupBy("month", "feature").agg(F.sum("n").alias("n_events"))
    )

    is_new = F.isnull("n_known")
    train_share = F.zeroifnull("n_known") / F.lit(n_train).cast("bigint")
    share_diff = F.col("n") / F.col("n_events") - train_share
    return (
        lookup(live_counts, monthly_totals, ["month", "feature"])
        .join(
            train_counts,
            F.expr("feature = known_feature AND value <=> known_value"),
            "left",
        )
        .groupBy(F.col("month").alias("rating_month"), "feature", "n_events")
        .agg(
            F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)).alias("distance"),
            F.count_if(is_new).alias("n_new_values"),
            F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("n_new_events"),
        )
    )
