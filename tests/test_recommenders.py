"""Models with no exact reference result are checked on held-out ratings and by their invariants."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratinglab.models import audiences
from ratinglab.models.cold_start import cold_start_movie_scores
from ratinglab.sources.tables import RATING_COLUMNS, create_small_table
from tests.support import (
    to_multiset,
    baseline_predictions,
    create_movies_df,
    create_ratings_df,
    root_mean_square,
)


def rmse_ratio_to_baseline(tables, predictions) -> float:
    pdf = predictions.toPandas()
    assert to_multiset(
        pdf[list(RATING_COLUMNS)].itertuples(index=False)
    ) == to_multiset(tables.probe)
    assert pdf.pred.between(0.5, 5).all()
    baseline = baseline_predictions(tables.train.toPandas(), pdf)
    return root_mean_square(pdf.rating - pdf.pred) / root_mean_square(
        pdf.rating - baseline
    )


def test_taste_clusters_handle_long_tail_of_genres(spark):
    rows = [(user, ["Drama", None][user % 2], 20) for user in range(200)]
    rows += [(user, f"genre {user}", 1) for user in range(200)]
    counts = create_small_table(
        spark, rows, "user_id bigint, primary_genre string, n_rows bigint"
    )
    clusters = audiences.taste_clusters(counts, k=2)
    cluster_sizes = clusters.groupBy(F.col("user_id") % 2, "cluster_id").count()
    assert sorted(row[1:] for row in cluster_sizes.collect()) == [(0, 100), (1, 100)]


def test_taste_clusters_separate_users_differing_only_in_rare_genres(spark):
    rows = [(user, f"rare {user % 7}", 1) for user in range(140)]
    rows += [
        (user, f"common {genre}", 9) for user in range(140, 160) for genre in range(100)
    ]
    counts = create_small_table(
        spark, rows, "user_id bigint, primary_genre string, n_rows bigint"
    )
    true_cluster = F.expr("if(user_id < 140, user_id % 7, 7)")
    cluster_sizes = (
        audiences.taste_clusters(counts).groupBy(true_cluster, "cluster_id").count()
    )
    assert sorted(row[1:] for row in cluster_sizes.collect()) == [
        (cluster, 20) for cluster in range(8)
    ]


def test_cold_start_learns_from_rarest_of_many_features(spark):
    movies = [(item, "Movie", f"genre {item % 600}") for item in range(4200)]
    movies += [(item, "Movie", "Gem") for item in range(-6, 0)]
    ratings = [
        (user, item, 3.0 + 2 * (item < 0), 0)
        for item, *_ in movies
        for user in range(9)
    ]
    catalogue = create_movies_df(
        spark, [*movies, (-10, "New", "Gem"), (-11, "New", "genre 5")]
    )
    scores = cold_start_movie_scores(create_ratings_df(spark, ratings), catalogue)
    predicted = dict(scores.select("item_id", "predicted_mean").collect())
    # Each of the six movies counts twice: through the genre and the primary genre features.
    weight = 2 * 6 * 9 / (9 + 4.6)
    assert predicted == pytest.approx(
        {-10: 3 + 2 * weight / (weight + 10), -11: 3}, abs=0.01
    )


def test_cold_start_learns_genres_and_decades_for_unseen_combinations(spark):
    rng = random.Random(1)
    genre_effects = {"Drama": 0.5, "Horror": -1.0, "Comedy": 0.0, "Nature": 0.5}
    movies, true_means = [], {}
    for item in range(600):
        genres, year = rng.sample(list(genre_effects), 2), rng.choice([1955, 2015])
        movies.append((item, f"Movie {item} ({year})", "|".join(genres)))
        true_means[item] = (
            3 + sum(genre_effects[genre] for genre in genres) + 0.5 * (year < 2000)
        )
    unrated = {
        item for item, _, genres in movies if genres == "Drama|Nature" or item < 30
    }
    rated = true_means.keys() - unrated
    ratings = [
        (user, item, true_means[item], 0) for item in rated for user in range(20)
    ]
    catalogue = create_movies_df(
        spark, [*movies, (-1, None, None), (-2, "New (2999)", "|Unheard Of")]
    )
    scores = cold_start_movie_scores(create_ratings_df(spark, ratings), catalogue)
    predicted = dict(scores.select("item_id", "predicted_mean").collect())
    assert set(predicted) == unrated | {-1, -2}
    assert max(abs(predicted[item] - true_means[item]) for item in unrated) < 0.15
    assert 2.5 < predicted[-1] < 4 and 2.5 < predicted[-2] < 4


def test_cold_start_beats_global_mean_on_held_out_movies(larger_sample):
    is_held_out = F.pmod(F.xxhash64("item_id"), F.lit(3)) == 0
    train = larger_sample.train.where(~is_held_out)
    means = larger_sample.train.groupBy("item_id").agg(
        F.avg("rating").alias("mean"), F.count("*")
    )
    scores = cold_start_movie_scores(train, larger_sample.movies)
    pdf = pd.merge(scores.toPandas(), means.where(F.count("*") >= 5).toPandas())
    rmse = root_mean_square(pdf["mean"] - pdf.predicted_mean)
    assert rmse < 0.97 * root_mean_square(pdf["mean"] - pdf["mean"].mean())
