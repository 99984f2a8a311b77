"""Cold-start prediction of mean ratings for unrated movies."""

from math import sqrt

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.numeric import DEFAULT_LAMBDA
from ratinglab.functions.scale import clamp
from ratinglab.functions.titles import genre_names
from ratinglab.operators.features import build_movie_features
from ratinglab.operators.movies import aggregate_movie_totals
from ratinglab.sources.scratch import materialize

_MAX_FEATURES = 2**31 - 1


def cold_start_movie_scores(
    ratings: DataFrame, movies: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return each unrated movie with a ``predicted_mean`` learned from the rated movies.

    Fits a ridge regression of mean rating on each genre, the first genre and the release decade.
    A movie's sample weight grows with its rating count and saturates at 1, so neither rarely rated
    nor very popular movies dominate. Predictions are null if there are no ratings.
    """
    movie_features = build_movie_features(movies, ["title", "genres", "release_year"])
    totals = aggregate_movie_totals(ratings).select(
        "item_id", "n_ratings", "mean_rating"
    )
    weight = F.col("n_ratings") / (F.col("n_ratings") + DEFAULT_LAMBDA)
    examples = movie_features.join(totals, "item_id", "left")
    examples = materialize(
        examples.withColumns({"traits": _movie_features(), "weight": weight})
    )
    rated = examples.where("weight IS NOT NULL")
    unrated = examples.where("weight IS NULL")
    total_weight, mean, mean_square = rated.selectExpr(
        "sum(weight)",
        *(f"sum(weight * pow(mean_rating, {n})) / sum(weight)" for n in (1, 2)),
    ).first()
    if total_weight is None:
        predicted = unrated.withColumn("prediction", F.lit(None).cast("double"))
    else:
        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES
        )
        encode = encoder.fit(rated).transform
        # MLlib averages the loss and divides the penalty by the label standard deviation.
        label_std = sqrt(max(mean_square - mean**2, 0))
        regression = LinearRegression(
            labelCol="mean_rating",
            weightCol="weight",
            regParam=penalty * label_std / total_weight,
            standardization=False,
            solver="l-bfgs",
        )
        predicted = regression.fit(encode(rated)).transform(encode(unrated))
    return predicted.select(
        *movie_features.columns, clamp("prediction").alias("predicted_mean")
    )


def _movie_features() -> Column:
    genres = genre_names()
    first_genre = F.concat(F.lit("first:"), F.get(genres, 0))
    decade = F.concat_ws(":", F.lit("decade"), F.expr("release_year DIV 10"))
    return F.array_compact(F.concat(genres, F.array(first_genre, decade)))
