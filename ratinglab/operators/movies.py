"""Rating statistics by movie, title, genre and release year.

Most reports take the output of ``aggregate_movie_totals``. Ratings are aggregated per movie before
the catalogue is joined, so the join is one-to-one and several reports can reuse it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.numeric import (
    DEFAULT_LAMBDA,
    score_desc,
    percent_change,
    power_of_two_floor,
    shrunk_mean,
    squared,
)
from ratinglab.functions.times import month_start, rating_year
from ratinglab.functions.titles import title_key
from ratinglab.operators.features import build_movie_features
from ratinglab.operators.joins import lookup
from ratinglab.operators.ordering import top_k
from ratinglab.sources.scratch import materialize


def aggregate_movie_totals(
    ratings: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Compute count, sum, sum of squares and mean per movie, with optional catalogue features."""
    totals = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.sum(squared("rating")).alias("square_sum"),
        F.avg("rating").alias("mean_rating"),
    )
    return (
        totals
        if movies is None
        else totals.join(build_movie_features(movies), "item_id", "left")
    )


def item_popularity(totals: DataFrame) -> DataFrame:
    """Return each rated movie's primary genre, rating count and mean rating."""
    return totals.select("item_id", "primary_genre", "n_ratings", "mean_rating")


def dispersion_by_popularity(totals: DataFrame) -> DataFrame:
    """Compute mean and standard deviation of movie means per power-of-two rating count bucket."""
    return totals.groupBy(power_of_two_floor("n_ratings").alias("min_ratings")).agg(
        F.count("*").alias("n_items"),
        F.avg("mean_rating").alias("mean_of_means"),
        F.stddev_samp("mean_rating").alias("sd_of_means"),
    )


def genre_pair_counts(totals: DataFrame) -> DataFrame:
    """Count ratings and movies per full genre list and primary genre."""
    return totals.groupBy("genres", "primary_genre").agg(
        F.sum("n_ratings").alias("n_ratings"), F.count("*").alias("n_items")
    )


def release_year_stats(totals: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of ratings per release year."""
    sum_sq_deviations = F.sum("square_sum") - F.sum("rating_sum") * _pooled_mean()
    variance = F.try_divide(
        F.greatest(sum_sq_deviations, F.lit(0.0)), F.sum("n_ratings") - 1
    )
    return totals.groupBy("release_year").agg(
        F.sum("n_ratings").alias("n_ratings"),
        _pooled_mean().alias("mean_rating"),
        F.sqrt(variance).alias("sd_rating"),
    )


def distinct_counts(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row of exact distinct counts, including null. ``users`` has one row per user."""
    return totals.agg(
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
        users.agg(F.count("*")).scalar().alias("n_users"),
        F.count("*").alias("n_items"),
        F.count_distinct(F.struct("title")).alias("n_titles"),
        F.count_distinct(F.struct("genres")).alias("n_genre_strings"),
        F.count_distinct(F.struct("primary_genre")).alias("n_primary_genres"),
    )


def find_duplicate_titles(totals: DataFrame) -> DataFrame:
    """Return rated movies that share an exact title, with the ``n_ids`` count per title."""
    titled_movies = materialize(
        totals.where(F.isnotnull("title")).select("item_id", "title", "n_ratings")
    )
    duplicate_titles = (
        titled_movies.groupBy("title")
        .agg(F.count("*").alias("n_ids"))
        .where(F.col("n_ids") > 1)
    )
    return lookup(titled_movies, duplicate_titles, "title", "inner")


def top_movies_per_genre(
    totals: DataFrame, k: int = 10, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the top ``k`` movies per primary genre by shrunk mean, which damps small samples."""
    overall_mean = totals.agg(_pooled_mean()).scalar()
    scored = totals.where(F.isnotnull("primary_genre")).withColumn(
        "score", shrunk_mean("rating_sum", "n_ratings", overall_mean, lam)
    )
    top_movies = top_k(scored, ["primary_genre"], [score_desc("score"), "item_id"], k)
    return top_movies.select(
        "primary_genre", "position", "item_id", "title", "n_ratings", "score"
    )


def rating_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count and mean per primary genre and years between release and rating."""
    yearly_totals = ratings.groupBy("item_id", rating_year().alias("rating_year")).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    movies_with_year = build_movie_features(movies).where(F.isnotnull("release_year"))
    age = (F.col("rating_year") - F.col("release_year")).alias("age_years")
    return (
        yearly_totals.join(movies_with_year, "item_id")
        .groupBy("primary_genre", age)
        .agg(F.sum("n_ratings").alias("n_ratings"), _pooled_mean().alias("mean_rating"))
    )


def monthly_rating_change(ratings: DataFrame) -> DataFrame:
    """Compute each movie's monthly rating count and percent change from its prior rated month."""
    monthly_stats = ratings.groupBy("item_id", month_start().alias("rating_month")).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    window = Window.partitionBy("item_id").orderBy("rating_month")
    return monthly_stats.withColumns(
        {
            "previous_month": F.lag("rating_month").over(window),
            "pct_change": percent_change("n_ratings", F.lag("n_ratings").over(window)),
        }
    )


def build_canonical_id_mapping(movies: DataFrame) -> DataFrame:
    """Map each catalogue ``item_id`` to the lowest with the same trimmed, case-insensitive title."""
    title_keys = movies.select("item_id", title_key().alias("title_key"))
    canonical_ids = title_keys.groupBy("title_key").agg(
        F.min("item_id").alias("canonical_id")
    )
    return lookup(title_keys, canonical_ids, "title_key").select(
        "item_id", _canonical_or_own_id()
    )


def with_canonical_ids(ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``canonical_id`` to each rating, falling back to ``item_id`` for unmapped movies."""
    return lookup(ratings, mapping, "item_id").withColumn(
        "canonical_id", _canonical_or_own_id()
    )


def _pooled_mean() -> Column:
    return F.sum("rating_sum") / F.sum("n_ratings")


def _canonical_or_own_id() -> Column:
    return F.coalesce("canonical_id", "item_id").alias("canonical_id")
