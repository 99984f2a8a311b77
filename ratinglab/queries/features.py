"""Catalogue, calendar and rating features, derived together or singly with their source columns."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import history
from ratinglab.operators.features import (
    add_features,
    add_row_features,
    build_movie_features,
)
from ratinglab.queries import sql
from ratinglab.sources.scratch import new_scratch_path, scratch_scope
from ratinglab.sources.tables import TableStore, write_table

_RATED_AT = f"timezone('UTC', {sql.UTC_TIME}) AS rated_at"
_RATING_YEAR = f"{sql.RATING_YEAR} AS rating_year"
_AGE_YEARS = f"{sql.RATING_YEAR} - release_year AS age_years"
_IS_MULTI_GENRE = "contains(genres, '|') AS is_multi_genre"
_IS_HALF_RATING = (
    "CASE WHEN isfinite(rating) THEN rating <> floor(rating) END AS is_half_rating"
)
_IS_AM = f"hour({sql.UTC_TIME}) < 12 AS is_am"
_RATING_MONTH = (
    f"timezone('UTC', date_trunc('month', {sql.UTC_TIME})::TIMESTAMP) AS rating_month"
)
_DAY_OF_YEAR = f"dayofyear({sql.UTC_TIME})::INTEGER AS day_of_year"


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title and genres to each rating. Both are null if the movie is not in the catalogue."""
    tables = TableStore(spark, data_dir)
    return add_features(tables.ratings, tables.movies, ["title", "genres"])


ENRICH_RATINGS_SQL = (
    f"SELECT {sql.RATING_FIELDS}, title, genres FROM {sql.with_movies('ratings')}"
)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres and the ten time, genre and rating features to each rating."""
    tables = TableStore(spark, data_dir)
    return add_features(tables.ratings, tables.movies)


DERIVE_FEATURES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, title, genres, release_year, {_RATED_AT}, {_RATING_YEAR},
           {_AGE_YEARS}, {_IS_MULTI_GENRE}, primary_genre, {_IS_HALF_RATING}, {_IS_AM},
           {_RATING_MONTH}, {_DAY_OF_YEAR}
    FROM {sql.with_movies("ratings")}
"""


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and the release year parsed from it, if any."""
    return build_movie_features(
        TableStore(spark, data_dir).movies, ["title", "release_year"]
    )


RELEASE_YEAR_SQL = (
    f"SELECT item_id, title, {sql.RELEASE_YEAR} AS release_year FROM movies"
)


def is_multi_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre list and whether it contains more than one genre."""
    return build_movie_features(
        TableStore(spark, data_dir).movies, ["genres", "is_multi_genre"]
    )


IS_MULTI_GENRE_SQL = f"SELECT item_id, genres, {_IS_MULTI_GENRE} FROM movies"


def primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genre list and its first genre."""
    return build_movie_features(
        TableStore(spark, data_dir).movies, ["genres", "primary_genre"]
    )


PRIMARY_GENRE_SQL = (
    f"SELECT item_id, genres, {sql.PRIMARY_GENRE} AS primary_genre FROM movies"
)


def rated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's epoch seconds as a timestamp column."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["rated_at"])


RATED_AT_SQL = f"SELECT *, {_RATED_AT} FROM ratings"


def rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC year of each rating."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["rating_year"])


RATING_YEAR_SQL = f"SELECT *, {_RATING_YEAR} FROM ratings"


def rating_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each rating's timestamp truncated to the start of its UTC month."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["rating_month"])


RATING_MONTH_SQL = f"SELECT *, {_RATING_MONTH} FROM ratings"


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC day of year of each rating."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["day_of_year"])


DAY_OF_YEAR_SQL = f"SELECT *, {_DAY_OF_YEAR} FROM ratings"


def is_am(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ratings given before noon UTC."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["is_am"])


IS_AM_SQL = f"SELECT *, {_IS_AM} FROM ratings"


def is_half_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ratings that have a fractional part."""
    return add_row_features(TableStore(spark, data_dir).ratings, ["is_half_rating"])


IS_HALF_RATING_SQL = f"SELECT *, {_IS_HALF_RATING} FROM ratings"


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's age in years at the time of each rating."""
    tables = TableStore(spark, data_dir)
    return add_features(tables.ratings, tables.movies, ["age_years"])


AGE_YEARS_SQL = (
    f"SELECT {sql.RATING_FIELDS}, {_AGE_YEARS} FROM {sql.with_movies('ratings')}"
)


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a training table with user and movie features computed only from earlier ratings."""
    ratings = TableStore(spark, data_dir).train
    folder = output or new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(
            history.point_in_time_features(ratings), folder, "training_features"
        )


_PAST = "ORDER BY epoch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
POINT_IN_TIME_FEATURES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, count(*) OVER own AS user_n, avg(rating) OVER own AS user_mean,
           count(*) OVER movie AS item_n, avg(rating) OVER movie AS item_mean,
           avg(rating) OVER ({_PAST}) AS overall_mean, epoch_s - max(epoch_s) OVER own AS user_gap_s
    FROM {sql.VALID_RATINGS}
    WINDOW own AS (PARTITION BY user_id {_PAST}), movie AS (PARTITION BY item_id {_PAST})
"""
