"""Basic relational queries used in reports: select, filter, sort, union and count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.functions import numeric
from ratinglab.functions.scale import MAX_RATING
from ratinglab.operators import relational
from ratinglab.operators.features import add_features
from ratinglab.operators.movies import aggregate_movie_totals
from ratinglab.operators.users import aggregate_user_totals
from ratinglab.queries import sql
from ratinglab.sources.tables import RATING_COLUMNS, TableStore


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating range, selecting columns by name or position and aliasing them."""
    columns = {
        "user_id": 1,
        "harshest": "lowest",
        "kindest": "highest",
        "ratings_given": 2,
    }
    return relational.select_columns(
        aggregate_user_totals(TableStore(spark, data_dir).train), columns
    )


SELECT_COLUMNS_SQL = f"""
    SELECT user_id, min(rating) AS harshest, max(rating) AS kindest, count(*) AS ratings_given
    FROM {sql.VALID_RATINGS} GROUP BY user_id
"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with more than ten maximum ratings, filtering before and after aggregation."""
    top_ratings = TableStore(spark, data_dir).train.where(F.col("rating") == MAX_RATING)
    counts = top_ratings.groupBy("item_id").agg(F.count("*").alias("n_top_ratings"))
    return counts.where(F.col("n_top_ratings") > 10)


FILTER_ROWS_SQL = f"""
    SELECT item_id, count(*) AS n_top_ratings FROM {sql.VALID_RATINGS}
    WHERE rating = 5 GROUP BY item_id HAVING count(*) > 10
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort rated movies by release year (nulls last), then by rating count, both descending."""
    tables = TableStore(spark, data_dir)
    movie_totals = aggregate_movie_totals(tables.train, tables.movies)
    rated_movies = movie_totals.select("item_id", "title", "release_year", "n_ratings")
    return relational.sort_rows(rated_movies, "-release_year", "-n_ratings", "item_id")


SORT_ROWS_SQL = f"""
    SELECT item_id, title, release_year, count(*) AS n_ratings FROM {sql.TRAIN} GROUP BY ALL
    ORDER BY release_year DESC NULLS LAST, n_ratings DESC, item_id
"""


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical ratings with the deduplicated rating feed events."""
    tables = TableStore(spark, data_dir)
    events = tables.rating_feed.select("event_id", *RATING_COLUMNS).distinct()
    return relational.append_rows(tables.ratings, events.drop("event_id"))


APPEND_ROWS_SQL = f"""
    SELECT {sql.RATING_FIELDS} FROM ratings
    UNION ALL SELECT {sql.RATING_FIELDS} FROM (SELECT DISTINCT * FROM rating_feed)
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct user-movie pair with its row count."""
    return relational.distinct_rows(
        TableStore(spark, data_dir).ratings, ["user_id", "item_id"]
    )


DISTINCT_ROWS_SQL = (
    "SELECT user_id, item_id, count(*) AS n_copies FROM ratings GROUP BY ALL"
)


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by primary genre and rating value."""
    tables = TableStore(spark, data_dir)
    ratings = add_features(tables.train, tables.movies, ["primary_genre"])
    counts = relational.distinct_rows(ratings, ["primary_genre", "rating"])
    return counts.withColumnRenamed("n_copies", "n_ratings")


PAIR_COUNTS_SQL = f"""
    SELECT primary_genre, rating, count(*) AS n_ratings FROM {sql.TRAIN} GROUP BY ALL
"""


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary genre's yearly mean and percent change from its previous rated year."""
    tables = TableStore(spark, data_dir)
    keys = ["primary_genre", "rating_year"]
    ratings = add_features(tables.train, tables.movies, keys)
    yearly_means = ratings.groupBy(*keys).agg(F.avg("rating").alias("mean_rating"))
    prev_mean = F.lag("mean_rating").over(
        Window.partitionBy("primary_genre").orderBy("rating_year")
    )
    return yearly_means.withColumn(
        "pct_change", numeric.percent_change("mean_rating", prev_mean)
    )


PERCENT_CHANGE_SQL = f"""
    SELECT primary_genre, rating_year, avg(rating) AS mean_rating,
           (mean_rating / lag(mean_rating) OVER history - 1) * 100 AS pct_change
    FROM {sql.TRAIN} GROUP BY primary_genre, rating_year
    WINDOW history AS (PARTITION BY primary_genre ORDER BY rating_year)
"""


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each movie's mean rating to whole stars using half-even rounding."""
    stars = numeric.round_half_even("mean_rating").alias("stars")
    return aggregate_movie_totals(TableStore(spark, data_dir).train).select(
        "item_id", "mean_rating", stars
    )


ROUND_VALUES_SQL = f"""
    SELECT item_id, avg(rating) AS mean_rating, round_even(avg(rating), 0) AS stars
    FROM {sql.VALID_RATINGS} GROUP BY item_id
"""
