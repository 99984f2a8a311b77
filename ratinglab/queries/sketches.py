"""Approximate queries with bounded error, for tables too large to count exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import sketches, user_similarity
from ratinglab.operators.users import aggregate_user_year_totals
from ratinglab.sources.tables import TableStore


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per primary genre and year, and across all years."""
    tables = TableStore(spark, data_dir)
    return sketches.approx_distinct_raters(tables.train, tables.movies)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of ratings per user for each year."""
    return sketches.approx_activity_quantiles(
        aggregate_user_year_totals(TableStore(spark, data_dir).train)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and movies that each account for at least 0.2% of all ratings."""
    return sketches.approx_frequent_keys(TableStore(spark, data_dir).train)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated largely the same movies, such as duplicate accounts."""
    return user_similarity.approx_similar_users(TableStore(spark, data_dir).train)
