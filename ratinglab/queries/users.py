"""Queries on user activity and rating behavior, computed from valid ratings only."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.operators import sessions, users
from ratinglab.queries import sql
from ratinglab.sources.tables import TableStore


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings and rank all users by that count."""
    return users.ratings_per_user(
        users.aggregate_user_totals(TableStore(spark, data_dir).train)
    )


RATINGS_PER_USER_SQL = f"""
    SELECT user_id, count(*) AS n_ratings,
           row_number() OVER (ORDER BY count(*) DESC, user_id) AS position
    FROM {sql.VALID_RATINGS} GROUP BY user_id
"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, quartiles, mean and maximum of the number of ratings per user."""
    return users.summarize_activity(
        users.aggregate_user_totals(TableStore(spark, data_dir).train)
    )


ACTIVITY_SUMMARY_SQL = f"""
    SELECT statistic, round_even(exact, 0)::BIGINT AS value FROM (
        SELECT unnest(['min', 'q1', 'median', 'mean', 'q3', 'max']) AS statistic,
               unnest([min(n), quantile_cont(n, 0.25), quantile_cont(n, 0.5), avg(n),
                       quantile_cont(n, 0.75), max(n)]) AS exact
        FROM (SELECT count(*)::DOUBLE AS n FROM {sql.VALID_RATINGS} GROUP BY user_id))
"""


def constant_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who give every movie the same rating."""
    return users.find_constant_raters(
        users.aggregate_user_totals(TableStore(spark, data_dir).train)
    )


CONSTANT_RATERS_SQL = f"""
    SELECT user_id, min(rating) AS rating, count(*) AS n_ratings,
           count(*) OVER () AS n_constant_users
    FROM {sql.VALID_RATINGS} GROUP BY user_id HAVING count(DISTINCT rating) = 1
"""


def user_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating and ratings per day for every year they were active."""
    return users.user_year_activity(
        users.aggregate_user_year_totals(TableStore(spark, data_dir).train)
    )


USER_YEAR_ACTIVITY_SQL = f"""
    SELECT user_id, rating_year, count(*) AS n_ratings, avg(rating) AS mean_rating,
           count(*) / 360 AS daily_rate
    FROM {sql.VALID_RATINGS} GROUP BY ALL
"""


def heavy_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with implausibly high activity in a year: over six ratings a day on average."""
    return users.find_heavy_raters(
        users.aggregate_user_year_totals(TableStore(spark, data_dir).train)
    )


HEAVY_RATERS_SQL = f"""
    SELECT user_id, rating_year, n_ratings, daily_rate,
           row_number() OVER (ORDER BY n_ratings DESC, user_id, rating_year) AS position
    FROM ({USER_YEAR_ACTIVITY_SQL}) WHERE n_ratings > 2160
"""


def activity_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-years for each combination of daily rate and mean rating."""
    return users.activity_pair_counts(
        users.aggregate_user_year_totals(TableStore(spark, data_dir).train)
    )


ACTIVITY_PAIR_COUNTS_SQL = f"""
    SELECT n_ratings, rating_sum, n_ratings / 360 AS daily_rate,
           rating_sum / n_ratings AS mean_rating, count(*) AS n_user_years
    FROM (
        SELECT count(*) AS n_ratings, sum(rating) AS rating_sum
        FROM {sql.VALID_RATINGS} GROUP BY user_id, rating_year)
    GROUP BY ALL
"""


def rating_habits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly rating and user counts, mean rating, and half-star and morning shares."""
    return users.rating_habits_by_year(
        users.aggregate_user_year_totals(TableStore(spark, data_dir).train)
    )


RATING_HABITS_BY_YEAR_SQL = f"""
    SELECT rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, avg((rating <> floor(rating))::INTEGER) AS half_share,
           avg((hour({sql.UTC_TIME}) < 12)::INTEGER) AS am_share
    FROM {sql.VALID_RATINGS} GROUP BY rating_year
"""


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings to distinguish bulk backfills from day-to-day activity."""
    return sessions.rating_sessions(TableStore(spark, data_dir).train)


RATING_SESSIONS_SQL = f"""
    SELECT user_id, session_no, min(epoch_s) AS start_s, max(epoch_s) AS end_s,
           count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
    FROM {sql.with_sessions(sql.VALID_RATINGS)} GROUP BY ALL
"""
