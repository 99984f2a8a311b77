"""User activity and rating behaviour statistics.

The reports take the output of ``aggregate_user_totals`` or ``aggregate_user_year_totals``, so
several can share one scan of the ratings, and even the most active user is reduced to a few rows
before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_rows
from ratinglab.functions.numeric import round_half_even
from ratinglab.functions.scale import is_half_rating
from ratinglab.functions.times import is_am, rating_year
from ratinglab.operators.joins import lookup
from ratinglab.operators.ordering import with_global_row_number
from ratinglab.sources.scratch import materialize

# A year counts as 360 days, and averaging more than six ratings a day is implausible.
DAYS_PER_YEAR = 360
MAX_DAILY_RATE = 6


def aggregate_user_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ``n_ratings`` and the ``lowest`` and ``highest`` rating per user."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )


def aggregate_user_year_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate user totals per ``rating_year``, adding ``rating_sum``, ``n_half`` and ``n_am``."""
    return ratings.groupBy("user_id", rating_year().alias("rating_year")).agg(
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.count_if(is_half_rating()).alias("n_half"),
        F.count_if(is_am()).alias("n_am"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )


def roll_up_user_totals(user_years: DataFrame) -> DataFrame:
    """Roll up user-year totals into user totals without rescanning the ratings."""
    return user_years.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def ratings_per_user(user_totals: DataFrame) -> DataFrame:
    """Return each user's rating count and overall ``position``, most active first."""
    return with_global_row_number(
        user_totals.select("user_id", "n_ratings"), [F.desc("n_ratings"), "user_id"]
    )


def summarize_activity(user_totals: DataFrame) -> DataFrame:
    """Return the min, exact quartiles, mean and max of ratings per user, rounded to integers.

    Quartiles are computed from a histogram of counts, which has at most sqrt(2N) rows for N ratings.
    """
    histogram = user_totals.groupBy("n_ratings").agg(F.count("*").alias("n_users"))
    summary = histogram.agg(
        F.percentile("n_ratings", [0.0, 0.25, 0.5, 0.75, 1.0], F.col("n_users")).alias(
            "quantiles"
        ),
        (F.sum(F.col("n_ratings") * F.col("n_users")) / F.sum("n_users")).alias("mean"),
    )
    quantiles = F.col("quantiles")
    statistics = {
        "min": quantiles[0],
        "q1": quantiles[1],
        "median": quantiles[2],
        "mean": F.col("mean"),
        "q3": quantiles[3],
        "max": quantiles[4],
    }
    rows = [
        {"statistic": name, "value": round_half_even(value).cast("bigint")}
        for name, value in statistics.items()
    ]
    return summary.select(explode_rows(*rows))


def find_constant_raters(user_totals: DataFrame) -> DataFrame:
    """Return users whose ratings all have the same value, with the total number of such users."""
    constant_raters = materialize(
        user_totals.where(_is_constant_rater()).select(
            "user_id", F.col("lowest").alias("rating"), "n_ratings"
        )
    )
    return constant_raters.withColumn(
        "n_constant_users", constant_raters.agg(F.count("*")).scalar()
    )


def user_year_activity(
    user_years: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Return the mean rating and ratings per day for each user and active year."""
    return user_years.select(
        "user_id",
        "rating_year",
        "n_ratings",
        _mean_rating(),
        _daily_rate(days_per_year),
    )


def find_heavy_raters(
    user_years: DataFrame,
    max_daily_rate: float = MAX_DAILY_RATE,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Return the user-years above ``max_daily_rate`` ratings a day, ranked most active first."""
    heavy_user_years = _filter_heavy_user_years(
        user_years, max_daily_rate, days_per_year
    )
    return with_global_row_number(
        heavy_user_years, [F.desc("n_ratings"), "user_id", "rating_year"]
    )


def activity_pair_counts(
    user_years: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Count user-years per daily rate and mean rating, grouping by the exact count and sum."""
    pair_counts = user_years.groupBy("n_ratings", "rating_sum").agg(
        F.count("*").alias("n_user_years")
    )
    return pair_counts.select(
        "n_ratings",
        "rating_sum",
        _daily_rate(days_per_year),
        _mean_rating(),
        "n_user_years",
    )


def rating_habits_by_year(user_years: DataFrame) -> DataFrame:
    """Return yearly rating and user counts, mean rating, and half-star and before-noon shares."""
    n_ratings = F.sum("n_ratings")
    return user_years.groupBy("rating_year").agg(
        n_ratings.alias("n_ratings"),
        F.count("*").alias("n_users"),
        (F.sum("rating_sum") / n_ratings).alias("mean_rating"),
        (F.sum("n_half") / n_ratings).alias("half_share"),
        (F.sum("n_am") / n_ratings).alias("am_share"),
    )


def get_heavy_rater_ids(ratings: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every user who exceeded ``MAX_DAILY_RATE`` in any year."""
    heavy_user_years = _filter_heavy_user_years(
        aggregate_user_year_totals(ratings), MAX_DAILY_RATE, DAYS_PER_YEAR
    )
    return heavy_user_years.select("user_id").distinct()


def exclude_heavy_raters(ratings: DataFrame) -> DataFrame:
    """Filter out all ratings by heavy raters, which bounds the number of rows per user."""
    return lookup(
        ratings, materialize(get_heavy_rater_ids(ratings)), "user_id", "left_anti"
    )


def get_unreliable_rater_ids(ratings: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every heavy or constant rater."""
    constant_rater_ids = (
        aggregate_user_totals(ratings).where(_is_constant_rater()).select("user_id")
    )
    return get_heavy_rater_ids(ratings).union(constant_rater_ids).distinct()


def _filter_heavy_user_years(
    user_years: DataFrame, max_daily_rate: float, days_per_year: int
) -> DataFrame:
    rates = user_years.select(
        "user_id", "rating_year", "n_ratings", _daily_rate(days_per_year)
    )
    return rates.where(F.col("daily_rate") > max_daily_rate)


def _is_constant_rater() -> Column:
    return F.col("lowest") == F.col("highest")


def _mean_rating() -> Column:
    return (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")


def _daily_rate(days_per_year: int) -> Column:
    return (F.col("n_ratings") / days_per_year).alias("daily_rate")
