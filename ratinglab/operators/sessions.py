"""Sessionization of each user's ratings.

Time is bucketed into fixed periods as long as the session gap, so a user's ratings in one period
always share a session. Ratings are therefore pre-aggregated into partial sessions, and only those
are sorted. Their number per user is bounded by the time range (48 a day for the default gap),
regardless of how many ratings the user has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.times import period_number
from ratinglab.operators.joins import lookup
from ratinglab.sources.scratch import materialize

SESSION_GAP_S = 1800


def rating_sessions(ratings: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return one row per session: a user's consecutive ratings at most ``gap_s`` seconds apart."""
    partials = materialize(
        assign_session_numbers(build_partial_sessions(ratings, gap_s), gap_s)
    )
    events = ratings.select(
        "user_id", "item_id", period_number("epoch_s", gap_s).alias("period")
    )
    movie_counts = (
        lookup(
            events,
            partials.select("user_id", "period", "session_no"),
            ["user_id", "period"],
        )
        .groupBy("user_id", "session_no")
        .agg(F.count_distinct("item_id").alias("n_items"))
    )
    sessions = merge_partial_sessions(partials).join(
        movie_counts, ["user_id", "session_no"]
    )
    mean_rating = (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")
    return sessions.select(
        "user_id", "session_no", "start_s", "end_s", "n_ratings", "n_items", mean_rating
    )


def build_partial_sessions(ratings: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Aggregate ``start_s``, ``end_s``, ``n_ratings`` and ``rating_sum`` by user and ``period``."""
    return ratings.groupBy(
        "user_id", period_number("epoch_s", gap_s).alias("period")
    ).agg(
        F.min("epoch_s").alias("start_s"),
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )


def assign_session_numbers(
    partials: DataFrame,
    gap_s: int = SESSION_GAP_S,
    group_cols: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Add ``session_no`` to partial sessions, which may overlap when ratings arrive late."""
    window = Window.partitionBy(*group_cols).orderBy("start_s", "end_s")
    prev_max_end = F.max("end_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("start_s") - prev_max_end > gap_s, F.lit(True))
    return (
        partials.withColumn("opens_session", is_new_session)
        .withColumn("session_no", F.count_if("opens_session").over(window))
        .drop("opens_session")
    )


def merge_partial_sessions(
    partials: DataFrame, group_cols: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate partial sessions into full sessions by ``group_cols`` and ``session_no``."""
    return partials.groupBy(*group_cols, "session_no").agg(
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    )
