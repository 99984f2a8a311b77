"""Build and publish the exploration report: twelve tables on users, movies, genres and years."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.scale import is_valid_row
from ratinglab.operators import movies as movie_reports
from ratinglab.operators import trends
from ratinglab.operators import users as user_reports
from ratinglab.operators.quality import table_profile
from ratinglab.operators.relational import append_rows
from ratinglab.session import run_concurrently
from ratinglab.sources.scratch import materialize, scratch_scope
from ratinglab.sources.tables import write_tables


def build_exploration_report(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Return the report tables by name. The profile covers all rows, the others only valid rows.

    The ratings are scanned three times: once for the profile and once for each of two materialized
    aggregates (by movie, and by user and year), from which all other tables are derived.
    """
    valid_ratings = ratings.where(is_valid_row())
    profile, movie_totals, user_year_totals = run_concurrently(
        ratings.sparkSession,
        partial(table_profile, ratings, movies),
        partial(
            materialize, movie_reports.aggregate_movie_totals(valid_ratings, movies)
        ),
        partial(materialize, user_reports.aggregate_user_year_totals(valid_ratings)),
    )
    user_totals = user_reports.roll_up_user_totals(user_year_totals)
    return {
        "table_profile": profile,
        "genre_pair_counts": movie_reports.genre_pair_counts(movie_totals),
        "item_popularity": movie_reports.item_popularity(movie_totals),
        "popularity_trend": trends.fit_popularity_trend(movie_totals),
        "activity_summary": user_reports.summarize_activity(user_totals),
        "heavy_raters": user_reports.find_heavy_raters(user_year_totals),
        "user_year_activity": user_reports.user_year_activity(user_year_totals),
        "constant_raters": user_reports.find_constant_raters(user_totals),
        "distinct_counts": movie_reports.distinct_counts(movie_totals, user_totals),
        "duplicate_titles": movie_reports.find_duplicate_titles(movie_totals),
        "release_year_stats": movie_reports.release_year_stats(movie_totals),
        "smoothed_year_trend": trends.fit_loess_year_trend(movie_totals),
    }


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write each table to its own folder; return ``table_name`` and the ``n_rows`` read back."""
    row_counts = [
        written_df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, written_df in write_tables(tables, folder, file_format).items()
    ]
    return append_rows(*row_counts)


def publish_exploration_report(
    ratings: DataFrame, movies: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Build and publish the report, overwriting any previous one."""
    with scratch_scope(ratings.sparkSession):
        return publish_tables(
            build_exploration_report(ratings, movies), folder, file_format
        )
