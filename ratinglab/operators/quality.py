"""Data quality checks on the raw ratings table, including its invalid and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.scale import is_on_scale
from ratinglab.functions.times import rating_year
from ratinglab.operators.features import build_movie_features
from ratinglab.operators.joins import lookup
from ratinglab.operators.relational import append_rows, distinct_rows
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import RATING_COLUMNS

COLUMN_DESCRIPTIONS = {
    "item_id": "Number of the rated movie",
    "rating": "Score given, meant to be 0.5 to 5 in half steps",
    "user_id": "Number of the account that gave the score",
    "title": "Catalogue title, usually ending in the release year",
    "genres": "Catalogue genres, joined by vertical bars",
    "epoch_s": "When the score was given, in Unix seconds",
}


def audit_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``check_name`` for null, invalid, unmatched and duplicate values."""
    catalogue = build_movie_features(movies, ["release_year"]).withColumn(
        "is_listed", F.lit(True)
    )
    has_rating = F.isnotnull("rating") & ~F.isnan("rating")
    row_checks = {
        "all": F.lit(True),
        "null_user": F.isnull("user_id"),
        "null_item": F.isnull("item_id"),
        "null_time": F.isnull("epoch_s"),
        "null_rating": ~has_rating,
        "off_scale": has_rating & ~is_on_scale(),
        "unlisted_movie": F.isnotnull("item_id") & F.isnull("is_listed"),
        "before_release": rating_year() < F.col("release_year"),
    }
    check_counts = lookup(ratings, catalogue, "item_id").agg(
        *(F.count_if(check).alias(name) for name, check in row_checks.items())
    )

    pair_counts = (
        distinct_rows(ratings, RATING_COLUMNS)
        .groupBy("user_id", "item_id")
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct"))
    )
    duplicate_checks = {
        "repeated_row": F.col("n_rows") - F.col("n_distinct"),
        "repeated_pair": F.when(
            F.isnotnull("user_id") & F.isnotnull("item_id"), F.col("n_rows") - 1
        ),
    }
    duplicate_counts = pair_counts.agg(
        *(
            F.coalesce(F.sum(n_duplicates), F.lit(0)).alias(name)
            for name, n_duplicates in duplicate_checks.items()
        )
    )
    return append_rows(
        *(
            counts.unpivot([], None, "check_name", "n_rows")
            for counts in (check_counts, duplicate_counts)
        )
    )


def table_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile each column of the joined ratings table: type, role, null and exact distinct counts.

    A single pass computes value counts for all four rating columns. Titles and genres are counted
    per rated movie, so their text is never joined onto individual ratings.
    """
    grouped = ratings.groupingSets([[name] for name in RATING_COLUMNS], *RATING_COLUMNS)
    grouping_col_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in RATING_COLUMNS)
    )
    all_value_counts = materialize(
        grouped.agg(grouping_col_name.alias("of"), F.count("*").alias("n_copies"))
    )

    def get_value_counts(name: str) -> DataFrame:
        return all_value_counts.where(F.col("of") == name).select(name, "n_copies")

    rated_movies = get_value_counts("item_id").join(movies, "item_id", "left")
    profiles = []
    for position, (name, description) in enumerate(
        COLUMN_DESCRIPTIONS.items(), start=1
    ):
        if name in RATING_COLUMNS:
            value_counts = get_value_counts(name)
        else:
            value_counts = rated_movies.groupBy(name).agg(
                F.sum("n_copies").alias("n_copies")
            )
        null_count = F.when(F.isnull(name), F.col("n_copies"))
        profiles.append(
            value_counts.select(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(dict(value_counts.dtypes)[name]).alias("data_type"),
                F.lit("target" if name == "rating" else "feature").alias("role"),
                F.lit(description).alias("description"),
                F.coalesce(F.sum("n_copies"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(null_count), F.lit(0)).alias("n_null"),
                F.count(name).alias("n_distinct"),
            )
        )
    return append_rows(*profiles)
