"""Enrich ratings with catalogue, calendar and rating features."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions import scale, times, titles
from ratinglab.operators.joins import lookup

FEATURE_COLUMNS = (
    "title",
    "genres",
    "release_year",
    "rated_at",
    "rating_year",
    "age_years",
    "is_multi_genre",
    "primary_genre",
    "is_half_rating",
    "is_am",
    "rating_month",
    "day_of_year",
)

# Primary genres with too few movies to be worth modelling.
RARE_GENRES = ("(no genres listed)", "IMAX", "War")

MOVIE_FEATURES = {
    "title": lambda: F.col("title"),
    "genres": lambda: F.col("genres"),
    "release_year": titles.release_year,
    "is_multi_genre": titles.is_multi_genre,
    "primary_genre": titles.primary_genre,
}
_ROW_FEATURES = {
    "rated_at": times.rated_at,
    "rating_year": times.rating_year,
    "age_years": times.age_years,
    "is_half_rating": scale.is_half_rating,
    "is_am": times.is_am,
    "rating_month": times.rating_month,
    "day_of_year": times.day_of_year,
}


def add_features(
    ratings: DataFrame,
    movies: DataFrame | None,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Add the requested features to every row, including invalid rows.

    Movie features are null for movies missing from the catalogue. Existing feature columns are
    preserved, and the catalogue is joined only if needed.
    """
    missing = [name for name in features if name not in ratings.columns]
    catalogue = get_catalogue_lookups(ratings, movies, missing)
    enriched = add_row_features(lookup(ratings, catalogue, "item_id"), missing)
    return enriched.select(*ratings.columns, *missing)


def build_movie_features(
    movies: DataFrame, features: Collection[str] = tuple(MOVIE_FEATURES)
) -> DataFrame:
    """Select ``item_id`` and the requested features, parsing titles per movie, not per rating."""
    return movies.select(
        "item_id", *(MOVIE_FEATURES[name]().alias(name) for name in features)
    )


def get_catalogue_lookups(
    df: DataFrame, movies: DataFrame | None, features: Collection[str]
) -> list[DataFrame]:
    """Return the lookup tables (zero or one) to join on ``item_id`` for the missing features."""
    required = set(features) - set(df.columns)
    if "age_years" in required and "release_year" not in df.columns:
        required.add("release_year")
    movie_cols = [name for name in MOVIE_FEATURES if name in required]
    if not movie_cols:
        return []
    if movies is None:
        raise ValueError(f"a catalogue is needed for {', '.join(movie_cols)}")
    return [build_movie_features(movies, movie_cols)]


def add_row_features(df: DataFrame, features: Collection[str]) -> DataFrame:
    """Add the requested features that are missing and can be derived without a join."""
    missing = [
        name for name in features if name in _ROW_FEATURES and name not in df.columns
    ]
    return (
        df.withColumns({name: _ROW_FEATURES[name]() for name in missing})
        if missing
        else df
    )


def exclude_categories(
    ratings: DataFrame, movies: DataFrame, excluded: Collection[str] = RARE_GENRES
) -> DataFrame:
    """Keep the rows, valid or not, whose ``primary_genre`` is non-null and not in ``excluded``."""
    genre = F.col("primary_genre")
    allowed_movies = build_movie_features(movies, ["primary_genre"]).where(
        genre.isNotNull() & ~genre.isin(list(excluded))
    )
    return lookup(ratings, allowed_movies, "item_id", "inner")
