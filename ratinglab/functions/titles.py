"""Features derived from a movie's title and genre list."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratinglab.functions.columns import ColumnOrName, as_column

# Catalogue format: the genre delimiter and the pattern of the release year in a title.
GENRE_SEPARATOR = "|"
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def release_year(title: ColumnOrName = "title") -> Column:
    """Extract the first parenthesized four-digit (ASCII) year, or null if the title has none."""
    return F.nullif(F.regexp_extract(title, RELEASE_YEAR_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def is_multi_genre(genres: ColumnOrName = "genres") -> Column:
    """Check whether the genre list contains a separator."""
    return as_column(genres).contains(GENRE_SEPARATOR)


def primary_genre(genres: ColumnOrName = "genres") -> Column:
    """Return the first genre verbatim, or null if the list starts with a separator."""
    genres = as_column(genres)
    first_genre = F.substring_index(genres, GENRE_SEPARATOR, 1)
    return F.when(~genres.startswith(GENRE_SEPARATOR), first_genre)


def genre_names(genres: ColumnOrName = "genres") -> Column:
    """Split a genre list into an array of distinct, trimmed, lowercase names; empty for null."""
    normalized = F.lower(F.trim(F.coalesce(genres, F.lit(""))))
    return F.array_except(
        F.split(normalized, f" *[{GENRE_SEPARATOR}] *"), F.array(F.lit(""))
    )


def title_key(title: ColumnOrName = "title") -> Column:
    """Normalize a title by trimming spaces and lowercasing ASCII letters; null if left empty."""
    return F.nullif(
        F.translate(F.trim(title), ascii_uppercase, ascii_lowercase), F.lit("")
    )
