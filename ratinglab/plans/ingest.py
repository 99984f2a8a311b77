"""Ingest delivered text files into typed tables and update those tables incrementally."""

from collections.abc import Iterable, Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.scale import is_valid_row
from ratinglab.operators.features import add_features
from ratinglab.operators.merges import deduplicate_movie_lines, merge_catalogue
from ratinglab.sources.keyed import UpsertTable
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import (
    MOVIE_LINE_SCHEMA,
    MOVIE_SCHEMA,
    RATING_COLUMNS,
    RATING_SCHEMA,
    create_small_table,
    write_table,
)
from ratinglab.sources.text import (
    Paths,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    read_ratings,
)
from ratinglab.sources.versioned import STARTING_VERSION, VersionStore


def read_catalogue(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read catalogue files and deduplicate by movie, with later lines taking precedence."""
    return deduplicate_movie_lines(
        parse_movie_lines(read_lines(spark, paths)), "line_order"
    )


def ingest_rating_files(
    spark: SparkSession, rating_paths: Paths, movie_paths: Paths, folder: str
) -> DataFrame:
    """Write one typed row per rating line, with title and genres, to the ``ratings`` table."""
    movies = materialize(read_catalogue(spark, movie_paths))
    enriched = add_features(
        read_ratings(spark, rating_paths), movies, ["title", "genres"]
    )
    return write_table(enriched, folder, "ratings")


def validate_rating_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Split lines into valid, typed ``ratings`` and a ``quarantine`` with rejection reasons."""
    parsed = parse_rating_lines(lines)
    return {
        "ratings": parsed.where(F.isnull("reason")).select(*RATING_COLUMNS),
        "quarantine": parsed.where(F.isnotnull("reason")).select(
            *lines.columns, "reason"
        ),
    }


class RatingHistory:
    """Append-only table of valid ratings and their source files, with exactly-once file loading.

    Each run commits its file names and ratings atomically, so an interrupted job cannot persist
    one without the other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = VersionStore(spark, f"{folder}/rating_history")

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize from the valid rows of an existing table. Subsequent calls are no-ops."""
        valid = ratings.where(is_valid_row()).withColumn(
            "file_name", F.lit(None).cast("string")
        )
        self._commit(valid, [], STARTING_VERSION)

    def append_files(self, paths_by_name: Mapping[str, str]) -> list[str]:
        """Append the files that have not been loaded yet and return their names."""
        new_files = self._file_table(paths_by_name).subtract(self.loaded_files())
        new_names = sorted(name for (name,) in new_files.collect())
        if new_names:
            lines = read_lines(self._spark, [paths_by_name[name] for name in new_names])
            self._commit(parse_rating_lines(lines).where(F.isnull("reason")), new_names)
        return new_names

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every loaded file, including files with no valid lines."""
        return self._loads.read("files", "file_name string", self._loads.newest_first())

    def read(self) -> DataFrame:
        """Return all ratings. ``file_name`` is null for rows from the initial load."""
        schema = f"{RATING_SCHEMA}, file_name string"
        return self._loads.read("ratings", schema, self._loads.newest_first())

    def summary(self) -> DataFrame:
        """Return control totals per source file for reconciliation with the upstream system."""
        return (
            self.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum("rating").alias("rating_sum"),
                F.min("epoch_s").alias("first_epoch_s"),
                F.max("epoch_s").alias("last_epoch_s"),
            )
        )

    def _commit(
        self, df: DataFrame, file_names: list[str], version: int | None = None
    ) -> None:
        ratings = df.select(*RATING_COLUMNS, "file_name")
        self._loads.commit(
            {"ratings": ratings, "files": self._file_table(file_names)}, version
        )

    def _file_table(self, file_names: Iterable[str]) -> DataFrame:
        return create_small_table(
            self._spark, [(name,) for name in file_names], "file_name string"
        )


class CurrentRatings:
    """Latest rating per user and movie. Ties prefer delivered rows, then the higher rating."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark,
            f"{folder}/current_ratings",
            f"{RATING_SCHEMA}, origin string",
            keys=["user_id", "item_id"],
            precedence=["epoch_s", "origin = 'delivery'", "rating"],
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize from the valid rows of an existing table. Subsequent calls are no-ops."""
        self._table.start_from(
            ratings.where(is_valid_row()).withColumn("origin", F.lit("stored"))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the valid rows of a delivery."""
        self._table.merge(
            updates.where(is_valid_row()).withColumn("origin", F.lit("delivery"))
        )

    def read(self) -> DataFrame:
        """Return the current ratings with their ``origin``: ``stored`` or ``delivery``."""
        return self._table.read()


class Catalogue:
    """Versioned movie catalogue. Each merge commits a full snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self._editions = VersionStore(spark, f"{folder}/catalogue")

    def start_from(self, movies: DataFrame) -> None:
        """Initialize from an existing catalogue. Subsequent calls are no-ops."""
        initial_snapshot = movies.withColumn("change", F.lit("inserted"))
        self._editions.commit({"movies": initial_snapshot}, STARTING_VERSION)

    def merge(self, lines: DataFrame) -> None:
        """Upsert raw lines (``line_no``, ``line``), quarantining those without a valid id."""
        parsed = parse_movie_lines(lines)
        merged = merge_catalogue(
            self.read(), deduplicate_movie_lines(parsed, "line_no")
        )
        invalid_lines = parsed.where(F.isnull("item_id")).select("line_no", "line")
        self._editions.commit({"movies": merged, "quarantine": invalid_lines})

    def read(self) -> DataFrame:
        """Return the latest snapshot, with each movie's change type in ``change``."""
        latest_version = islice(self._editions.newest_first(), 1)
        return self._editions.read(
            "movies", f"{MOVIE_SCHEMA}, change string", latest_version
        )

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined by all merges so far."""
        merge_versions = self._editions.newest_first(after=STARTING_VERSION)
        return self._editions.read("quarantine", MOVIE_LINE_SCHEMA, merge_versions)
