"""Queries that read, validate and merge delivered text files."""

from pyspark.sql import DataFrame, SparkSession

from ratinglab.functions import parsing
from ratinglab.plans import ingest
from ratinglab.queries import sql
from ratinglab.sources import text
from ratinglab.sources.replay import restore_movie_file, restore_rating_files
from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import RATING_COLUMNS, TableStore, write_tables


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw rating line into four string fields, to inspect the values as received."""
    lines = TableStore(spark, data_dir).rating_lines
    fields = parsing.split_fields("line", len(RATING_COLUMNS))
    return lines.select("line_no", *fields).toDF("line_no", *RATING_COLUMNS)


SPLIT_FIELDS_SQL = """
    SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS rating, f[4] AS epoch_s
    FROM (SELECT line_no, string_split(line, '::') AS f FROM rating_lines)
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four fields of each raw rating line to numbers. Malformed values become null."""
    lines = TableStore(spark, data_dir).rating_lines
    return text.parse_rating_lines(lines).select("line_no", *RATING_COLUMNS)


CAST_COLUMNS_SQL = f"SELECT line_no, {sql.RATING_FIELDS} FROM {sql.RATING_LINES}"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered rating files into four typed columns, one row per line."""
    return text.read_ratings(
        spark, restore_rating_files(TableStore(spark, data_dir).rating_lines)
    )


READ_RATINGS_SQL = f"SELECT {sql.RATING_FIELDS} FROM {sql.RATING_LINES}"


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered catalogue file into three typed columns, one row per line."""
    return text.read_movies(
        spark, restore_movie_file(TableStore(spark, data_dir).movie_lines)
    )


READ_MOVIES_SQL = f"SELECT item_id, title, genres FROM {sql.MOVIE_LINES}"


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered catalogue file and deduplicate by movie, applying later corrections."""
    return ingest.read_catalogue(
        spark, restore_movie_file(TableStore(spark, data_dir).movie_lines)
    )


READ_ITEMS_SQL = f"SELECT * FROM {sql.DELIVERED_MOVIES}"


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the rating and catalogue files into one typed table with title and genres."""
    tables = TableStore(spark, data_dir)
    return ingest.ingest_rating_files(
        spark,
        restore_rating_files(tables.rating_lines),
        restore_movie_file(tables.movie_lines),
        output or new_scratch_path(spark),
    )


INGEST_RATING_FILES_SQL = f"""
    SELECT {sql.RATING_FIELDS}, title, genres
    FROM {sql.with_movies(sql.RATING_LINES, sql.DELIVERED_MOVIES)}
"""


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a delivery's valid lines and return the quarantined lines with rejection reasons."""
    validated = ingest.validate_rating_lines(TableStore(spark, data_dir).rating_lines)
    return write_tables(validated, output or new_scratch_path(spark))["quarantine"]


QUARANTINE_RATING_LINES_SQL = f"""
    SELECT line_no, file_name, line,
           CASE WHEN len(string_split(line, '::')) < 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id'
                WHEN rating IS NULL THEN 'rating' WHEN epoch_s IS NULL THEN 'epoch_s'
                WHEN NOT {sql.IS_ON_SCALE} THEN 'off_scale' END AS reason
    FROM {sql.RATING_LINES} WHERE reason IS NOT NULL
"""


def append_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each delivered file to the rating history exactly once and return totals per source.

    Simulates a scheduled incremental load: the first run sees the first half of the files, and the
    second run sees all of them.
    """
    tables = TableStore(spark, data_dir)
    history = ingest.RatingHistory(spark, output or new_scratch_path(spark))
    history.start_from(tables.ratings)
    files = text.list_delivered_files(spark, restore_rating_files(tables.rating_lines))
    history.append_files(
        {name: files[name] for name in sorted(files)[: len(files) // 2]}
    )
    history.append_files(files)
    return history.summary()


APPEND_RATING_FILES_SQL = f"""
    SELECT file_name, count(*) AS n_rows, sum(rating) AS rating_sum,
           min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {sql.RATING_LINES})
    WHERE {sql.IS_VALID} GROUP BY file_name
"""


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a delivery into the current ratings table, keyed by user and movie."""
    tables = TableStore(spark, data_dir)
    current_ratings = ingest.CurrentRatings(spark, output or new_scratch_path(spark))
    current_ratings.start_from(tables.ratings)
    current_ratings.merge(text.parse_rating_lines(tables.rating_lines))
    return current_ratings.read()


MERGE_RATING_DELIVERY_SQL = f"""
    SELECT * FROM (
        SELECT {sql.RATING_FIELDS}, 'stored' AS origin FROM ratings
        UNION ALL SELECT {sql.RATING_FIELDS}, 'delivery' FROM {sql.RATING_LINES})
    WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY epoch_s DESC, origin = 'stored', rating DESC) = 1
"""


def merge_movie_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a catalogue delivery, inserting new movies and updating existing ones."""
    tables = TableStore(spark, data_dir)
    catalogue = ingest.Catalogue(spark, output or new_scratch_path(spark))
    catalogue.start_from(tables.movies)
    catalogue.merge(tables.movie_lines)
    return catalogue.read()


MERGE_MOVIE_DELIVERY_SQL = f"""
    SELECT coalesce(m.item_id, d.item_id) AS item_id, coalesce(d.title, m.title) AS title,
           coalesce(d.genres, m.genres) AS genres,
           CASE WHEN m.item_id IS NULL THEN 'inserted'
                WHEN coalesce(d.title, m.title) IS DISTINCT FROM m.title
                  OR coalesce(d.genres, m.genres) IS DISTINCT FROM m.genres THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM movies m FULL JOIN {sql.DELIVERED_MOVIES} d ON m.item_id = d.item_id
"""
