"""Deduplicate an incoming movie catalogue and upsert it into the existing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_movie_lines(parsed_lines: DataFrame, order_col: str) -> DataFrame:
    """Build a catalogue from parsed lines, keeping the last line per id by ``order_col``."""
    last_line = F.max_by(F.struct("title", "genres"), order_col).alias("movie")
    lines_with_id = parsed_lines.where(F.isnotnull("item_id"))
    return lines_with_id.groupBy("item_id").agg(last_line).select("item_id", "movie.*")


def merge_catalogue(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, adding ``change``: inserted, updated or unchanged.

    An incoming title or genre list overwrites the existing value unless it is null.
    """

    def nest_attributes(movies: DataFrame, struct_col: str) -> DataFrame:
        return movies.select("item_id", F.struct("title", "genres").alias(struct_col))

    title = F.coalesce("new.title", "old.title").alias("title")
    genres = F.coalesce("new.genres", "old.genres").alias("genres")
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.struct(title, genres).eqNullSafe(F.col("old")), "unchanged")
        .otherwise("updated")
    )
    joined = nest_attributes(existing, "old").join(
        nest_attributes(incoming, "new"), "item_id", "full"
    )
    return joined.select("item_id", title, genres, change_type.alias("change"))
