"""Readers and parsers for headerless, ``::``-delimited text files.

An input file is either a plain file or, when it is too large for one writer, a partition directory
of part files named ``file_name=<name>``.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import explode_rows
from ratinglab.functions.parsing import (
    parse_epoch,
    parse_id,
    parse_rating,
    parse_text,
    split_fields,
)
from ratinglab.functions.scale import is_on_scale
from ratinglab.sources.filesystem import RemotePath
from ratinglab.sources.tables import (
    FILES_PER_BATCH,
    RATING_COLUMNS,
    create_file_stream_reader,
)

_TEXT_SCHEMA = "value string"
_PARTITION_DIR_PREFIX = "file_name="
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

Paths = str | Sequence[str]


def read_ratings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one typed rating per line from files or directories. Malformed fields become null."""
    return parse_rating_lines(read_lines(spark, paths)).select(*RATING_COLUMNS)


def read_movies(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one typed movie per line from files or directories. Malformed fields become null."""
    return parse_movie_lines(read_lines(spark, paths)).select(
        "item_id", "title", "genres"
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw lines into ``file_name``, ``line`` and ``line_order`` columns.

    Sorting by ``line_order`` orders rows by file path and then by position in the file, regardless
    of how Spark splits the files across tasks.
    """
    raw_df = spark.read.schema(_TEXT_SCHEMA).text(
        paths if isinstance(paths, str) else list(paths), recursiveFileLookup=True
    )
    line_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("sequence"),
    )
    return raw_df.select(
        _file_name(), F.col("value").alias("line"), line_order.alias("line_order")
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``line`` rows from the files that arrive in a directory."""
    reader = create_file_stream_reader(spark, _TEXT_SCHEMA, files_per_batch)
    raw_df = reader.text(input_dir, recursiveFileLookup=True)
    return raw_df.select(_file_name(), F.col("value").alias("line"))


def list_delivered_files(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Map each input file's name to its path, glob-escaped so that Spark reads it literally."""
    paths_by_name = {}
    for path in RemotePath(spark, input_dir).children():
        name = path.rpartition("/")[2]
        path = _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)
        if name.startswith(_PARTITION_DIR_PREFIX):
            paths_by_name[unquote(name.removeprefix(_PARTITION_DIR_PREFIX))] = path
        elif not name.startswith(("_", ".")):
            paths_by_name[name] = path
    return paths_by_name


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into four typed columns plus ``reason``, the first failed check or null."""
    raw_fields = dict(
        zip((f"{name}_text" for name in RATING_COLUMNS), split_fields("line", 4))
    )
    user_id, item_id, rating, epoch_s = map(F.col, raw_fields)
    # Emit the fields through a generator to block predicate pushdown, which would otherwise
    # re-parse the line for every downstream filter condition.
    parsed_fields = explode_rows(
        {
            "user_id": parse_id(user_id),
            "item_id": parse_id(item_id),
            "rating": parse_rating(rating),
            "epoch_s": parse_epoch(epoch_s),
            "is_short": epoch_s.isNull(),
        }
    )
    reason = F.when(F.col("is_short"), "field_count")
    for name in RATING_COLUMNS:
        reason = reason.when(F.isnull(name), name)
    reason = reason.when(~is_on_scale(), "off_scale")
    parsed_df = lines_df.withColumns(raw_fields).select(
        *lines_df.columns, parsed_fields
    )
    return parsed_df.withColumn("reason", reason).drop("is_short")


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into ``item_id``, ``title`` and ``genres``, preserving the text verbatim."""
    item_id, title, genres = split_fields("line", 3)
    return lines_df.withColumns(
        {
            "item_id": parse_id(item_id),
            "title": parse_text(title),
            "genres": parse_text(genres),
        }
    )


def _file_name() -> Column:
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: paths are URIs, and partition directory names are escaped a second time.
    partition_value = _url_decode(
        _url_decode(F.substr(parent_dir, F.lit(len(_PARTITION_DIR_PREFIX) + 1)))
    )
    base_name = _url_decode(F.col("_metadata.file_name"))
    name = F.when(
        parent_dir.startswith(_PARTITION_DIR_PREFIX), partition_value
    ).otherwise(base_name)
    return name.alias("file_name")


def _url_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
