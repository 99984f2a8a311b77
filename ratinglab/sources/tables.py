"""Schemas and readers for the rating service's source tables, and writers for result tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ratinglab.functions.scale import is_valid_row
from ratinglab.session import run_concurrently
from ratinglab.sources.filesystem import RemotePath

RATING_COLUMNS = ("user_id", "item_id", "rating", "epoch_s")
RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, epoch_s bigint"
MOVIE_SCHEMA = "item_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATING_SCHEMA}, logged_at timestamp"
REQUEST_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, epoch_s bigint"
RATING_LINE_SCHEMA = "line_no bigint, file_name string, line string"
MOVIE_LINE_SCHEMA = "line_no bigint, line string"

FILES_PER_BATCH = 1000

# Spreadsheet-compatible CSV that distinguishes null, empty and whitespace-padded strings.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class TableStore:
    """A directory of tables, each stored as a file or subdirectory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """The full rating history, including invalid rows."""
        return self._read("ratings", RATING_SCHEMA)

    @property
    def train(self) -> DataFrame:
        """The valid rows of the rating history."""
        return self.ratings.where(is_valid_row())

    @property
    def probe(self) -> DataFrame:
        """The valid rows of the holdout set used for model evaluation."""
        return self._read("probe_ratings", RATING_SCHEMA).where(is_valid_row())

    @property
    def movies(self) -> DataFrame:
        """The movie catalogue, one row per movie."""
        return self._read("movies", MOVIE_SCHEMA)

    @property
    def rating_lines(self) -> DataFrame:
        """The archived raw lines of the rating files."""
        return self._read("rating_lines", RATING_LINE_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """The archived raw lines of the movie catalogue file."""
        return self._read("movie_lines", MOVIE_LINE_SCHEMA)

    @property
    def rating_feed(self) -> DataFrame:
        """The log of live rating events, which may contain duplicates."""
        return self._read("rating_feed", FEED_SCHEMA)

    @property
    def events(self) -> DataFrame:
        """The valid, deduplicated events from the rating feed."""
        return self.rating_feed.where(is_valid_row()).distinct()

    @property
    def score_requests(self) -> DataFrame:
        """The log of rating prediction requests."""
        return self._read("score_requests", REQUEST_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def conform_to_schema(
    rows: DataFrame, schema: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, rename and cast the columns of ``rows`` to match ``schema``.

    ``column_mapping`` maps target to source column names, as in ``{"user_id": "userId"}``. Values
    that cannot be cast become null.
    """
    target_schema = StructType.fromDDL(schema)
    source_cols = (
        rows[(column_mapping or {}).get(name, name)] for name in target_schema.names
    )
    cast_cols = (
        column.try_cast(field.dataType)
        for column, field in zip(source_cols, target_schema)
    )
    return rows.select(*cast_cols).toDF(*target_schema.names)


def create_file_stream_reader(
    spark: SparkSession,
    schema: str | StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamReader:
    """Create a stream reader that picks up every file in a directory, regardless of age.

    By default, Spark skips files modified more than a week before the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="365000d"
    )


def write_table(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``rows`` as the table ``name`` in ``folder`` and return the stored table.

    The name is first registered under ``_tables`` in ``folder``. A registered table is overwritten,
    even if incomplete; any other existing path is left untouched and raises ``FileExistsError``.
    """
    path = _resolve_output_path(rows.sparkSession, folder, name)
    options = _CSV_OPTIONS if file_format == "csv" else {}
    rows.write.save(path, file_format, "overwrite", **options)
    return rows.sparkSession.read.load(path, file_format, rows.schema, **options)


def write_partitions(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_col: str,
    partition_values: Sequence[str],
) -> DataFrame:
    """Like ``write_table``, but write one partition for each of ``partition_values``.

    Partitions are written concurrently, each with its own filter. The filters are free when ``rows``
    is a union of those partitions, whereas ``partitionBy`` would sort all rows by ``partition_col``.
    """
    spark = rows.sparkSession
    path = _resolve_output_path(spark, folder, name)

    def write_partition(value: str) -> None:
        partition_df = rows.where(rows[partition_col] == value).drop(partition_col)
        partition_df.write.parquet(f"{path}/{partition_col}={value}", "overwrite")

    run_concurrently(
        spark, *(partial(write_partition, value) for value in partition_values)
    )
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, folder, name, file_format=file_format)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions)))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _resolve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"not a plain table name: {name!r}")
    path = f"{folder}/{name}"
    marker_file = RemotePath(spark, f"{folder}/_tables/{name}")
    if not marker_file.exists():
        if RemotePath(spark, path).exists():
            raise FileExistsError(
                f"{path} exists and is not a table that ratinglab wrote"
            )
        marker_file.touch()
    return path
