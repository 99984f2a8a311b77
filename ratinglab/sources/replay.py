"""Restore archived raw lines as text files and replay stored logs as streams.

Use this to run a loader or streaming job over historical data, either to backfill a new table or to
rebuild one after a logic change. Rows are not modified.

Files are written once under the job's directory, or to scratch storage if none is given, so a
restarted job finds the same files that its checkpoint references.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ratinglab.sources.scratch import new_scratch_path
from ratinglab.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from ratinglab.sources.text import read_lines, read_line_stream
from ratinglab.sources.versioned import committing, is_committed

REPLAY_BATCHES = 3

# Readers strip a file's leading BOM, so a first line that starts with one needs an extra BOM.
_BYTE_ORDER_MARK = "\ufeff"


def restore_rating_files(rating_lines_df: DataFrame, job_dir: str | None = None) -> str:
    """Write archived rating lines as text, partitioned by file name, and return the path.

    Each task writes its own part file, which avoids a shuffle and a single writer for large files.
    """
    lines_df = rating_lines_df.select("file_name", "line")
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK).eqNullSafe(True)
    if not lines_df.where(has_bom).isEmpty():
        no_bom_df = lines_df.where(~has_bom).withColumn("is_first", F.lit(False))
        lines_df = (
            no_bom_df.union(_mark_first_lines(lines_df.where(has_bom)))
            .sortWithinPartitions("file_name", F.desc("is_first"))
            .select("file_name", _bom_escaped_line())
        )
    writer = lines_df.write.format("text").partitionBy("file_name")
    return _write_if_absent(
        rating_lines_df.sparkSession, writer, job_dir, "rating_files"
    )


def restore_movie_file(movie_lines_df: DataFrame, job_dir: str | None = None) -> str:
    """Write archived movie catalogue lines as text and return the path.

    Part files preserve the original line order because later lines override earlier ones.
    """
    # The low 33 bits of this ID are the row index within the partition, and thus the part file.
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    lines_df = movie_lines_df.orderBy("line_no").withColumn("is_first", is_first)
    writer = lines_df.select(_bom_escaped_line()).write.format("text")
    return _write_if_absent(movie_lines_df.sparkSession, writer, job_dir, "movie_file")


def replay_lines(
    rating_lines_df: DataFrame, job_dir: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived rating lines as a text file stream."""
    spark = rating_lines_df.sparkSession
    path = restore_rating_files(rating_lines_df, job_dir)
    return read_line_stream(
        spark, path, _files_per_batch(read_lines(spark, path), n_batches)
    )


def replay_log(
    log_df: DataFrame,
    job_dir: str,
    name: str,
    n_batches: int = REPLAY_BATCHES,
    n_rows: int | None = None,
) -> DataFrame:
    """Replay a stored log in about ``n_batches`` micro-batches, or more if it is very large.

    A log backed by a directory with enough Parquet files is streamed in place. Any other log is
    first split into files, which requires a count unless ``n_rows`` is given.
    """
    spark = log_df.sparkSession
    path = _find_source_folder(log_df, n_batches)
    if path is None:
        n_rows = log_df.count() if n_rows is None else n_rows
        writer = log_df.write.option("maxRecordsPerFile", ceil(n_rows / n_batches))
        path = _write_if_absent(spark, writer.format("parquet"), job_dir, name)
    files_per_batch = _files_per_batch(
        spark.read.schema(log_df.schema).parquet(path), n_batches
    )
    return create_file_stream_reader(spark, log_df.schema, files_per_batch).parquet(
        path
    )


def _find_source_folder(log_df: DataFrame, min_files: int) -> str | None:
    """Return the Parquet directory that ``log_df`` scans in full and untransformed, if any."""
    input_files = log_df.inputFiles()
    is_direct_scan = (
        log_df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )
    if (
        not is_direct_scan
        or len(input_files) < min_files
        or not input_files[0].endswith(".parquet")
    ):
        return None
    path = unquote(input_files[0].rpartition("/")[0])
    full_scan_df = log_df.sparkSession.read.schema(log_df.schema).parquet(path)
    return path if set(full_scan_df.inputFiles()) == set(input_files) else None


def _mark_first_lines(lines_df: DataFrame) -> DataFrame:
    """Flag the first line for each file name within each partition."""

    def mark_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = [None]
        for batch in batches:
            file_names = [file_names[-1], *batch["file_name"].to_pylist()]
            yield batch.append_column(
                "is_first", pa.array([a != b for a, b in pairwise(file_names)])
            )

    schema = "file_name string, line string, is_first boolean"
    return lines_df.sortWithinPartitions("file_name").mapInArrow(mark_first, schema)


def _bom_escaped_line() -> Column:
    needs_escape = F.col("is_first") & F.col("line").startswith(_BYTE_ORDER_MARK)
    return F.concat(F.when(needs_escape, _BYTE_ORDER_MARK).otherwise(""), "line").alias(
        "line"
    )


def _write_if_absent(
    spark: SparkSession, writer: DataFrameWriter, job_dir: str | None, name: str
) -> str:
    path = f"{job_dir or new_scratch_path(spark)}/replay/{name}"
    if not is_committed(spark, path):
        with committing(spark, path):
            writer.mode("overwrite").save(path)
    return path


def _files_per_batch(source_df: DataFrame, n_batches: int) -> int:
    return min(max(ceil(len(source_df.inputFiles()) / n_batches), 1), FILES_PER_BATCH)
