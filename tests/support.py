"""Test helpers for comparing results with DuckDB and building small DataFrames."""

import os
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ratinglab.queries import get_available_queries
from ratinglab.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA, create_small_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_written_dfs: ContextVar[list[DataFrame]] = ContextVar("written")


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL by query name, skipping queries that have none."""
    sql_by_name = {
        name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
        for name, query in get_available_queries().items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 2e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} against {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name}: values differ"


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): key for index, key in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def create_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (user_id, item_id, rating, epoch_s) tuples."""
    return create_small_table(spark, rows, RATING_SCHEMA)


def create_movies_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (item_id, title, genres) tuples."""
    return create_small_table(spark, rows, MOVIE_SCHEMA)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def root_mean_square(errors) -> float:
    """Return the root mean square of the errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def baseline_predictions(
    train: pd.DataFrame, test: pd.DataFrame, lam: float = 4.6
) -> pd.Series:
    """Predict in pandas: global mean plus regularized movie and user effects, clamped to scale."""
    mu = train.rating.mean()
    residual, predictions = train.rating - mu, mu
    for key in ("item_id", "user_id"):
        groups = residual.groupby(train[key])
        effect = groups.sum() / (groups.size() + lam)
        residual = residual - train[key].map(effect)
        predictions = predictions + test[key].map(effect).fillna(0)
    return predictions.clip(0.5, 5)


def with_injected_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that fails with the message "interrupted" when the DataFrame is evaluated."""
    return rows.where(
        "assert_true(rand() < 0 - spark_partition_id(), 'interrupted') IS NULL"
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by an action."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record the DataFrames written to temporary or permanent storage within the context."""
    token = _written_dfs.set([])
    try:
        yield _written_dfs.get()
    finally:
        _written_dfs.reset(token)


def recording_writer(rows: DataFrame) -> DataFrameWriter:
    """Replacement for ``DataFrame.write`` that records each DataFrame for ``recorded_writes``."""
    _written_dfs.get([]).append(rows)
    return DataFrameWriter(rows)


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        rows.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the bytes an action writes per shuffle, based on a local session's shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
    baseline_id = spark.sparkContext._jsc.sc().newShuffleId()
    sizes_by_shuffle = {}
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(action), False
        # Poll while the action runs, since Spark may delete shuffle files once they are read.
        while not is_done:
            is_done = not wait([future], 0.05).not_done
            for path in (
                path
                for local_dir in local_dirs
                for path in local_dir.glob("*/shuffle_*.data")
            ):
                shuffle_id = int(path.name.split("_")[1])
                with suppress(FileNotFoundError):
                    if shuffle_id > baseline_id:
                        sizes_by_shuffle.setdefault(shuffle_id, {})[
                            path.name
                        ] = path.stat().st_size
        future.result()
    return [sum(file_sizes.values()) for file_sizes in sizes_by_shuffle.values()]
