"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a result as Parquet truncates its lineage, protects it against executor loss and gives the
optimizer accurate size statistics. This module writes to uniquely named directories and only
deletes directories that it created.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ratinglab.sources.filesystem import RemotePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the stored copy."""
    return _write_scratch_table(rows, new_scratch_path(rows.sparkSession))


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it materialized."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_scratch_table(compute(), path)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``materialize``. Do not read them again."""
    for df in dfs:
        RemotePath(df.sparkSession, _table_folders.pop(df)).delete()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in the block on exit. Required for long-running jobs."""
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        RemotePath(spark, scope_dir).delete()


def _write_scratch_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def _get_run_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    if root not in _run_folders:
        run_dir = f"{root.rstrip('/')}/ratinglab-{uuid4().hex}"
        RemotePath(spark, run_dir).create_until_exit()
        _run_folders[root] = run_dir
    return _run_folders[root]
