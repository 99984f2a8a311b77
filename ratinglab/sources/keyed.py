"""Versioned tables with one row per key, where merge cost scales with the size of the changes.

A table is bucketed by key, and each bucket is a short list of runs (Parquet directories), oldest
first. A merge appends a run to each affected bucket and commits the updated lists. When a bucket
has too many runs, the newest are compacted; an older run is included only if the newer ones reach
a minimum fraction of its size. Buckets unaffected by a merge are neither read nor rewritten.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratinglab.sources.filesystem import RemotePath
from ratinglab.sources.versioned import (
    STARTING_VERSION,
    VERSION_COL,
    VersionStore,
    committing,
)

COMPACT_EVERY = 16
# Retain a superseded run for this many more merges so that in-flight reads can finish.
GRACE_VERSIONS = 16

_FAIR_SHARE = 0.5
_BUCKET = "table_bucket"


class _RunMetadata(NamedTuple):
    folder: str
    n_bytes: int
    is_combined: bool


class KeyedTable(ABC):
    """A table with one row per key.

    ``bucket`` is a SQL expression over the key columns that must yield a non-null integer.
    Superseded runs are deleted only if this instance wrote them; runs from earlier processes remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket: str = "0",
        compact_every: int = COMPACT_EVERY,
    ):
        self._versions = VersionStore(spark, path)
        self._schema = schema
        self._bucket = F.expr(bucket).cast("bigint")
        self._compact_every = compact_every
        self._own_runs: set[_RunMetadata] = set()
        self._superseded_in: dict[_RunMetadata, int] = {}
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.values = [name for name in self.columns if name not in keys]

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Reduce rows, which include a ``version`` column, to one row per key."""

    def _is_live(self) -> Column:
        return F.lit(True)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize a new table with a snapshot preceding version 0. Later calls are no-ops."""
        if self._versions.latest() is None:
            snapshot_df = self.resolve(
                rows.withColumn(VERSION_COL, F.lit(STARTING_VERSION))
            )
            self._commit(snapshot_df, STARTING_VERSION, is_combined=True)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit changes as ``version`` (by default the next), unless it is already committed."""
        version = self._versions.next() if version is None else version
        if not self._versions.has(version):
            self._commit(changes_df, version, is_combined=False)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the recent version ``before``.

        When few keys have changed, Spark broadcasts them and avoids shuffling the base runs.
        """
        bucket_runs = self._runs(before).values()
        base_runs = {runs[0] for runs in bucket_runs if runs[0].is_combined}
        changes_df = self._read(
            run for runs in bucket_runs for run in runs if run not in base_runs
        )
        if not base_runs:
            return self.resolve(changes_df)
        base_df = self._read(base_runs)
        changed_keys_df = changes_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        ).distinct()
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        unchanged_df = base_df.join(changed_keys_df, join_condition, "left_anti").drop(
            VERSION_COL
        )
        stale_df = base_df.join(changed_keys_df, join_condition, "left_semi")
        return unchanged_df.union(self.resolve(stale_df.union(changes_df)))

    def history(self, near: DataFrame, before: int | None = None) -> DataFrame:
        """Return the unresolved stored rows of only the buckets that the keys in ``near`` map to.

        For a cheap lookup of a few keys, filter the result to those keys and then ``resolve`` it.
        """
        runs_by_bucket = self._runs(before)
        buckets = near.select(self._bucket).distinct().collect()
        return self._read(
            run for (bucket,) in buckets for run in runs_by_bucket.get(bucket, [])
        )

    def resolve(self, history_df: DataFrame) -> DataFrame:
        """Reduce each key's history to a single row, dropping deleted keys."""
        return self._combine(history_df).where(self._is_live()).select(*self.columns)

    def _commit(self, rows: DataFrame, version: int, is_combined: bool) -> None:
        runs_by_bucket = self._runs(before=version)
        with committing(self._versions.spark, self._versions.folder(version)):
            for bucket, run in self._write(rows, version, is_combined).items():
                runs_by_bucket.setdefault(bucket, []).append(run)
            superseded_runs = self._compact(runs_by_bucket, version)
            self._path(f"{VERSION_COL}={version}/runs.json").write_text(
                json.dumps(runs_by_bucket)
            )

        self._superseded_in |= dict.fromkeys(superseded_runs & self._own_runs, version)
        for run, superseded_version in list(self._superseded_in.items()):
            if superseded_version + GRACE_VERSIONS <= version:
                self._path(run.folder).delete()
                self._own_runs.remove(run)
                del self._superseded_in[run]

    def _compact(
        self, runs_by_bucket: dict[int, list[_RunMetadata]], version: int
    ) -> set[_RunMetadata]:
        """Compact oversized run lists in place and return the superseded runs."""
        start_indices = {
            bucket: _find_compaction_start(runs)
            for bucket, runs in runs_by_bucket.items()
            if len(runs) > self._compact_every
        }
        superseded_runs = {
            run
            for bucket, start in start_indices.items()
            for run in runs_by_bucket[bucket][start:]
        }
        if superseded_runs:
            # Tombstones must be retained as long as an older run may still contain the key.
            fully_compacted_buckets = [
                bucket for bucket, start in start_indices.items() if start == 0
            ]
            combined_df = self._combine(self._read(superseded_runs))
            retained_df = combined_df.where(
                self._is_live() | ~self._bucket.isin(fully_compacted_buckets)
            )
            new_runs = self._write(retained_df, version, is_combined=True)
            for bucket, start in start_indices.items():
                runs_by_bucket[bucket][start:] = (
                    [new_runs[bucket]] if bucket in new_runs else []
                )
        return superseded_runs

    def _runs(self, before: int | None) -> dict[int, list[_RunMetadata]]:
        version = self._versions.latest(before)
        if version is None:
            return {}
        manifest = json.loads(
            self._path(f"{VERSION_COL}={version}/runs.json").read_text()
        )
        return {
            int(bucket): [_RunMetadata(*run) for run in runs]
            for bucket, runs in manifest.items()
            if runs
        }

    def _write(
        self, rows: DataFrame, version: int, is_combined: bool
    ) -> dict[int, _RunMetadata]:
        output_dir = f"{VERSION_COL}={version}/{uuid4().hex}"
        metadata_cols = F.lit(version).cast("bigint").alias(
            VERSION_COL
        ), self._bucket.alias(_BUCKET)
        writer = (
            rows.select(*self.columns, *metadata_cols).hint("rebalance", _BUCKET).write
        )
        writer.parquet(f"{self._versions.path}/{output_dir}", partitionBy=_BUCKET)
        new_runs = {}
        for path in self._path(output_dir).children():
            partition_col, _, bucket = path.rpartition("/")[2].partition("=")
            if partition_col == _BUCKET:
                run_dir = f"{output_dir}/{partition_col}={bucket}"
                new_runs[int(bucket)] = _RunMetadata(
                    run_dir, self._path(run_dir).size(), is_combined
                )
        self._own_runs.update(new_runs.values())
        return new_runs

    def _read(self, runs: Iterable[_RunMetadata]) -> DataFrame:
        reader = self._versions.spark.read.schema(
            f"{self._schema}, {VERSION_COL} bigint"
        )
        return reader.parquet(*(f"{self._versions.path}/{run.folder}" for run in runs))

    def _path(self, relative_path: str) -> RemotePath:
        return RemotePath(
            self._versions.spark, f"{self._versions.path}/{relative_path}"
        )


class UpsertTable(KeyedTable):
    """A keyed table that keeps the row with the highest ``precedence``, then the latest version.

    ``precedence`` is a sequence of SQL expressions. A key is treated as deleted while its
    top-ranked row satisfies the SQL predicate ``deleted_if``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        deleted_if: str = "false",
        bucket: str = "0",
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, path, schema, keys, bucket, compact_every)
        self._precedence = precedence
        self._deleted_if = deleted_if

    def _combine(self, rows: DataFrame) -> DataFrame:
        # Within a version, an upsert takes priority over a delete of the same key.
        sort_key = F.struct(
            *map(F.expr, self._precedence), VERSION_COL, self._is_live()
        )
        top_row = F.max_by(F.struct(*self.values), sort_key).alias("winner")
        return rows.groupBy(*self.keys).agg(top_row).select(*self.keys, "winner.*")

    def _is_live(self) -> Column:
        return F.expr(f"({self._deleted_if}) IS NOT TRUE")


class RunningTotalsTable(KeyedTable):
    """A keyed table of running totals that each merge increments."""

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.values)
        )


def _find_compaction_start(runs: Sequence[_RunMetadata]) -> int:
    """Return the index of the first run to compact, always including the two newest runs."""
    sizes = [run.n_bytes for run in runs]
    start = len(runs) - 2
    while start > 0 and sum(sizes[start:]) >= _FAIR_SHARE * sizes[start - 1]:
        start -= 1
    return start
