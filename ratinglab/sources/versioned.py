"""Versioned Parquet tables with atomic commits.

Each commit writes a new version directory and then a commit marker. Readers see only committed
versions, so an interrupted job leaves the table unchanged, and retrying a committed version is a
no-op. Committed data is immutable. A table supports only one writer at a time.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratinglab.sources.filesystem import RemotePath
from ratinglab.sources.tables import write_tables

VERSION_COL = "version"
# Version of a table's initial snapshot. Later versions start at 0, like streaming batch IDs.
STARTING_VERSION = -1
COMPACTION_INTERVAL = 16

_COMMIT_MARKER = "_COMMITTED"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a commit marker."""
    return RemotePath(spark, f"{folder}/{_COMMIT_MARKER}").exists()


@contextmanager
def committing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Write a commit marker to the directory if the ``with`` block exits without an error."""
    yield folder
    RemotePath(spark, f"{folder}/{_COMMIT_MARKER}").touch()


class VersionStore:
    """Manages the version directories under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self.path}/{VERSION_COL}={version}"

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_committed(self.spark, self.folder(version))

    def newest_first(
        self, after: int | None = None, before: int | None = None
    ) -> Iterator[int]:
        """Yield the committed versions between the exclusive bounds, in descending order."""
        names = (
            path.rpartition("/")[2]
            for path in RemotePath(self.spark, self.path).children()
        )
        versions = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{VERSION_COL}=")
        ]
        for version in sorted(versions, reverse=True):
            in_range = (after is None or version > after) and (
                before is None or version < before
            )
            if in_range and self.has(version):
                yield version

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(before=before), None)

    def find(self, version: int | None = None) -> str:
        """Return a version's directory (default: latest), raising if it is not committed."""
        version = self.latest() if version is None else version
        if version is None or not self.has(version):
            raise FileNotFoundError(f"no such complete version in {self.path}")
        return self.folder(version)

    def next(self) -> int:
        """Return the next version number."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def commit(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write tables atomically as ``version`` (default: next), unless already committed."""
        folder = self.folder(self.next() if version is None else version)
        if not is_committed(self.spark, folder):
            with committing(self.spark, folder):
                write_tables(tables, folder)

    def read(self, table_name: str, schema: str, versions: Iterable[int]) -> DataFrame:
        """Read the given versions of a table written by ``commit``."""
        paths = [f"{self.folder(version)}/{table_name}" for version in versions]
        return self.spark.read.schema(schema).parquet(*paths)


class AppendOnlyTable:
    """A versioned table that supports only appends."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.versions = VersionStore(spark, path)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows as ``version`` (default: next), unless it is already committed."""
        folder = self.versions.folder(
            self.versions.next() if version is None else version
        )
        if not is_committed(self.spark, folder):
            with committing(self.spark, folder):
                df.select(*self.columns).write.mode("overwrite").parquet(folder)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_versions(list(self.versions.newest_first())).drop(VERSION_COL)

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, {VERSION_COL} bigint")
        if versions:
            reader = reader.option("basePath", self.versions.path)
        return reader.parquet(*map(self.versions.folder, versions))
