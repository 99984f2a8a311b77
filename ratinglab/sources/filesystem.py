"""File operations that the DataFrame API lacks, backed by the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class RemotePath:
    """A path on any file system that Spark can read: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def touch(self) -> None:
        """Create an empty file. Creation is atomic, so the file can serve as a commit marker."""
        self._files.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file at this path."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small file as a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted paths in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().toString() for status in self._files.listStatus(self._path)
        )

    def delete(self) -> None:
        """Delete this path recursively."""
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create this directory and register it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
