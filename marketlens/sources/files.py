"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the names of files and directories matching a glob pattern, sorted by path."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists.

        HDFS rejects an existing target atomically. Other file systems rely on a separate existence
        check, so concurrent writers racing for the same path can both succeed.
        """
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)
