"""File operations through Spark's own file systems, so that paths may be local, HDFS or object storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Names, moves and marks files. Only names pass through here, never content."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._system.exists(self._path(path)))

    def create_new(self, path: str) -> bool:
        """Create an empty file; False if there is one already. Of several writers only one succeeds."""
        if self._system.exists(self._path(path)):
            return False
        self._system.mkdirs(self._path(path).getParent())
        return bool(self._system.createNewFile(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def names(self, folder: str, ending: str) -> list[str]:
        """Names of the files in a folder with an ending, sorted."""
        found = (status.getPath().getName() for status in self._system.listStatus(self._path(folder)))
        return sorted(name for name in found if name.endswith(ending))

    def move(self, source: str, target: str) -> None:
        if self._system.exists(self._path(target)) or not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove_folder(self, folder: str) -> None:
        """Remove a folder that the caller has made itself."""
        self._system.delete(self._path(folder), True)
