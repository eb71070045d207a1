"""Small files and folder names on whatever file system Spark itself uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder that need not exist yet; names are those of its direct entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(path)
        self._files = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(self._root, name)

    def names(self) -> list[str]:
        if not self._files.exists(self._root):
            return []
        return sorted(entry.getPath().getName() for entry in self._files.listStatus(self._root))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create the file in one step: readers see all of it or nothing. An existing file is an error."""
        draft = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._at(name)) or not self._files.rename(draft, self._at(name)):
            raise FileExistsError(f"{self._at(name).toString()} was written by someone else")

    def delete(self, name: str) -> None:
        self._files.delete(self._at(name), True)
