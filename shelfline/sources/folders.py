"""File operations that PySpark does not expose, implemented with the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._inside("").getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str = "") -> list[str]:
        """List the file and folder names directly under this folder or the given subfolder."""
        path = self._inside(subfolder)
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(path)]
            if self._files.exists(path)
            else []
        )

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._inside(name)).close()

    def _inside(self, name: str) -> JavaObject:
        return self._path_class(f"{self._path}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = Folder(spark, parent)
    name = f"{prefix}-{uuid.uuid4().hex}"
    folder._files.mkdirs(folder._inside(name))
    try:
        yield f"{parent}/{name}"
    finally:
        folder._files.delete(folder._inside(name), True)
