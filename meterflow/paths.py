"""Path operations on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def input_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files as decoded paths rather than percent-encoded URIs."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles()]


class SharedPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(
        self, spark: SparkSession, location: str, within: SharedPath | None = None
    ):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = (
            within._files
            if within
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}", within=self)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def subfolders(self) -> list[str]:
        entries = self._files.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def replace_text(self, text: str) -> None:
        """Atomically create or replace a small file, so readers see either the old or new text."""
        jvm, fs = self._spark._jvm, self._files
        if self.qualified().startswith("file:"):
            # Bypass Hadoop's local checksum file, which cannot be updated in the same atomic step.
            fs = fs.getRawFileSystem()
        staging_path = self._draft()._path
        with closing(fs.create(staging_path, False)) as stream:
            stream.write(text.encode())
        if not fs.rename(staging_path, self._path):
            hadoop = jvm.org.apache.hadoop.fs
            rename_enum = getattr(hadoop, "Options$Rename")
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(staging_path, self._path, rename_options)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def publish(self, write: Callable[[SharedPath], None]) -> None:
        """Publish atomically: call ``write`` on a hidden sibling path and rename it into place."""
        staging_path = self._draft()
        write(staging_path)
        staging_path.move_to(self)

    def _draft(self) -> SharedPath:
        parent = self.qualified().rpartition("/")[0]
        return SharedPath(self._spark, f"{parent}/_draft-{uuid.uuid4().hex}")


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
