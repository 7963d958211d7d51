"""Distributed file listing and reading for a directory tree.

Spark's built-in file sources list files in a single process and skip empty files and names that
start with ``_`` or ``.``. An archive must include them, so this module uses PyArrow file systems
instead, which support shared disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from meterflow.execution import materialize
from meterflow.paths import SharedPath

ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "millis": pa.int64()}
)
BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, expressed as bytes read.
FILE_OPEN_COST_BYTES = 64 << 10


class FileTree:
    """A directory tree whose files are listed and read on the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = SharedPath(spark, root).qualified()
        uri = quote(self.root, safe=":/@").replace("s3a://", "s3://", 1)
        self._system, self._base = fs.FileSystem.from_uri(uri)

    def files(self) -> DataFrame:
        """List each file's relative ``path``, ``size_bytes`` and modification time (``millis``).

        Each directory level is listed in parallel. Only Hadoop checksum files are excluded.
        """
        parallelism = self._spark.sparkContext.defaultParallelism
        folders = self._spark.range(0, 1, 1, 1).select(lit("").alias("path"))
        levels = []
        while not folders.isEmpty():
            levels.append(materialize(self._entries_of(folders)))
            folders = (
                levels[-1].filter("size_bytes IS NULL").repartition(parallelism, "path")
            )
        return reduce(DataFrame.union, levels).filter("size_bytes IS NOT NULL")

    def with_content(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column, scaling the partition count to the total file size."""
        filesystem, base_path = self._system, self._base

        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for path in (path for batch in batches for path in batch.to_pylist()):
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    yield pa.array([file.read()], pa.binary())

        (cost_bytes,) = files.selectExpr(
            f"coalesce(sum(size_bytes + {FILE_OPEN_COST_BYTES}), 0)"
        ).first()
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, cost_bytes // BYTES_PER_TASK
        )
        content = arrow_udf(read_files, "binary")("path")
        return files.repartition(num_partitions, "path").withColumn("content", content)

    def _entries_of(self, folders: DataFrame) -> DataFrame:
        """List the direct children of each folder. Subfolders have a null ``size_bytes``."""
        filesystem = self._system
        base_path = self._base
        schema = ENTRY_SCHEMA

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
                )
                checksum_names = {f".{entry.base_name}.crc" for entry in entries}
                rows = [
                    {
                        "path": entry.path[len(base_path) + 1 :],
                        "size_bytes": entry.size if entry.is_file else None,
                        "millis": (entry.mtime_ns or 0) // 1_000_000,
                    }
                    for entry in entries
                    if entry.base_name not in checksum_names
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        return folders.mapInArrow(
            list_folders, "path string, size_bytes bigint, millis bigint"
        )
