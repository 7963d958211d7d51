"""Versioned warehouse tables in plain Parquet, with atomic commits.

Overwriting a Parquet folder in place deletes the old rows before the new ones are committed.
Instead, each write goes to a new folder and then commits a versioned manifest listing the table's
active folders::

    usage_data/write_id=<id>/billing_year=2016/billing_month=11/part-*.parquet
    usage_data/_versions/00000002.json

A job that stops before committing its manifest leaves the table unchanged, and existing DataFrames
keep reading their snapshot. Files are never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, to_date, trunc
from pyspark.sql.types import StructType

from meterflow.execution import create_scratch_folder
from meterflow.functions.times import year_and_month
from meterflow.operators.joins import get_column_bounds
from meterflow.operators.merge import find_new_rows
from meterflow.paths import SharedPath
from meterflow.sources.tables import create_empty_table

Partition = tuple[int, ...]

# Compaction threshold: this many same-tier writes to a partition are merged into one at the next
# tier. This limits a partition to a few dozen folders and keeps write amplification low.
MERGED_AT_ONCE = 10


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and partitioning of a table.

    Growing tables are partitioned by month. Set ``partition_by`` to the year and month columns,
    or set ``month_of`` to a non-null date or timestamp column to derive them from.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None


class StoredTable:
    """A versioned Parquet table in the warehouse.

    Write methods accept an optional streaming ``batch_id`` and skip a micro-batch that is already
    committed, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._spark, self._spec = spark, spec
        self._root = SharedPath(spark, folder)
        self._schema = StructType.fromDDL(spec.schema)
        self._derived = year_and_month(spec.month_of) if spec.month_of else {}
        self._partition_by = spec.partition_by or tuple(self._derived)
        self._last_seen = {"version": 0, "batch_id": -1, "folders": []}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version_file(1).exists()

    def last_batch(self) -> int:
        """Return the highest committed ``batch_id``, or -1 if there is none."""
        return self._current()["batch_id"]

    def months(self) -> list[Partition]:
        """Return the non-empty month partitions in ascending order."""
        return sorted(set(map(_parse_partition, self._current()["folders"])))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._current()["folders"]
        return self._scan(
            [
                f
                for f in folders
                if partitions is None or _parse_partition(f) in partitions
            ]
        )

    def read_between(self, time_column: str, start: Column, end: Column) -> DataFrame:
        """Read rows with ``time_column`` between two constant bounds, inclusive.

        ``time_column`` must be the column that determines a row's month partition.
        """
        predicate = col(time_column).between(start, end)
        if self._partition_by:
            month = make_date(*self._partition_by, lit(1))
            predicate &= month.between(trunc(start, "month"), to_date(end))
        return self._scan(self._current()["folders"], predicate)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions ``df`` maps to, or an empty list if the table does not exist."""
        if not self.exists():
            return []
        partitions_df = df.select(
            *(self._derived.values() or self._partition_by)
        ).distinct()
        return [tuple(row) for row in partitions_df.collect()]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._write(df, lambda folder: False, batch_id)

    def append_absent(
        self, df: DataFrame, keys: Sequence[str], time_column: str
    ) -> None:
        """Idempotently append the rows with new keys (see :meth:`unseen`)."""
        self.append(self.unseen(df, keys, time_column))

    def unseen(self, df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table.

        Each key must have a single ``time_column`` value, because only existing rows within the
        time range of ``df`` are read. ``df`` is evaluated twice.
        """
        if not self.exists():
            return df
        return find_new_rows(
            df,
            self.read_between(time_column, *get_column_bounds(df, time_column)),
            keys,
        )

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the whole table. ``df`` may be derived from the table itself."""
        self._write(df, lambda folder: True, batch_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Atomically drop the existing rows in ``partitions`` and append ``df``."""
        self._write(df, lambda folder: _parse_partition(folder) in partitions, batch_id)

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        folders = self._current()["folders"]
        counts = Counter(map(_parse_partition, folders))
        self._merge(
            [folder for folder in folders if counts[_parse_partition(folder)] > 1]
        )

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes. Delete them only while no job runs."""
        if not self._root.exists():
            return []
        active_folders = set(self._current()["folders"])
        write_dirs = [
            name for name in self._root.subfolders() if name.startswith("write_id=")
        ]
        all_folders = [
            folder
            for write_dir in write_dirs
            for folder in self._data_folders(write_dir) or [write_dir]
        ]
        return [
            f"{self._root}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _scan(
        self, folders: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        if not folders:
            return create_empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", str(self._root)
        )
        paths = (f"{self._root}/{folder}" for folder in folders)
        return reader.parquet(*paths).filter(predicate).to(self._schema)

    def _write(
        self,
        df: DataFrame,
        should_replace: Callable[[str], bool],
        batch_id: int | None,
        tier: int = 0,
    ) -> None:
        manifest = self._current()
        if batch_id == manifest["batch_id"]:
            return
        if batch_id is not None and batch_id < manifest["batch_id"]:
            raise ValueError(
                f"{self._root} is past batch {batch_id}: its stream lost progress."
            )
        folders = [
            folder for folder in manifest["folders"] if not should_replace(folder)
        ]
        folders += self._write_files(df, tier)
        batch_id = manifest["batch_id"] if batch_id is None else batch_id
        self._commit(
            {
                "version": manifest["version"] + 1,
                "batch_id": batch_id,
                "folders": folders,
            }
        )
        tier_folders = [folder for folder in folders if _parse_tier(folder) == tier]
        counts = Counter(map(_parse_partition, tier_folders))
        self._merge(
            [
                folder
                for folder in tier_folders
                if counts[_parse_partition(folder)] >= MERGED_AT_ONCE
            ]
        )

    def _merge(self, folders: Sequence[str]) -> None:
        if folders:
            tier = max(map(_parse_tier, folders)) + 1
            self._write(
                self._scan(folders), lambda folder: folder in folders, None, tier
            )

    def _write_files(self, df: DataFrame, tier: int) -> list[str]:
        """Stage ``df`` in a new, uncommitted directory and return the non-empty data folders."""
        write_dir = f"write_id=w{uuid.uuid4().hex}-{tier}"
        path = f"{self._root}/{write_dir}"
        df = df.selectExpr(self._schema.names).to(self._schema)
        if not self._partition_by:
            (df.hint("rebalance") if tier else df).write.parquet(path)
            return (
                []
                if self._spark.read.schema(self._schema).parquet(path).isEmpty()
                else [write_dir]
            )
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = df.withColumns(self._derived).hint(
            "rebalance", *self._partition_by
        )
        rebalanced_df.write.partitionBy(*self._partition_by).parquet(path)
        return self._data_folders(write_dir)

    def _commit(self, manifest: dict) -> None:
        text = json.dumps({**manifest, "spec": asdict(self._spec)}, indent=1)
        self._version_file(manifest["version"]).publish(
            lambda tmp_path: tmp_path.write_text(text)
        )

    def _current(self) -> dict:
        # Versions are consecutive from 1, so exponential search finds the latest without a listing.
        manifest = self._last_seen
        cached_version = manifest["version"]

        def is_missing(offset: int) -> bool:
            return not self._version_file(cached_version + offset).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_offset = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest_offset:
            manifest = self._last_seen = json.loads(
                self._version_file(cached_version + latest_offset).read_text()
            )
        return manifest

    def _version_file(self, version: int) -> SharedPath:
        return self._root / f"_versions/{version:08d}.json"

    def _data_folders(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for column in self._partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self._root / folder).subfolders()
                if name.startswith(f"{column}=")
            ]
        return folders


def _parse_partition(folder: str) -> Partition:
    return tuple(map(int, re.findall(r"/\w+=(-?\d+)", folder)))


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)


@dataclass(frozen=True)
class Warehouse:
    """A collection of stored tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a dry run. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{spec.name}", spec)

    def tables(self) -> list[StoredTable]:
        """Return every committed table, using the spec recorded in its first manifest."""
        root = SharedPath(self.spark, self.root)
        manifest_paths = (
            root / f"{name}/_versions/{1:08d}.json" for name in root.subfolders()
        )
        specs = (
            json.loads(path.read_text()).get("spec")
            for path in manifest_paths
            if path.exists()
        )
        return [self.table(TableSpec(**spec)) for spec in specs if spec]
