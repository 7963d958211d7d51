"""Tests for warehouse tables, scratch folders and batch prefetching."""

import csv
import io
import itertools
import threading
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from meterflow.execution import (
    run_with_prefetch,
    run_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from meterflow.paths import SharedPath
from meterflow.sources.warehouse import TableSpec
from tests.comparison import collect_sorted_rows

UNPARTITIONED_SPEC = TableSpec("plain", "k int, v string")
MONTHLY_SPEC = TableSpec("monthly", "year int, month int, day date", ("year", "month"))
TIMESTAMPED_SPEC = TableSpec("timed", "k int, at timestamp_ntz", month_of="at")


def days(table, *dates):
    return table(MONTHLY_SPEC.schema, *((day.year, day.month, day) for day in dates))


def test_table_is_empty_before_first_write(warehouse):
    target = warehouse.table(MONTHLY_SPEC)
    assert (
        not target.exists()
        and target.read().isEmpty()
        and target.unused_folders() == []
    )


def test_table_can_be_overwritten_from_itself(warehouse, table):
    target = warehouse.table(UNPARTITIONED_SPEC)
    target.append(table(UNPARTITIONED_SPEC.schema, (0, "a")))
    snapshot_df = target.read()
    for _ in range(8):
        target.overwrite(target.read().withColumn("k", col("k") + 1))
    assert collect_sorted_rows(target.read()) == [(8, "a")] and collect_sorted_rows(
        snapshot_df
    ) == [(0, "a")]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, table
):
    target = warehouse.table(MONTHLY_SPEC)
    target.append(days(table, date(2016, 1, 1), date(2016, 2, 1), date(2016, 11, 1)))
    november_files = target.read([(2016, 11)]).inputFiles()
    target.replace_partitions(days(table, date(2016, 1, 9)), [(2016, 1), (2016, 2)])
    assert collect_sorted_rows(target.read(), "day") == [
        (date(2016, 1, 9),),
        (date(2016, 11, 1),),
    ]
    assert target.read([(2016, 11)]).inputFiles() == november_files
    assert [Path(folder).name for folder in target.unused_folders()] == [
        "month=1",
        "month=2",
    ]


def test_interrupted_or_failed_write_leaves_table_unchanged(
    warehouse, table, stop_once_at
):
    target = warehouse.table(UNPARTITIONED_SPEC)
    target.append(table(UNPARTITIONED_SPEC.schema, (1, "old")))
    stop_once_at(UNPARTITIONED_SPEC)
    with pytest.raises(InterruptedError):
        target.overwrite(table(UNPARTITIONED_SPEC.schema, (1, "new")))
    with pytest.raises(Exception, match="task failed"):
        target.overwrite(
            target.read().selectExpr("k", "string(raise_error('task failed')) AS v")
        )
    assert collect_sorted_rows(target.read()) == [(1, "old")]


def test_batch_replay_is_idempotent_before_and_after_compaction(warehouse, table):
    target = warehouse.table(UNPARTITIONED_SPEC)
    for batch_id in (0, 0, 1):
        target.append(table(UNPARTITIONED_SPEC.schema, (batch_id, "a")), batch_id)
    target.compact()
    target.append(table(UNPARTITIONED_SPEC.schema, (1, "a")), 1)
    assert (
        collect_sorted_rows(target.read(), "k") == [(0,), (1,)]
        and len(target.read().inputFiles()) == 1
    )
    with pytest.raises(ValueError, match="lost progress"):
        target.append(table(UNPARTITIONED_SPEC.schema, (9, "a")), 0)


def test_append_without_new_rows_adds_no_files(warehouse, table):
    target = warehouse.table(TableSpec("dated", TIMESTAMPED_SPEC.schema))
    for _ in range(3):
        target.append_absent(
            table(TIMESTAMPED_SPEC.schema, (None, datetime(2016, 1, 1))), ["k"], "at"
        )
    assert target.read().count() == len(target.read().inputFiles()) == 1


def test_auto_compaction_limits_file_count_and_preserves_rows(
    warehouse, table, monkeypatch
):
    monkeypatch.setattr("meterflow.sources.warehouse.MERGED_AT_ONCE", 3)
    target = warehouse.table(TIMESTAMPED_SPEC)
    max_file_count = 0
    rows = [(k, datetime(2016, 1 + (k == 4), 1)) for k in range(12)]
    for batch_id, row in enumerate(rows):
        target.append(table(TIMESTAMPED_SPEC.schema, row), batch_id)
        max_file_count = max(max_file_count, len(target.read([(2016, 1)]).inputFiles()))
    assert collect_sorted_rows(target.read()) == rows and target.months() == [
        (2016, 1),
        (2016, 2),
    ]
    assert max_file_count == 4 and target.last_batch() == 11


def test_unseen_reads_only_partitions_in_batch(warehouse, table):
    target = warehouse.table(MONTHLY_SPEC)
    target.append(days(table, date(2015, 6, 1), date(2015, 12, 31), date(2016, 1, 1)))
    # Corrupt the June partition so the test fails if it is read.
    next(Path(warehouse.root).glob("*/*/*/month=6/*.parquet")).write_text("not Parquet")
    batch_df = days(table, date(2015, 12, 30), date(2015, 12, 31), date(2016, 1, 1))
    assert collect_sorted_rows(target.unseen(batch_df, ["day"], "day"), "day") == [
        (date(2015, 12, 30),)
    ]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folder != create_scratch_folder(
        spark, "test"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test")
        )
        assert SharedPath(spark, scoped_folder).exists()
    assert (
        SharedPath(spark, unscoped_folder).exists()
        and not SharedPath(spark, scoped_folder).exists()
    )


def test_writes_are_visible_across_table_handles(table, warehouse):
    reader = warehouse.table(UNPARTITIONED_SPEC)
    writer = warehouse.table(UNPARTITIONED_SPEC)
    assert reader.last_batch() == -1
    for batch_ids in ([0], [1, 2, 3], [4, 5]):
        for batch_id in batch_ids:
            writer.overwrite(
                table(UNPARTITIONED_SPEC.schema, (batch_id, "v")), batch_id
            )
        assert reader.last_batch() == batch_ids[-1]
        assert collect_sorted_rows(reader.read()) == [(batch_ids[-1], "v")]


def test_prefetch_stores_batches_in_order_when_prepared_out_of_order(spark):
    second_batch_ready = threading.Event()
    stored_batches = []

    def prepare(batch_id):
        if batch_id == 1:
            second_batch_ready.set()
        assert second_batch_ready.wait(30)
        return batch_id * 10

    run_with_prefetch(
        spark, range(5), prepare, lambda *args: stored_batches.append(args), ahead=2
    )
    assert stored_batches == [(batch_id, batch_id * 10) for batch_id in range(5)]


@pytest.mark.parametrize(
    "failing, prepared", [("prepare", [0, 1]), ("store", [0, 1, 2, 3])]
)
def test_prefetch_stops_storing_batches_after_failure(spark, failing, prepared):
    completed = {"prepare": [], "store": []}

    def make_step(name):
        def run(batch_id, *_):
            if (name, batch_id) == (failing, 2):
                raise InterruptedError
            completed[name].append(batch_id)

        return run

    with pytest.raises(InterruptedError):
        run_with_prefetch(spark, range(9), make_step("prepare"), make_step("store"))
    assert completed == {"prepare": prepared, "store": [0, 1]}
