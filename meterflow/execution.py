"""Job execution helpers for scratch storage, materialization and parallelism."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterflow.paths import TemporaryFolder

TASKS_PER_SPLIT = 8

_SCOPED_TEMP_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends, or the enclosing :func:`scratch_scope` if there is one.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), purpose)
    _SCOPED_TEMP_FOLDERS.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove this scope's scratch folders on exit, so streaming jobs do not accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _SCOPED_TEMP_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_TEMP_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning and
    gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions so that expensive parsing uses more cores.

    Large inputs already have enough partitions and are not shuffled. The partition count is capped
    to avoid over-partitioning small inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores if df.isStreaming else df.rdd.getNumPartitions()
    if not 0 < num_partitions < num_cores / 2:
        return df
    return df.repartition(min(num_cores, num_partitions * TASKS_PER_SPLIT))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [_submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession,
    batches: Sequence[Any],
    prepare: Callable[[Any], Any],
    store: Callable[[Any, Any], None],
    ahead: int = 1,
) -> None:
    """Call ``store(batch, prepare(batch))`` in order, preparing later batches in the background.

    At most ``ahead`` batches are prepared concurrently, so ``ahead=1`` also prepares them in order.
    No batch after a failed one is stored, and all background work finishes before this returns.
    """
    with ThreadPoolExecutor(ahead) as pool:
        futures = deque(
            _submit(spark, pool, prepare, batch) for batch in batches[:ahead]
        )
        for prefetch_index, batch in enumerate(batches, ahead):
            prepared = futures.popleft().result()
            if prefetch_index < len(batches):
                futures.append(_submit(spark, pool, prepare, batches[prefetch_index]))
            store(batch, prepared)


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable, *args
) -> Future:
    """Submit an action that inherits the caller's job group and scratch scope."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )
