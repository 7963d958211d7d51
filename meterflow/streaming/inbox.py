"""Input handling and checkpointing for the streaming jobs.

A producer writes each *delivery* as a folder of Parquet files and renames it into the job's
*inbox* once complete; names starting with ``_`` are ignored. Each micro-batch includes all
deliveries that arrived since the previous batch, so it never contains a partial delivery.

Jobs keep their state in warehouse tables rather than in watermarked streaming state, because a
backfilled page or a corrected reading can arrive months late and must still be processed.

A job's other input tables can be passed as loader functions. A file-backed DataFrame does not pick
up files added later, so a long-running job calls the loader for every batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, split
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import scratch_scope
from meterflow.paths import SharedPath
from meterflow.sources.warehouse import Warehouse

Tables = TypeVar("Tables")
TablesOrLoader = Tables | Callable[[], Tables]


def resolve_tables(tables: TablesOrLoader[Tables]) -> Tables:
    return tables() if callable(tables) else tables


def write_delivery(df: DataFrame, inbox: str, name: str) -> None:
    """Atomically write ``df`` to an inbox as a single delivery."""
    delivery_path = SharedPath(df.sparkSession, inbox) / name
    delivery_path.publish(lambda tmp_path: df.write.parquet(str(tmp_path)))


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Read an inbox as a streaming DataFrame, including files of any age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(inbox, recursiveFileLookup=True)


def get_delivery_name(spark: SparkSession, inbox: str) -> Column:
    """Return a column with the delivery name of each row from :func:`read_inbox`."""
    depth = len(
        [part for part in SharedPath(spark, inbox).qualified().split("/") if part]
    )
    return get(split("_metadata.file_path", "/+"), depth)


def start_job(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the named job's checkpoint.

    With a ``trigger_interval`` such as ``"5 minutes"`` the job runs indefinitely; without one it
    processes the available data and stops. Checkpoints are stored in the warehouse alongside the
    output tables. After a failure, the last batch is replayed.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_progress/{name}"
    ).start()
