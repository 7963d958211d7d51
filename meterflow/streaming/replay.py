"""Replays historical data through a streaming job to backfill a warehouse or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, to_date
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import run_concurrently, create_scratch_folder
from meterflow.paths import SharedPath

NUM_DELIVERIES = 3


def assign_delivery_by_date(time_col: str, cut_dates: Sequence[date]) -> Column:
    """Return a delivery number that increments at each cut date. Null times map to delivery 0."""
    cut_flags = [
        f"int((to_date({time_col}) >= DATE '{day}') IS TRUE)" for day in cut_dates
    ]
    return expr(" + ".join(["0", *cut_flags]))


def compute_even_cut_dates(
    df: DataFrame, time_col: str, num_deliveries: int = NUM_DELIVERIES
) -> list[date]:
    """Return cut dates that split the distinct dates in ``time_col`` evenly across deliveries."""
    days = sorted(
        day for (day,) in df.select(to_date(time_col)).dropna().distinct().collect()
    )
    return (
        [days[len(days) * n // num_deliveries] for n in range(1, num_deliveries)]
        if days
        else []
    )


def assign_deliveries_by_time(
    df: DataFrame, time_col: str, cut_dates: Sequence[date] = ()
) -> DataFrame:
    """Assign rows to deliveries by date, splitting at ``cut_dates`` or evenly if none are given."""
    return df.withColumn(
        "delivery",
        assign_delivery_by_date(
            time_col, cut_dates or compute_even_cut_dates(df, time_col)
        ),
    )


def assign_deliveries_by_hash(
    df: DataFrame, *columns: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Assign rows to deliveries by a hash of ``columns`` to simulate late-arriving data."""
    return df.withColumn("delivery", pmod(F.hash(*columns), num_deliveries))


def replay(start_query: Callable[..., StreamingQuery], *source_dfs: DataFrame) -> None:
    """Replay the sources through a job one ``delivery`` at a time, restarting it for each.

    ``start_query`` takes one inbox per source and starts a query that stops once it has processed
    all available data.
    """
    spark = source_dfs[0].sparkSession
    root = SharedPath(spark, create_scratch_folder(spark, "replay"))
    staging_dirs = [root / f"queue-{index}" for index in range(len(source_dfs))]
    inboxes = [root / f"inbox-{index}" for index in range(len(source_dfs))]
    run_concurrently(
        spark,
        *(
            partial(df.write.partitionBy("delivery").parquet, str(staging_dir))
            for df, staging_dir in zip(source_dfs, staging_dirs)
        ),
    )
    for inbox in inboxes:
        inbox.make_folder()
    deliveries = {
        name for staging_dir in staging_dirs for name in staging_dir.subfolders()
    }
    for delivery in sorted(deliveries, key=lambda name: int(name.partition("=")[2])):
        for staging_dir, inbox in zip(staging_dirs, inboxes):
            if (staging_dir / delivery).exists():
                (staging_dir / delivery).move_to(inbox / delivery.replace("=", "-"))
        start_query(*map(str, inboxes)).awaitTermination()
