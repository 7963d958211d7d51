"""Streaming job that aggregates counter listings into hourly traffic totals per firewall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import materialize
from meterflow.functions.times import year_and_month
from meterflow.operators.merge import filter_after_high_water_mark, last_per_key
from meterflow.plans.counters.listings import (
    DEFAULT_CHAIN,
    FEED,
    PAIR_COUNTERS,
    pair_counters,
)
from meterflow.plans.counters.traffic import (
    CAPTURE_ORDER,
    PAIR_KEY,
    deltas,
    hourly_traffic,
)
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import TableSpec, Warehouse
from meterflow.streaming.inbox import read_inbox, start_job

HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    """origin string, hour_at timestamp_ntz, total_packets bigint, total_bytes bigint,
    deltas bigint, resets bigint, year int, month int""",
    partition_by=("year", "month"),
)
LAST_COUNTERS = TableSpec("last_pair_counters", PAIR_COUNTERS.schema)


def start_hourly_traffic(
    inbox: str,
    warehouse: Warehouse,
    chain: str = DEFAULT_CHAIN,
    every: str | None = None,
) -> StreamingQuery:
    """Update hourly traffic totals from incoming ``landed_files``. Listings must arrive in order.

    Each pair's latest counters are kept as state with no expiry, so a rule that reappears after
    weeks resumes from its previous values. Older listings are ignored because the cumulative
    counters already include their traffic.
    """
    traffic_table = warehouse.table(HOURLY_TRAFFIC)
    state_table = warehouse.table(LAST_COUNTERS)

    def update_traffic(files: DataFrame, batch_id: int) -> None:
        previous = state_table.read()
        incoming = pair_counters(files, chain).distinct()
        new_counters = materialize(
            filter_after_high_water_mark(incoming, previous, PAIR_KEY, CAPTURE_ORDER)
        )
        counters = new_counters.unionByName(previous)
        partitions = traffic_table.partitions_of(
            new_counters.withColumns(year_and_month("captured_at"))
        )
        totals = hourly_traffic(deltas(counters), traffic_table.read(partitions))
        # Commit the counter state last so that a retried batch computes the same deltas.
        traffic_table.replace_partitions(
            totals.withColumns(year_and_month("hour_at")), partitions, batch_id
        )
        state_table.overwrite(last_per_key(counters, PAIR_KEY, CAPTURE_ORDER), batch_id)

    files = read_inbox(warehouse.spark, inbox, SCHEMAS["landed_files"]).filter(
        col("feed") == FEED
    )
    return start_job("hourly_traffic", files, update_traffic, warehouse, every)
