"""Syncs service exports to the warehouse as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterflow.plans.services.sync import sync_services
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.inbox import (
    TablesOrLoader,
    resolve_tables,
    read_inbox,
    start_job,
)


def start_service_sync(
    inbox: str,
    meters: TablesOrLoader[DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert accounts and locations, mark missing accounts and assign routes for each export.

    Exports are never split across deliveries, nor deliveries across micro-batches, so an account
    is never marked missing because of a partially received export.
    """

    def process_batch(exports: DataFrame, batch_id: int) -> None:
        sync_services(exports, warehouse, resolve_tables(meters))

    exports = read_inbox(warehouse.spark, inbox, SCHEMAS["service_export"])
    return start_job("service_sync", exports, process_batch, warehouse, every)
