"""Ingests weather pages as they are fetched and replicates temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import materialize
from meterflow.operators.joins import lookup_join
from meterflow.plans.weather.load import load_weather
from meterflow.plans.weather.replica import replicate, with_earlier_mark
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.inbox import get_delivery_name, read_inbox, start_job

TEMPERATURE_SCHEMA = "station string, measurement_time timestamp_ntz, temp_f double, fetched_at timestamp_ntz"


def start_weather_ingest(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store each ``weather_lines`` observation exactly once, even if it is late or duplicated."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        load_weather(lines, warehouse)

    lines = read_inbox(warehouse.spark, inbox, SCHEMAS["weather_lines"])
    return start_job("weather_ingest", lines, process_batch, warehouse, every)


def start_temperature_replica(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Replicate incoming temperatures that are newer than their station's high-water mark.

    Deliveries advance the high-water marks in write order, so the replica is the same whether they
    are processed one at a time or as a backlog after downtime.
    """

    def process_batch(temperatures: DataFrame, batch_id: int) -> None:
        order_key = struct(F.max("written_at").alias("written_at"), "delivery").alias(
            "turn"
        )
        delivery_order = temperatures.groupBy("delivery").agg(order_key)
        sequenced_rows = lookup_join(
            temperatures.drop("written_at").distinct(), delivery_order, ["delivery"]
        )
        new_rows = with_earlier_mark(sequenced_rows, "turn").filter(
            "(measurement_time <= mark) IS NOT TRUE"
        )
        replicate(materialize(new_rows.drop("turn")), warehouse, run_no=batch_id + 1)

    temperatures = read_inbox(warehouse.spark, inbox, TEMPERATURE_SCHEMA).select(
        "*",
        get_delivery_name(warehouse.spark, inbox).alias("delivery"),
        col("_metadata.file_modification_time").alias("written_at"),
    )
    return start_job(
        "temperature_replica", temperatures, process_batch, warehouse, every
    )
