"""Streaming jobs that load posted bills and incrementally update daily demand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from meterflow.execution import materialize, run_concurrently
from meterflow.functions.times import year_and_month
from meterflow.operators.joins import get_column_bounds
from meterflow.operators.merge import find_new_rows
from meterflow.plans.billing.extract import (
    BILL_KEY,
    HISTORY_START,
    billed_registers,
    daily_demand,
    extract_demand,
    aggregate_bills,
)
from meterflow.plans.billing.load import (
    BILL_PRECEDENCE,
    NIGHTLY_LOOKBACK_DAYS,
    USAGE_DATA,
    deduplicate_bills,
    quarantine_bills,
)
from meterflow.plans.billing.source import BillingSource
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import StoredTable, TableSpec, Warehouse
from meterflow.streaming.inbox import (
    TablesOrLoader,
    resolve_tables,
    read_inbox,
    start_job,
)

BILL_FEED = TableSpec("bill_feed", SCHEMAS["billing_summary"], month_of="posted_at")
DAILY_DEMAND = TableSpec(
    "daily_demand",
    """account_number bigint, reading_date date, reading_time timestamp_ntz, demand decimal(18,3),
    year int, month int""",
    partition_by=("year", "month"),
)


def start_bill_dedup(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate overlapping ``billing_summary`` extracts into the ``bill_feed`` table.

    Each delivery is compared only with existing rows in its own ``posted_at`` range, so the cost
    does not grow with history and bills can arrive arbitrarily late.
    """
    feed_table = warehouse.table(BILL_FEED)

    def append_new_bills(extracts: DataFrame, batch_id: int) -> None:
        feed_table.append_absent(extracts.distinct(), ["bill_id"], "posted_at")

    extracts = read_inbox(warehouse.spark, inbox, SCHEMAS["billing_summary"])
    return start_job("bill_feed", extracts, append_new_bills, warehouse, every)


def start_bill_load(
    inbox: str,
    source: TablesOrLoader[BillingSource],
    warehouse: Warehouse,
    start: date = HISTORY_START,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Stream ``billing_summary`` rows into ``usage_data``, using ``source`` for the other tables.

    Deliveries must contain complete posting days and arrive in order. A bill is loaded if it falls
    within the lookback window of the nightly run after its posting. The earliest posting day takes
    precedence for each key, so the result does not depend on delivery boundaries. ``loaded_on`` is
    set to that posting day.
    """
    table = warehouse.table(USAGE_DATA)

    def load_bills(summaries: DataFrame, batch_id: int) -> None:
        dated_summaries = summaries.distinct().withColumn(
            "posted_at", to_date("posted_at")
        )
        batch_source = replace(
            resolve_tables(source), billing_summary=dated_summaries
        ).narrowed()
        registers = billed_registers(batch_source, start).withColumnRenamed(
            "posted_at", "loaded_on"
        )
        bills = materialize(aggregate_bills(registers, apart_by=["loaded_on"]))
        new_bills = _filter_new_bills(table, bills)
        run_concurrently(
            warehouse.spark,
            partial(quarantine_bills, warehouse, bills),
            partial(
                table.append,
                deduplicate_bills(new_bills, ["loaded_on", *BILL_PRECEDENCE]),
            ),
        )

    summaries = read_inbox(warehouse.spark, inbox, SCHEMAS["billing_summary"])
    within_lookback = summaries.filter(f"datediff(posted_at, dts) < {lookback_days}")
    return start_job("bill_load", within_lookback, load_bills, warehouse, every)


def _filter_new_bills(table: StoredTable, bills: DataFrame) -> DataFrame:
    """Return bills with new keys. Bills dated after the latest existing one skip the join."""
    existing = table.read_between(
        "billing_date", *get_column_bounds(bills, "billing_date")
    )
    _, max_date = get_column_bounds(existing, "billing_date")
    is_later = max_date.isNull() | (col("billing_date") > max_date)
    return bills.filter(is_later).union(
        find_new_rows(bills.filter(~is_later), existing, BILL_KEY)
    )


def start_demand_update(
    inbox: str,
    warehouse: Warehouse,
    start: date = HISTORY_START,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily demand per account from ``account_usage`` rows, which may arrive out of order.

    Demand is the sum of the rows at the day's latest reading time, across all deliveries. Earlier
    readings are ignored. Only the month partitions affected by a delivery are rewritten.
    """
    table = warehouse.table(DAILY_DEMAND)
    month_columns = year_and_month("reading_time")

    def upsert_demand(usage: DataFrame, batch_id: int) -> None:
        new_demand = extract_demand(usage, start)
        partitions = table.partitions_of(new_demand.withColumns(month_columns))
        totals = (
            new_demand.union(table.read(partitions).select(new_demand.columns))
            .groupBy("account_number", "reading_time")
            .agg(F.sum("demand").alias("demand"))
        )
        table.replace_partitions(
            daily_demand(totals).withColumns(month_columns), partitions, batch_id
        )

    usage = read_inbox(warehouse.spark, inbox, SCHEMAS["account_usage"])
    return start_job("demand_update", usage, upsert_demand, warehouse, every)
