"""Queries that run the streaming jobs on a folder of source tables.

Each query replays its source table into a scratch warehouse as several deliveries, stopping and
restarting the job after each one, and returns the job's final stored output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.billing.load import USAGE_DATA
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.counters import listings
from meterflow.plans.outages import polls
from meterflow.plans.outages.current import read_current
from meterflow.plans.outages.publish import OUTAGE_SUMMARY
from meterflow.plans.weather.load import stored_observations
from meterflow.plans.weather.parse import observations
from meterflow.sources.tables import read_feed, read_table, read_tables
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming import billing, counters, outages, overdue, services, weather
from meterflow.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_time,
    replay,
)

REPLICA_DELIVERY_DAYS = (
    date(2015, 7, 1),
    date(2016, 1, 1),
    date(2016, 7, 1),
    date(2016, 12, 1),
)


def stream_weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream weather pages in fetch order and return the observation table."""
    warehouse = Warehouse.scratch(spark)
    lines = assign_deliveries_by_time(
        read_table(spark, folder, "weather_lines"), "fetched_at"
    )
    replay(partial(weather.start_weather_ingest, warehouse=warehouse), lines)
    return stored_observations(warehouse)


def stream_billing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bills in posting order and return ``usage_data`` without billed demand."""
    warehouse = Warehouse.scratch(spark)
    source = BillingSource.read(spark, folder)
    start_query = partial(billing.start_bill_load, source=source, warehouse=warehouse)
    replay(start_query, assign_deliveries_by_time(source.billing_summary, "posted_at"))
    usage = warehouse.table(USAGE_DATA).read()
    return usage.drop("billed_demand").withColumnRenamed("loaded_on", "posted_on")


def stream_demand_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stream usage rows out of order and return billed demand per account and day."""
    warehouse = Warehouse.scratch(spark)
    usage = assign_deliveries_by_hash(
        read_table(spark, folder, "account_usage"), "reading_id", "usage_qty"
    )
    replay(partial(billing.start_demand_update, warehouse=warehouse), usage)
    daily_demand = warehouse.table(billing.DAILY_DEMAND).read()
    return daily_demand.selectExpr(
        "account_number",
        "reading_date AS reading_day",
        "reading_time",
        "demand AS billed_demand",
    )


def stream_overdue_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream readings and bills and return the readings with no bill posted within seven days."""
    warehouse = Warehouse.scratch(spark)
    readings, bills, invoices = read_tables(
        spark, folder, "meter_reading", "billing_summary", "invoice_master"
    )
    start_query = partial(
        overdue.start_overdue_watch, invoice_master=invoices, warehouse=warehouse
    )
    replay(
        start_query,
        assign_deliveries_by_time(readings, "reading_date"),
        assign_deliveries_by_time(bills, "posted_at"),
    )
    overdue.flush_pending_readings(warehouse)
    return warehouse.table(overdue.OVERDUE_READINGS).read()


def _replay_poll_publishing(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    code_lists = read_table(spark, folder, "code_lists")
    start_query = partial(
        outages.start_outage_publishing, code_lists=code_lists, warehouse=warehouse
    )
    replay(
        start_query,
        assign_deliveries_by_hash(read_feed(spark, folder, polls.FEED), "file_id"),
    )
    return warehouse


def stream_outage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream polls out of order, storing and publishing each, and return the outage summary."""
    return _replay_poll_publishing(spark, folder).table(OUTAGE_SUMMARY).read()


def stream_outage_current(spark: SparkSession, folder: str) -> DataFrame:
    """Stream polls out of order and return each cooperative's current outage map document."""
    warehouse = _replay_poll_publishing(spark, folder)
    return read_current(warehouse, f"{warehouse.root}/outage_xml/current")


def stream_outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts raised when a county's outage became major and cleared on restoration."""
    warehouse = Warehouse.scratch(spark)
    code_lists = read_table(spark, folder, "code_lists")
    start_query = partial(
        outages.start_outage_alerts, code_lists=code_lists, warehouse=warehouse
    )
    replay(
        start_query,
        assign_deliveries_by_time(read_feed(spark, folder, polls.FEED), "modified_at"),
    )
    return warehouse.table(outages.OUTAGE_ALERTS).read()


def stream_outage_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream polls out of order and return total and rejected counts per cooperative and day."""
    warehouse = Warehouse.scratch(spark)
    code_lists = read_table(spark, folder, "code_lists")
    start_query = partial(
        outages.start_feed_health, code_lists=code_lists, warehouse=warehouse
    )
    replay(
        start_query,
        assign_deliveries_by_hash(read_feed(spark, folder, polls.FEED), "file_id"),
    )
    return warehouse.table(outages.FEED_HEALTH).read()


def stream_counter_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stream counter listings in arrival order and return hourly traffic per firewall."""
    warehouse = Warehouse.scratch(spark)
    files = assign_deliveries_by_time(
        read_feed(spark, folder, listings.FEED), "modified_at"
    )
    replay(partial(counters.start_hourly_traffic, warehouse=warehouse), files)
    return warehouse.table(counters.HOURLY_TRAFFIC).read().drop("year", "month")
