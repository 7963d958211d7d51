"""Extract bill facts and billed demand from the billing system's source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from meterflow.functions.times import time_literal
from meterflow.operators.joins import broadcast_if_small
from meterflow.operators.merge import last_per_key
from meterflow.plans.billing.source import BillingSource
from meterflow.sources.tables import get_code_list

HISTORY_START = date(2015, 1, 1)

# Predicates for how the billing system flags billed rows, demand registers and demand usage.
IS_BILLED = "billed = 'Y'"
IS_NOT_DEMAND_CLASS = "description <> 'KW'"
IS_DEMAND_USAGE = "type_name = 'kW - Demand'"

BILL_KEY = ["account_number", "billing_date"]
BILL_COLUMNS = [
    *BILL_KEY,
    "reading_date",
    "billed_amount",
    "billed_usage",
    "billed_reading",
    "billing_cycle",
    "billing_days",
]
OPENING_KEY = ["opening_id", "rate_code", "usage_type"]


def register_types(
    code_lists: DataFrame, class_filter: str = IS_NOT_DEMAND_CLASS
) -> DataFrame:
    """Return ``rate_item_type_id, usage_type`` for types whose reading class matches the filter."""
    classes = get_code_list(code_lists, "reading_class").filter(class_filter)
    types = get_code_list(code_lists, "rate_item_type").join(
        classes.selectExpr("code AS parent_code"), "parent_code", "left_semi"
    )
    return broadcast_if_small(
        types.selectExpr("code AS rate_item_type_id", "description AS usage_type")
    )


def billed_readings(source: BillingSource) -> DataFrame:
    """Return billed meter readings, aliasing ``bill_id`` (an invoice number) to ``invoiceno``."""
    return source.meter_reading.filter(IS_BILLED).selectExpr(
        "reading_id",
        "bill_id AS invoiceno",
        "meterno",
        "reading_date AS read_at",
        "rate_code",
        "details",
    )


def billed_periods(source: BillingSource) -> DataFrame:
    """Return each account's billed periods (``opening_id`` to ``reading_id``) with row counts."""
    return (
        source.meters_to_bill.filter(IS_BILLED)
        .withColumnsRenamed(
            {"frommeterreadingid": "opening_id", "tometerreadingid": "reading_id"}
        )
        .groupBy("reading_id", "meterno", "accountno", "opening_id")
        .agg(expr("count(*) AS period_rows"))
    )


def billed_registers(source: BillingSource, start: date) -> DataFrame:
    """Join bills dated on or after ``start`` to their register usage, excluding demand registers.

    Each usage row carries the full invoice amount, and duplicate source rows multiply that amount,
    matching how the warehouse's history was built. Duplicates are therefore counted before the
    joins and applied as a multiplier, which gives the same sums without join fan-out.
    """
    bills = source.billing_summary.filter(col("dts") >= time_literal(start))
    invoices = (
        source.invoice_master.groupBy("bill_key", "invoiceno", "accountno")
        .agg(expr("CAST(sum(amount) AS decimal(18,2)) AS invoiced"))
        .join(bills.withColumnRenamed("bill_id", "bill_key"), "bill_key")
    )
    openings = (
        source.account_usage.withColumnRenamed("reading_id", "opening_id")
        .groupBy(*OPENING_KEY, expr("to_date(reading_date) AS opened_on"))
        .agg(expr("count(*) AS opening_rows"))
    )
    # Flatten and filter the registers first: this shuffles far less data than the nested details.
    usages = (
        billed_readings(source)
        .selectExpr("*", "inline(details)")
        .join(register_types(source.code_lists), "rate_item_type_id")
        .selectExpr("*", "explode(usages) AS usage")
    )
    # Join invoices last so that no shuffle carries both their columns and the opening key.
    registers = (
        usages.join(billed_periods(source), ["reading_id", "meterno"])
        .join(openings, OPENING_KEY)
        .selectExpr(
            "*",
            "datediff(read_at, opened_on) AS billing_days",
            "period_rows * opening_rows AS repeats",
        )
    )
    return registers.join(invoices, ["invoiceno", "accountno"]).selectExpr(
        "accountno AS account_number",
        "dts AS billed_at",
        "posted_at",
        "read_at",
        "usage",
        "coalesce(reading_value, 0) AS billed_reading",
        "cycle_no AS billing_cycle",
        "billing_days",
        "CAST(invoiced * repeats AS decimal(18,2)) AS amount",
    )


def aggregate_bills(registers: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate register rows into bills with ``BILL_COLUMNS``, ``billed_at`` and ``apart_by``.

    Rows are grouped by their full timestamps and unrounded usage, and only then truncated to dates
    and whole units. The result may therefore contain apparent duplicates.
    """
    grain = ["account_number", "billed_at", "read_at", "usage", "billed_reading"]
    return (
        registers.groupBy(*grain, "billing_cycle", "billing_days", *apart_by)
        .agg(expr("CAST(sum(amount) AS decimal(18,2)) AS billed_amount"))
        .selectExpr(
            "*",
            "to_date(billed_at) AS billing_date",
            "to_date(read_at) AS reading_date",
            "CAST(floor(usage) AS bigint) AS billed_usage",
        )
        .selectExpr(*BILL_COLUMNS, "billed_at", *apart_by)
    )


def extract_bills(
    source: BillingSource,
    start: date = HISTORY_START,
    apart_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Extract the amount, usage, meter reading, cycle and days of bills on or after ``start``.

    ``apart_by`` defines extra columns that are added to the register rows as grouping keys.
    """
    registers = billed_registers(source, start)
    if apart_by:
        return aggregate_bills(registers.withColumns(dict(apart_by)), list(apart_by))
    return aggregate_bills(registers)


def extract_demand(account_usage: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Sum billed kW demand per ``account_number`` and ``reading_time``, on or after ``start``."""
    return (
        account_usage.filter(f"{IS_BILLED} AND {IS_DEMAND_USAGE}")
        .filter(col("reading_date") >= time_literal(start))
        .withColumnsRenamed(
            {"accountno": "account_number", "reading_date": "reading_time"}
        )
        .groupBy("account_number", "reading_time")
        .agg(expr("CAST(sum(usage_qty) AS decimal(18,3)) AS demand"))
    )


def daily_demand(demand: DataFrame) -> DataFrame:
    """Return the latest demand per account and ``reading_date``.

    A re-read is a correction, so it replaces the earlier value instead of adding to it.
    """
    dated_demand = demand.filter("account_number IS NOT NULL").selectExpr(
        "*", "to_date(reading_time) AS reading_date"
    )
    return last_per_key(
        dated_demand, ["account_number", "reading_date"], ["reading_time"]
    )
