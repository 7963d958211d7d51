"""Data quality audits that report which records the billing load drops or misstates, and why."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, get, lit, when

from meterflow.functions.times import time_literal
from meterflow.operators.joins import lookup_join
from meterflow.plans.billing.extract import (
    BILL_KEY,
    HISTORY_START,
    OPENING_KEY,
    billed_periods,
    billed_readings,
    register_types,
)
from meterflow.plans.billing.load import (
    DEMAND_KEY,
    MONTHLY_LOOKBACK_DAYS,
    NIGHTLY_LOOKBACK_DAYS,
)
from meterflow.plans.billing.source import BillingSource

# Maps each key column in the billing system to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "billing_summary.bill_id": ["invoice_master.bill_key"],
    "invoice_master.invoiceno": ["meter_reading.bill_id"],
    "meter_reading.reading_id": [
        "meters_to_bill.frommeterreadingid",
        "meters_to_bill.tometerreadingid",
        "account_usage.reading_id",
    ],
    "account_master.accountno": [
        "invoice_master.accountno",
        "meters_to_bill.accountno",
        "account_usage.accountno",
    ],
}

# The stages at which the extract can drop a bill, in order, followed by the success state.
DROP_STAGES = [
    "out_of_range",
    "no_invoice",
    "no_reading",
    "no_meter_link",
    "no_register",
    "no_usage",
    "no_opening",
    "extracted",
]
_STAGE_INDEX = {name: index for index, name in enumerate(DROP_STAGES)}


def summarize_rejects(quarantined: DataFrame, bills: DataFrame) -> DataFrame:
    """Count rejected rows per bill key and flag whether another bill is loaded for that key."""
    valid_counts = bills.filter("reading_date IS NOT NULL").groupBy(BILL_KEY).count()
    return (
        quarantined.groupBy(*BILL_KEY, "reason")
        .agg(
            expr("count(*) AS rejected_rows"),
            expr("sum(billed_amount) AS rejected_amount"),
        )
        .join(valid_counts, BILL_KEY, "left")
        .selectExpr(
            *BILL_KEY,
            "rejected_rows",
            "rejected_amount",
            "reason",
            "count IS NOT NULL AS key_loaded",
        )
    )


def find_lookback_misses(
    billing_summary: DataFrame,
    invoice_master: DataFrame,
    nightly_days: int = NIGHTLY_LOOKBACK_DAYS,
    monthly_days: int = MONTHLY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return late-arriving bills the nightly lookback misses and any monthly run that loads them."""
    late_bills = billing_summary.selectExpr(
        "bill_id",
        "to_date(dts) AS billing_date",
        "to_date(posted_at) AS posted_on",
        "datediff(posted_at, dts) AS delay_days",
        "date_add(last_day(posted_at), 1) AS monthly_run",
    ).filter(f"delay_days >= {nightly_days}")
    amounts = (
        invoice_master.withColumnRenamed("bill_key", "bill_id")
        .join(late_bills, "bill_id", "left_semi")
        .groupBy("bill_id")
        .agg(expr("sum(amount) AS amount"))
    )
    in_monthly_lookback = f"datediff(monthly_run, billing_date) <= {monthly_days}"
    return late_bills.join(amounts, "bill_id", "left").selectExpr(
        "bill_id",
        "billing_date",
        "posted_on",
        "delay_days",
        f"IF({in_monthly_lookback}, monthly_run, NULL) AS caught_on",
        "coalesce(amount, 0) AS amount",
    )


def diagnose_dropped_bills(
    source: BillingSource, start: date = HISTORY_START
) -> DataFrame:
    """For each bill the extract's inner joins drop, return the first stage that leaves it no rows.

    The joins are traced in reverse, and each level keeps only the furthest stage reached by any of
    its rows. This avoids fan-out regardless of how many lines or meters a bill has.
    """
    read_invoices = (
        billed_readings(source).selectExpr("invoiceno", "true AS is_read").distinct()
    )
    invoices = lookup_join(
        source.invoice_master.select("bill_key", "invoiceno", "accountno").distinct(),
        _furthest_period_stage(source),
        ["invoiceno", "accountno"],
    )
    fallback_stage = (
        f"IF(is_read, {_STAGE_INDEX['no_meter_link']}, {_STAGE_INDEX['no_reading']})"
    )
    bill_stages = (
        lookup_join(
            invoices, read_invoices.filter("invoiceno IS NOT NULL"), ["invoiceno"]
        )
        .groupBy(expr("bill_key AS bill_id"))
        .agg(expr(f"max(coalesce(stage, {fallback_stage})) AS stage"))
    )
    stage = when(
        col("dts") >= time_literal(start),
        coalesce("stage", lit(_STAGE_INDEX["no_invoice"])),
    ).otherwise(_STAGE_INDEX["out_of_range"])
    return (
        source.billing_summary.join(bill_stages, "bill_id", "left")
        .withColumn("reason", get(lit(DROP_STAGES), stage))
        .filter("reason <> 'extracted'")
        .selectExpr("bill_id", "to_date(dts) AS billing_date", "reason")
    )


def _furthest_period_stage(source: BillingSource) -> DataFrame:
    """Return the furthest stage reached by each invoice and account that has a billed period."""
    openings = source.account_usage.selectExpr(
        "reading_id AS opening_id", "rate_code", "usage_type", "true AS is_opened"
    )
    types = register_types(source.code_lists).selectExpr("*", "true AS is_register")
    registers = (
        billed_readings(source)
        .join(billed_periods(source), ["reading_id", "meterno"])
        .selectExpr("*", "inline_outer(details)")
        .selectExpr("*", "size(usages) > 0 AS has_usage")
        .join(types, "rate_item_type_id", "left")
    )
    stage = f"""CASE WHEN is_register IS NULL THEN {_STAGE_INDEX["no_register"]}
                     WHEN has_usage IS NOT TRUE THEN {_STAGE_INDEX["no_usage"]}
                     WHEN is_opened IS NULL THEN {_STAGE_INDEX["no_opening"]}
                     ELSE {_STAGE_INDEX["extracted"]} END"""
    return (
        lookup_join(registers, openings.dropna().distinct(), OPENING_KEY)
        .groupBy("invoiceno", "accountno")
        .agg(expr(f"max({stage}) AS stage"))
    )


def reconcile_amounts(
    source: BillingSource, usage_data: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return the accounts and billing dates where the stored and invoiced amounts differ."""
    bills = source.billing_summary.filter(col("dts") >= time_literal(start)).selectExpr(
        "bill_id AS bill_key", "to_date(dts) AS billing_date"
    )
    invoiced = (
        source.invoice_master.filter("accountno IS NOT NULL")
        .groupBy("bill_key", expr("accountno AS account_number"))
        .agg(expr("sum(amount) AS amount"))
        .join(bills, "bill_key")
        .groupBy(BILL_KEY)
        .agg(expr("count(*) AS bills"), expr("coalesce(sum(amount), 0) AS invoiced"))
    )
    stored = usage_data.selectExpr(*BILL_KEY, "coalesce(billed_amount, 0) AS stored")
    return (
        invoiced.join(stored, BILL_KEY, "left")
        .filter("stored IS DISTINCT FROM invoiced")
        .selectExpr(
            *BILL_KEY,
            "bills",
            "CAST(invoiced AS decimal(28,2)) AS invoiced_amount",
            "CAST(coalesce(stored, 0) AS decimal(28,2)) AS stored_amount",
            "CAST(coalesce(stored, 0) - invoiced AS decimal(28,2)) AS difference",
            """CASE WHEN stored IS NULL THEN 'not_loaded'
                    WHEN stored > invoiced THEN 'overstated'
                    ELSE 'understated' END AS finding""",
        )
    )


def find_unmatched_demand(
    demand_per_day: DataFrame, usage_data: DataFrame
) -> DataFrame:
    """Return billed demand that the load skips because no stored bill has the same reading date.

    ``nearest_reading_date`` is the closest reading date among the account's stored bills, with ties
    going to the earlier date. The window holds at most two rows per account and day.
    """
    reading_dates = usage_data.selectExpr(
        *DEMAND_KEY, "reading_date AS billed_on"
    ).distinct()
    asc_window = Window.partitionBy("account_number").orderBy("reading_date")
    desc_window = Window.partitionBy("account_number").orderBy(desc("reading_date"))
    nearest_date = """IF(datediff(later, reading_date) < datediff(reading_date, earlier),
                    later, coalesce(earlier, later))"""
    return (
        demand_per_day.unionByName(reading_dates, allowMissingColumns=True)
        .withColumn("earlier", F.max("billed_on").over(asc_window))
        .withColumn("later", F.min("billed_on").over(desc_window))
        .filter("earlier IS DISTINCT FROM reading_date")
        .selectExpr(*DEMAND_KEY, "demand", f"{nearest_date} AS nearest_reading_date")
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count null and orphaned values in each foreign key column, given as ``table.column``."""
    checks = [
        _check_foreign_key(tables, key, columns)
        for key, columns in foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def _check_foreign_key(
    tables: Mapping[str, DataFrame], key: str, fk_columns: Sequence[str]
) -> DataFrame:
    """Count a key and its foreign keys by value, using one partial aggregation and no join."""

    def select_values(index: int, name: str) -> DataFrame:
        table, column = name.split(".")
        return tables[table].selectExpr(f"{column} AS value", f"{index} AS side")

    indexed_columns = list(enumerate([key, *fk_columns]))
    value_counts = (
        reduce(
            DataFrame.union,
            [select_values(index, name) for index, name in indexed_columns],
        )
        .groupBy("value")
        .agg(
            *(
                expr(f"count_if(side = {index}) AS rows_{index}")
                for index, _ in indexed_columns
            )
        )
        .selectExpr("*", "value IS NOT NULL AND rows_0 = 0 AS dangles")
    )
    metrics = ", ".join(
        f"""struct('{name}' AS ref_column,
                   coalesce(sum(rows_{index}), 0) AS total_rows,
                   coalesce(sum(rows_{index}) FILTER (WHERE value IS NULL), 0) AS null_rows,
                   coalesce(sum(rows_{index}) FILTER (WHERE dangles), 0) AS orphan_rows,
                   count_if(dangles AND rows_{index} > 0) AS orphan_values)"""
        for index, name in indexed_columns[1:]
    )
    return value_counts.agg(expr(f"array({metrics}) AS findings")).selectExpr(
        "inline(findings)"
    )
