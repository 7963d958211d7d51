"""Billed energy filters and aggregations shared by the usage reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterflow.functions.times import month_start
from meterflow.plans.billing.extract import IS_BILLED


def filter_billed_energy(account_usage: DataFrame, *required_cols: str) -> DataFrame:
    """Return the billed kWh rows where ``usage_qty`` and all ``required_cols`` are non-null."""
    billed_energy = account_usage.filter(f"{IS_BILLED} AND type_name = 'kWh'")
    return billed_energy.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ["usage_qty", *required_cols])
    )


def aggregate_monthly_energy(account_usage: DataFrame) -> DataFrame:
    """Sum billed ``kwh`` per ``accountno`` and ``usage_month``.

    Each account has one row per month regardless of its meter count, so downstream per-account
    windows and arrays are bounded by the number of months.
    """
    return (
        filter_billed_energy(account_usage, "accountno", "reading_date")
        .groupBy("accountno", month_start("reading_date").alias("usage_month"))
        .agg(expr("sum(usage_qty) AS kwh"))
    )
