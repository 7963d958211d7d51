"""A trial run of warehouse publishing against a folder of source tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterflow.execution import materialize, run_concurrently, create_scratch_folder
from meterflow.functions.times import month_start, time_literal
from meterflow.plans.billing.load import sync_billing
from meterflow.plans.billing.queries import NIGHTLY_SCHEDULE
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.publishing.editions import publish_tables, read_published
from meterflow.plans.weather.load import load_weather
from meterflow.sources.tables import read_tables
from meterflow.sources.warehouse import Warehouse

# Per table: the date column to group by month, and the expression to sum for the control total.
CONTROL_TOTAL_SPECS = {
    "usage_data": (
        "billing_date",
        "coalesce(billed_amount, 0) + coalesce(billed_demand, 0)",
    ),
    "observations": ("measurement_time", "try_cast(temperature AS decimal(38,3))"),
    "accounts": ("last_export", "accountno"),
    "locations": ("last_export", "location_id"),
}


def _compute_control_totals(
    spark: SparkSession, destination: str, name: str, edition: int
) -> DataFrame:
    date_col, amount_expr = CONTROL_TOTAL_SPECS[name]
    return (
        read_published(spark, destination, name)
        .groupBy(month_start(date_col).alias("row_month"))
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"coalesce(sum(CAST({amount_expr} AS decimal(38,3))), 0) AS control_total"
            ),
        )
        .selectExpr(f"{edition} AS edition", f"'{name}' AS table_name", "*")
    )
