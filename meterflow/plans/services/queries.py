"""Service jobs and reports that run against a folder of source tables.

Sync jobs write to a scratch warehouse and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.execution import create_scratch_folder
from meterflow.plans.services import history, routes
from meterflow.sources.tables import SCHEMAS, read_table
from meterflow.sources.warehouse import Warehouse

TRIAL_ROWS = 1000


def _read_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_export")


def route_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For meters exported with several routes, pair each overridden route with the assigned one."""
    return routes.find_route_conflicts(read_table(spark, folder, "service_meters"))


def service_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return account additions, removals and field changes between consecutive exports."""
    return history.build_change_feed(_read_exports(spark, folder))


def service_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the history table: one row per account and period of unchanged state."""
    warehouse = Warehouse.scratch(spark)
    history.rebuild_history(_read_exports(spark, folder), warehouse)
    return warehouse.table(history.ACCOUNT_HISTORY).read()
