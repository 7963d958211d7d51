"""Entry points that run the weather jobs and reports on a folder of source tables.

Load jobs write to a scratch warehouse and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.execution import materialize
from meterflow.functions.times import time_literal
from meterflow.plans.weather import load, reports
from meterflow.plans.weather.parse import LABEL_FIELDS, observations
from meterflow.sources.tables import read_table
from meterflow.sources.warehouse import Warehouse

REPLICATION_DAYS = (date(2016, 1, 1), date(2016, 7, 1), date(2016, 12, 1))
LOGGED_FROM = date(2016, 12, 1)
RELOADED_DAYS = (date(2016, 11, 1), date(2016, 12, 14))


def _read_weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_lines")


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pages and return the observation table with its labels decoded."""
    warehouse = Warehouse.scratch(spark)
    load.load_weather(_read_weather_lines(spark, folder), warehouse)
    return load.stored_observations(warehouse)


def weather_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load outcome of each valid line, and flag conflicting duplicates."""
    return load.audit_lines(_read_weather_lines(spark, folder))


def weather_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log of two runs after an initial load: a six-week reload, then a backfill."""
    warehouse = Warehouse.scratch(spark)
    lines = _read_weather_lines(spark, folder)
    load.load_weather(
        lines.filter(col("fetched_at") < time_literal(LOGGED_FROM)), warehouse
    )
    for batch in (lines.filter(col("page_date").between(*RELOADED_DAYS)), lines):
        load.load_weather(batch, warehouse, log=True)
    return warehouse.table(load.RUN_LOG).read()


def weather_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    load.quarantine_lines(_read_weather_lines(spark, folder), warehouse)
    return warehouse.table(load.LINE_QUARANTINE).read()


def weather_backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's date ranges that have no usable page and need a backfill."""
    return reports.find_missing_day_ranges(_read_weather_lines(spark, folder))


def weather_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily temperatures, degree days, rain, wind and most frequent condition per station."""
    return reports.build_daily_summary(observations(_read_weather_lines(spark, folder)))


def weather_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return an hourly temperature series per station, for use with meter data."""
    return reports.resample_hourly_temperatures(
        observations(_read_weather_lines(spark, folder))
    )


def weather_freeze_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's freeze spells, which cause winter peaks and high bills."""
    return reports.find_freeze_spells(observations(_read_weather_lines(spark, folder)))
