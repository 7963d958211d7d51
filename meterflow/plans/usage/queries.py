"""Usage reports and models that run against a folder of source tables.

Sketches and models are written to a scratch warehouse and read back before use.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.usage import anomalies, estimates, forecast, reports, segments
from meterflow.plans.usage.response import aggregate_period_weather
from meterflow.plans.weather.queries import weather_daily_summary
from meterflow.sources.tables import read_table, read_tables
from meterflow.sources.warehouse import Warehouse


def _read_usage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_usage")


def high_usage_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find account-months with over three times the recent median usage, for pre-billing review."""
    return reports.find_high_usage(_read_usage(spark, folder))


def zero_usage_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely stopped meters: three or more consecutive billed readings with zero usage."""
    return reports.find_zero_usage_streaks(
        *read_tables(spark, folder, "account_usage", "meter_reading")
    )


def usage_by_service_status(spark: SparkSession, folder: str) -> DataFrame:
    """Sum energy by account status at read time, to expose usage on final or unlisted accounts."""
    return reports.aggregate_by_service_status(
        *read_tables(spark, folder, "account_usage", "service_export")
    )


def usage_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each account's monthly usage year over year, with a trailing twelve-month total."""
    return reports.compare_year_over_year(_read_usage(spark, folder))


def top_accounts_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by energy usage for each rate code and year."""
    return reports.get_top_accounts(_read_usage(spark, folder))


def usage_block_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bill-frequency table for rate design."""
    return reports.compute_block_frequency(_read_usage(spark, folder))


def approx_usage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of billed energy per rate code and month."""
    return estimates.estimate_usage_percentiles(_read_usage(spark, folder))


def approx_billed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct billed accounts per month, per year and overall."""
    warehouse = Warehouse.scratch(spark)
    estimates.store_account_sketches(_read_usage(spark, folder), warehouse)
    return estimates.estimate_billed_accounts(
        warehouse.table(estimates.ACCOUNT_SKETCHES).read()
    )


def load_research_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic 10% sample of accounts per rate code, weighted for a load study."""
    return estimates.draw_stratified_sample(_read_usage(spark, folder))


def usage_forecast(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2016, 7, 1),
    num_months: int = 6,
) -> DataFrame:
    """Forecast each account's energy usage from ``first_month`` on, training on earlier months."""
    warehouse = Warehouse.scratch(spark)
    period_weather = aggregate_period_weather(weather_daily_summary(spark, folder))
    usage, accounts = read_tables(spark, folder, "account_usage", "account_master")
    forecast.train(usage, accounts, period_weather, warehouse, before=first_month)
    return forecast.predict(period_weather, warehouse, first_month, num_months)


def usage_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into five seasonal segments, such as winter heating or summer cooling."""
    return segments.segment_accounts(
        _read_usage(spark, folder), Warehouse.scratch(spark)
    )


def meter_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every meter for likely tampering or failure, with supporting metrics."""
    tables = read_tables(
        spark, folder, "account_usage", "meter_reading", "account_master"
    )
    return anomalies.score_meters(
        *tables, aggregate_period_weather(weather_daily_summary(spark, folder))
    )


def meter_finding_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often inspections confirm a fault for each type of anomaly finding."""
    inspections = read_table(spark, folder, "meter_inspections")
    return anomalies.compute_hit_rates(meter_anomaly_scores(spark, folder), inspections)
