"""Outage jobs and reports, run on a folder of source tables.

Output tables and files are written to a scratch folder by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from meterflow.execution import materialize, create_scratch_folder
from meterflow.operators.joins import get_column_bounds
from meterflow.plans.outages import history, polls, publish, risk
from meterflow.plans.weather.parse import observations
from meterflow.plans.weather.reports import build_daily_summary
from meterflow.sources.tables import read_feed, read_table
from meterflow.sources.warehouse import Warehouse


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, folder, polls.FEED), read_table(spark, folder, "code_lists")


def _read_weather_for_polls(
    spark: SparkSession, folder: str, files: DataFrame
) -> DataFrame:
    """Read observations from the day before the first poll through the day of the last poll."""
    min_date, max_date = map(to_date, get_column_bounds(files, "modified_at"))
    all_weather = observations(read_table(spark, folder, "weather_lines"))
    return all_weather.filter(
        to_date("measurement_time").between(min_date - 1, max_date)
    )


def outage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load polls and return the stored summary of meters out and served, by county and in total."""
    warehouse = Warehouse.scratch(spark)
    publish.load_polls(*_read_inputs(spark, folder), warehouse)
    return warehouse.table(publish.OUTAGE_SUMMARY).read()


def outage_xml_publish(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Publish and return the XML document for each accepted poll."""
    validated = publish.validate_and_materialize(*_read_inputs(spark, folder))
    return publish.publish_xml(
        validated, path or f"{create_scratch_folder(spark, 'export')}/outages"
    )


def outage_poll_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid polls and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    publish.quarantine_polls(
        polls.validate_polls(*_read_inputs(spark, folder)), warehouse
    )
    return warehouse.table(publish.POLL_QUARANTINE).read().drop("body")


def outage_unknown_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Return county names in the feed that are not configured and so are excluded from totals."""
    files, code_lists = _read_inputs(spark, folder)
    return polls.find_unknown_counties(
        polls.validate_polls(files, code_lists), code_lists
    )


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's outage episodes, from start to restoration."""
    return history.find_outage_episodes(
        polls.validate_polls(*_read_inputs(spark, folder))
    )


def outage_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly reliability indices for each cooperative."""
    return history.compute_reliability_indices(
        polls.validate_polls(*_read_inputs(spark, folder))
    )


def outage_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return county outage counts enriched with the weather as of the poll time."""
    files, code_lists = _read_inputs(spark, folder)
    weather = _read_weather_for_polls(spark, folder, files)
    return history.with_weather(
        polls.validate_polls(files, code_lists), code_lists, weather
    )


def outage_risk_model(
    spark: SparkSession, folder: str, split_date: date = date(2016, 12, 1)
) -> DataFrame:
    """Train the risk model on county-days before ``split_date`` and score the remaining ones."""
    files, code_lists = _read_inputs(spark, folder)
    weather = build_daily_summary(_read_weather_for_polls(spark, folder, files))
    county_days = materialize(
        risk.build_county_day_features(
            polls.validate_polls(files, code_lists), code_lists, weather
        )
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/outage_risk"
    risk.train(county_days.filter(col("risk_date") < split_date), model_path)
    return risk.score(county_days.filter(col("risk_date") >= split_date), model_path)
