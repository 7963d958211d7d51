"""Predicts each account's monthly energy usage from its own history and the weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, day, expr, median

from meterflow.execution import materialize
from meterflow.functions.times import month_start, time_literal
from meterflow.plans.usage.energy import filter_billed_energy
from meterflow.plans.usage.response import predict_kwh, fit_responses, with_weather
from meterflow.sources.warehouse import TableSpec, Warehouse

USAGE_MODELS = TableSpec(
    "usage_models",
    """accountno bigint, station string, training_months int, read_day int, median_kwh double,
    base_kwh double, heating_kwh double, cooling_kwh double""",
)


def train(
    account_usage: DataFrame,
    accounts: DataFrame,
    period_weather: DataFrame,
    warehouse: Warehouse,
    before: date,
    min_months: int = 12,
) -> None:
    """Fit and store a model per account with at least ``min_months`` of usage prior to ``before``.

    A reading covers the month ending on its date, so each account's median read day is also stored.
    ``period_weather`` comes from :func:`~meterflow.plans.usage.response.aggregate_period_weather`.
    """
    account_window = Window.partitionBy("accountno")
    monthly_usage = materialize(
        filter_billed_energy(account_usage, "accountno")
        .filter(col("reading_date") < time_literal(before))
        .groupBy("accountno", month_start("reading_date").alias("usage_month"))
        .agg(
            expr("double(sum(usage_qty)) AS kwh"),
            expr("to_date(max(reading_date)) AS read_on"),
        )
        .withColumns(
            {
                "training_months": count("*").over(account_window).cast("int"),
                "read_day": median(day("read_on")).over(account_window).cast("int"),
                "median_kwh": median("kwh").over(account_window),
            }
        )
        .filter(f"training_months >= {min_months}")
        .join(accounts.select("accountno", "station"), "accountno", "left")
    )
    profiles = monthly_usage.drop("usage_month", "kwh", "read_on").distinct()
    coefficients = fit_responses(
        with_weather(monthly_usage, period_weather), "accountno"
    )
    warehouse.table(USAGE_MODELS).overwrite(
        profiles.join(coefficients, "accountno", "left")
    )


def predict(
    period_weather: DataFrame, warehouse: Warehouse, first_month: date, num_months: int
) -> DataFrame:
    """Return ``predicted_kwh`` for ``num_months`` months from the stored models and the weather."""
    forecast_periods = (
        warehouse.table(USAGE_MODELS)
        .read()
        .selectExpr("*", f"explode(sequence(0, {num_months - 1})) AS ahead")
        .selectExpr(
            "*", f"add_months(DATE '{first_month:%Y-%m-01}', ahead) AS usage_month"
        )
        .selectExpr(
            "*", "least(usage_month + (read_day - 1), last_day(usage_month)) AS read_on"
        )
    )
    return with_weather(forecast_periods, period_weather).select(
        "accountno",
        "usage_month",
        "training_months",
        predict_kwh().alias("predicted_kwh"),
    )
