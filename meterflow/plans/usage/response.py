"""Weather response model for monthly energy usage, shared by forecasting and anomaly scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterflow.execution import materialize
from meterflow.operators.joins import lookup_join
from meterflow.operators.regression import fit_two_slopes

PERIOD_DAYS = 30
# Months outside these multiples of the median indicate misreads or inactivity, and are excluded
# from training.
PLAUSIBLE_RANGE = (0.1, 4)
RIDGE_PENALTY = 0.1


def aggregate_period_weather(daily_weather: DataFrame) -> DataFrame:
    """Average daily ``heating`` and ``cooling`` degree days over the period ending on each ``read_on``.

    Each period has one row per station, plus an area-wide row with a null station. Periods with
    data for fewer than half of their days are dropped.
    """
    valid_days = daily_weather.filter("mean_temp IS NOT NULL")
    return materialize(
        valid_days.groupingSets(
            [["obs_date", "station"], ["obs_date"]], "obs_date", "station"
        )
        .agg(expr("avg(heating_dd) AS heating"), expr("avg(cooling_dd) AS cooling"))
        .selectExpr("*", f"explode(sequence(0, {PERIOD_DAYS - 1})) AS age")
        .groupBy("station", expr("obs_date + age AS read_on"))
        .agg(
            expr("struct(avg(heating) AS heating, avg(cooling) AS cooling) AS weather"),
            expr("count(*) AS days"),
        )
        .filter(f"days * 2 >= {PERIOD_DAYS}")
        .drop("days")
    )


def with_weather(monthly_usage: DataFrame, period_weather: DataFrame) -> DataFrame:
    """Join ``heating`` and ``cooling`` on ``station`` and ``read_on``, falling back to area averages."""
    area_weather = period_weather.filter("station IS NULL").selectExpr(
        "read_on", "weather AS area"
    )
    joined = lookup_join(
        lookup_join(monthly_usage, period_weather, ["station", "read_on"]),
        area_weather,
        ["read_on"],
    )
    return joined.selectExpr(
        *monthly_usage.columns,
        "coalesce(weather, area).heating AS heating",
        "coalesce(weather, area).cooling AS cooling",
    )


def fit_responses(monthly_usage: DataFrame, key: str) -> DataFrame:
    """Fit ``base_kwh``, ``heating_kwh`` and ``cooling_kwh`` per key, excluding outlier months.

    ``monthly_usage`` must contain ``kwh``, the key's ``median_kwh`` and the columns added by
    :func:`with_weather`.
    """
    min_ratio, max_ratio = PLAUSIBLE_RANGE
    training_data = monthly_usage.filter(
        f"heating IS NOT NULL AND kwh > {min_ratio} * median_kwh AND kwh < {max_ratio} * median_kwh"
    ).selectExpr(key, "kwh AS y", "heating AS x1", "cooling AS x2")
    return fit_two_slopes(training_data, [key], ridge=RIDGE_PENALTY).selectExpr(
        key, "intercept AS base_kwh", "slope1 AS heating_kwh", "slope2 AS cooling_kwh"
    )


def predict_kwh() -> Column:
    """Predict usage, floored at 0. Fall back to the median if coefficients or weather are missing."""
    prediction_sql = "base_kwh + heating_kwh * heating + cooling_kwh * cooling"
    return expr(
        f"greatest(IF(abs({prediction_sql}) < double('inf'), {prediction_sql}, median_kwh), 0D)"
    )
