"""Score a county's risk of a major outage from same-day and previous-day weather."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from meterflow.operators.joins import lookup_join
from meterflow.plans.outages.polls import county_rows, get_county_stations

MAJOR_OUTAGE_PERCENT = 2
REGULARIZATION = 0.02

# Missing values are imputed as 0. Values are clipped so that one faulty sensor cannot skew the fit.
FEATURES = [
    "least(greatest(peak_wind, 0), 100)",
    "sqrt(least(greatest(precipitation, 0), 20))",
    "least(greatest(32 - min_temp, 0), 60)",
    "least(greatest(wind_day_before, 0), 100)",
    "IF(peak_wind IS NULL, 1, 0)",
]


def build_county_day_features(
    polls: DataFrame, code_lists: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Build one example per county and polled day: ``county_id, risk_date, is_major, inputs``."""
    label_sql = f"max(meters_out * 100BD >= meters_served * {MAJOR_OUTAGE_PERCENT}BD) AS is_major"
    county_days = (
        county_rows(polls)
        .filter("meters_served > 0")
        .groupBy("county_id", to_date("polled_at").alias("risk_date"))
        .agg(expr(label_sql))
        .join(get_county_stations(code_lists), "county_id")
    )
    weather_features = (
        daily_weather.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy("station", expr("obs_date + age AS risk_date"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE age = 0) AS {name}")
                for name in ("peak_wind", "precipitation", "min_temp")
            ),
            expr("max(peak_wind) FILTER (WHERE age = 1) AS wind_day_before"),
        )
    )
    return lookup_join(
        county_days, weather_features, ["station", "risk_date"]
    ).selectExpr(
        "county_id", "risk_date", "is_major", f"array({', '.join(FEATURES)}) AS inputs"
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to county-days and save it to a new folder.

    One all-zero example per class is added as a weak prior. This keeps the model well defined when
    the training period has no major outages.
    """
    zeros_sql = f"array_repeat(0D, {len(FEATURES)})"
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1", zeros_sql, "0.01D"
    )
    weighted = examples.selectExpr("is_major", "inputs", "1D AS weight").union(prior)
    training = weighted.withColumns(
        {"label": col("is_major").cast("double"), "features": array_to_vector("inputs")}
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION, weightCol="weight", tol=1e-4
    )
    estimator.fit(training).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score county-days with the saved model. ``risk`` is the probability of a major outage."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    risk = vector_to_array("probability")[1]
    return scored.select("county_id", "risk_date", "is_major", risk.alias("risk"))
