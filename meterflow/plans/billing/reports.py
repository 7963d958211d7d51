"""Revenue, demand and weather reports built from billing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from meterflow.functions.times import month_number, month_start, months_spanned
from meterflow.operators.joins import lookup_join
from meterflow.operators.regression import fit_two_slopes
from meterflow.plans.billing.extract import BILL_KEY

REVENUE_LEVELS = ["billing_year", "billing_month", "billing_cycle"]


def revenue_by_period(
    billing_summary: DataFrame, invoice_master: DataFrame
) -> DataFrame:
    """Roll up invoiced revenue, bill counts and account counts by cycle, month, year and overall.

    Each bill belongs to one cycle, so bill counts are additive. Only accounts need a distinct
    count, and invoice lines are pre-aggregated to one row per account and cycle for it.
    """
    bills = billing_summary.filter("dts IS NOT NULL").selectExpr(
        "bill_id AS bill_key",
        "year(dts) AS billing_year",
        "month(dts) AS billing_month",
        "cycle_no AS billing_cycle",
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("line_count", "revenue", "credits")
    ]
    grain = expr(
        "array('cycle', 'month', 'year', 'all')[bit_count(grouping_id())] AS grain"
    )
    revenue_totals = (
        invoice_master.groupBy("bill_key", "accountno")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(coalesce(amount, 0)) AS revenue"),
            expr("sum(least(amount, 0)) AS credits"),
        )
        .join(bills, "bill_key")
        .groupBy(*REVENUE_LEVELS, "accountno")
        .agg(*sum_exprs)
        .rollup(*REVENUE_LEVELS)
        .agg(grain, expr("count(DISTINCT accountno) AS accounts"), *sum_exprs)
    )
    bill_counts = (
        bills.join(invoice_master.select("bill_key").distinct(), "bill_key")
        .rollup(*REVENUE_LEVELS)
        .agg(grain, expr("count(*) AS bills"))
    )
    return (
        revenue_totals.unionByName(bill_counts, allowMissingColumns=True)
        .groupBy("grain", *REVENUE_LEVELS)
        .agg(
            *(F.max(name).alias(name) for name in ("line_count", "bills", "accounts")),
            *(
                F.max(name).cast("decimal(28,2)").alias(name)
                for name in ("revenue", "credits")
            ),
        )
    )


def _explode_period_months(usage_data: DataFrame) -> DataFrame:
    """Explode bills into one row per ``month`` covered, with the period start as ``first_day``."""
    return (
        usage_data.filter("billing_days >= 1")
        .selectExpr("*", "date_sub(reading_date, billing_days - 1) AS first_day")
        .withColumn("month", explode(months_spanned("first_day", "reading_date")))
    )


def prorate_by_month(usage_data: DataFrame) -> DataFrame:
    """Prorate each bill's usage and amount across calendar months by the days covered in each."""
    overlap_days_expr = (
        "datediff(least(reading_date, last_day(month)), greatest(first_day, month)) + 1"
    )
    return (
        _explode_period_months(usage_data.filter("billed_usage IS NOT NULL"))
        .selectExpr("*", f"{overlap_days_expr} AS days")
        .groupBy("account_number", expr("month AS usage_month"))
        .agg(
            expr("sum(days) AS bill_days"),
            expr("sum(double(billed_usage) * days / billing_days) AS usage_share"),
            expr(
                "sum(double(coalesce(billed_amount, 0)) * days / billing_days) AS amount_share"
            ),
        )
    )


def load_factors(usage_data: DataFrame) -> DataFrame:
    """Compute annual load factor per account: actual usage / usage at constant billed demand."""
    return (
        usage_data.filter(
            "billed_usage >= 0 AND billed_demand > 0 AND billing_days > 0"
        )
        .selectExpr("*", "double(billed_demand) * 24 * billing_days AS capacity")
        .groupBy("account_number", "billing_year")
        .agg(
            expr("count(*) AS bills"),
            expr("sum(billed_usage) AS total_usage"),
            expr("max(billed_demand) AS peak_demand"),
            expr("sum(billed_usage) / sum(capacity) AS load_factor"),
            expr("min(billed_usage / capacity) AS lowest_factor"),
        )
    )


def rolling_peaks(demand_per_day: DataFrame, months: int = 12) -> DataFrame:
    """Compute each account's monthly peak demand and its peak over the trailing ``months`` months.

    The window includes the current month and operates on one row per account and month,
    regardless of how many meters the account has.
    """
    rolling_window = (
        Window.partitionBy("account_number")
        .orderBy(month_number("demand_month"))
        .rangeBetween(1 - months, 0)
    )
    return (
        demand_per_day.filter("demand IS NOT NULL")
        .groupBy("account_number", month_start("reading_date").alias("demand_month"))
        .agg(expr("max(struct(demand, reading_date)) AS peak"))
        .withColumn("rolling", F.max("peak").over(rolling_window))
        .selectExpr(
            "account_number",
            "demand_month",
            "peak.demand AS month_peak",
            "rolling.demand AS rolling_peak",
            "rolling.reading_date AS peak_date",
        )
    )


def degree_days_per_bill(
    usage_data: DataFrame, account_master: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Sum the heating and cooling degree days of each bill's period at its account's station.

    The range join is bucketed by station and month, so a bill matches at most 31 days per bucket.
    """
    stations = account_master.selectExpr("accountno AS account_number", "station")
    observations = daily_weather.filter("mean_temp IS NOT NULL").selectExpr(
        "station AS observed_by", "obs_date", "heating_dd", "cooling_dd"
    )
    join_condition = """station = observed_by AND month = trunc(obs_date, 'month')
                   AND obs_date BETWEEN first_day AND reading_date"""
    return (
        _explode_period_months(usage_data.join(stations, "account_number", "left"))
        .join(observations, expr(join_condition), "left")
        .groupBy(*BILL_KEY, "station", "billed_usage", "billing_days")
        .agg(
            expr("int(count(obs_date)) AS known_days"),
            expr("sum(heating_dd) AS heating_dd"),
            expr("sum(cooling_dd) AS cooling_dd"),
        )
    )


def fit_weather_responses(
    bill_degree_days: DataFrame, min_bills: int = 12
) -> DataFrame:
    """Fit each account's daily usage as a base load plus heating and cooling slopes.

    Accounts with low-variance or collinear degree days are excluded because their slopes cannot
    be estimated separately. An account has at most one bill per day, which bounds the size of
    its collected list of points.
    """
    points = bill_degree_days.filter("billed_usage > 0 AND known_days > 0").selectExpr(
        "account_number",
        "billed_usage / billing_days AS y",
        "heating_dd / known_days AS x1",
        "cooling_dd / known_days AS x2",
    )
    # Sum squared residuals directly: deriving them from moments loses precision for close fits.
    squared_error_expr = """aggregate(points, 0D,
        (total, p) -> total + pow(p.y - intercept - slope1 * p.x1 - slope2 * p.x2, 2))"""
    output_cols = {
        "base_load": "intercept",
        "heating_slope": "slope1",
        "cooling_slope": "slope2",
        "rmse": "error",
    }
    return (
        fit_two_slopes(
            points, ["account_number"], expr("collect_list((y, x1, x2)) AS points")
        )
        .filter(f"n >= {min_bills} AND var1 > 0.01 AND var2 > 0.01")
        .filter("abs(cov12) < 0.99 * sqrt(var1 * var2)")
        .selectExpr("*", f"sqrt({squared_error_expr} / n) AS error")
        .selectExpr(
            "account_number",
            "n AS bills",
            *(
                f"IF(abs({column}) < 1e-9, 0D, {column}) AS {alias}"
                for alias, column in output_cols.items()
            ),
        )
    )


def estimate_normal_year_usage(
    coefficients: DataFrame, account_master: DataFrame, annual_normals: DataFrame
) -> DataFrame:
    """Estimate annual base, heating and cooling usage per fitted account from station normals."""
    stations = account_master.selectExpr("accountno AS account_number", "station")
    with_station = coefficients.join(stations, "account_number")
    return (
        lookup_join(with_station, annual_normals, ["station"], "inner")
        .selectExpr(
            "account_number",
            "station",
            "base_load * 365 AS base_kwh",
            "heating_slope * heating_dd AS heating_kwh",
            "cooling_slope * cooling_dd AS cooling_kwh",
        )
        .selectExpr("*", "base_kwh + heating_kwh + cooling_kwh AS normal_kwh")
    )
